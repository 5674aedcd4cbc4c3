"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs
from airgrid.operators.joins import lookup
from airgrid.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in ``edges`` (``node``, ``other``), ignoring self-loops.

    Each iteration maps every node to a representative: itself or a neighbour, whichever has the lowest hash under a
    new seed. This shrinks the graph by a constant factor, so even a long chain needs only O(log n) iterations, and
    high-degree nodes are handled by a plain aggregation. Each component is labelled with one of its node ids.
    """
    graph, mappings = _symmetrize_edges(edges), []
    for seed in count():
        if graph.isEmpty():
            break
        min_endpoint = (
            f"if(xxhash64({seed}, other) < xxhash64({seed}, node), other, node)"
        )
        representative = (
            f"min_by({min_endpoint}, xxhash64({seed}, {min_endpoint})) AS component"
        )
        mappings.append(materialize(graph.groupBy("node").agg(*exprs(representative))))
        source_mapped = lookup(
            graph.where("node < other"), mappings[-1], "node"
        ).selectExpr("other AS node", "component AS other")
        graph = _symmetrize_edges(
            lookup(source_mapped, mappings[-1], "node").selectExpr(
                "component AS node", "other"
            )
        )

    # Compose the mappings in reverse order, since the last one has the fewest nodes.
    labels = (
        mappings.pop() if mappings else graph.selectExpr("node", "node AS component")
    )
    for mapping in reversed(mappings):
        resolved = labels.selectExpr("node AS component", "component AS final")
        labels = lookup(mapping, resolved, "component").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where("node <> other")
    return materialize(
        non_loop_edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        ).distinct()
    )
