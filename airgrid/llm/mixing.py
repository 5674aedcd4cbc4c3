"""Mix data sources to match target weights using entropy balancing (Hainmueller, Political Analysis 2012).

Each document gets a sampling rate, its expected number of copies. The rates minimize relative entropy to a uniform
rate of 1, subject to each source meeting its token target and no rate exceeding ``max_copies``. The solution is
``min(max_copies, exp(tilt * size))``, where ``tilt`` is the Lagrange multiplier of the source's constraint. Newton's
method solves the convex dual for the multipliers, and the rates are then rounded to integer copy counts.

All state is kept in DataFrames, so neither a single source nor the list of sources has to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions.sql import exprs
from airgrid.llm.frames import ALL_GROUPS, join_results, with_text_metrics, stored
from airgrid.llm.sampling import uniform
from airgrid.operators.joins import lookup
from airgrid.operators.ordered import with_window_columns, sum_preceding
from airgrid.sources.scratch import materialize

_SOURCE_KEY = {"source": "source"}
_TOLERANCE = 1e-5
_MAX_STEPS = 200


def with_word_sizes(docs: DataFrame) -> DataFrame:
    """Add ``size``, the number of words delimited by ASCII whitespace; 0 for a null text."""
    return with_text_metrics(docs, lambda block: [block.spans()[0].sizes], "size long")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``rate`` and ``copies``, and its source's ``source_size``, ``target``, ``tilt`` and ``cutoff``.

    ``docs`` must have ``doc_id``, ``source`` and ``size`` (in tokens). A budget of ``total_share`` of all tokens is
    allocated to sources in proportion to ``weights`` (``source``, ``weight``). Each target is capped at ``max_copies``
    times the source size, and the excess is redistributed to the other sources by weight. Each source's sampled token
    count is within half a document of its target. Results are deterministic.

    Null is a valid source. Sources without a positive weight get no copies, and duplicate weight entries are summed.
    A null or negative size is treated as 0, which gives one copy regardless of the tilt. Duplicate rows all count, but
    rows with the same source, id (including null) and size are rounded together as one document.
    """
    if max_copies < 1 or total_share < 0:
        raise ValueError(
            "max_copies must be at least 1, and total_share must not be negative"
        )
    cleaned = docs.withColumn("size", F.expr("bigint(greatest(size, 0))"))
    plan = _build_sampling_plan(
        cleaned.select("doc_id", "source", "size"),
        weights,
        total_share,
        max_copies,
        seed,
    )
    rates = join_results(cleaned, plan, _SOURCE_KEY).withColumn(
        "rate", F.expr(_sampling_rate(max_copies))
    )
    return rates.withColumn(
        "copies", F.expr(f"floor(rate) + if({_pareto_priority(seed)} <= cutoff, 1, 0)")
    )


def explode_copies(docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and add a 1-based ``copy`` index."""
    return docs.where("copies > 0").withColumn(
        "copy", F.expr("explode(sequence(1, copies))")
    )


@stored
def _build_sampling_plan(
    docs: DataFrame, weights: DataFrame, total_share: float, max_copies: int, seed: int
) -> DataFrame:
    """Return one row per source with the parameters needed to compute each document's copy count independently."""
    docs = materialize(docs)
    histogram = materialize(
        docs.groupBy("source", "size").agg(*exprs("sum(size) AS tokens"))
    )
    sources = histogram.groupBy("source").agg(
        *exprs("sum(tokens) AS source_size", "min(nullif(size, 0)) AS shortest")
    )
    weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(*exprs("sum(weight) AS weight"))
    )
    targets = _with_targets(
        materialize(join_results(sources, weights, _SOURCE_KEY)),
        total_share,
        max_copies,
    )
    tilts = _solve_dual(histogram, targets, max_copies)
    return join_results(
        tilts, _priority_cutoffs(docs, tilts, max_copies, seed), _SOURCE_KEY
    )


def _with_targets(sources: DataFrame, total_share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise tokens per unit weight until uncapped sources use the remaining budget."""
    scale = 0.0
    capacity = f"nvl2(weight, {max_copies} * source_size, 0)"
    while True:
        is_capped = f"weight IS NULL OR weight * {scale!r}D >= {capacity}"
        remaining_budget = (
            f"{total_share!r}D * sum(source_size) - sum(if({is_capped}, {capacity}, 0))"
        )
        (next_scale,) = sources.selectExpr(
            f"({remaining_budget}) / sum(if({is_capped}, NULL, weight))"
        ).first()
        if next_scale is None or next_scale <= scale:
            return sources.selectExpr(
                "*", f"double(least({capacity}, weight * {scale!r}D)) AS target"
            )
        scale = next_scale


def _sampling_rate(max_copies: int) -> str:
    return f"if(target = 0, 0, least({max_copies}, exp(tilt * size)))"


def _solve_dual(histogram: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Solve for each source's ``tilt`` from its histogram of token counts by document size.

    Sources are disjoint, so the Hessian is diagonal and one aggregation computes the Newton step for all sources. The
    cap makes the gradient non-smooth, so a step that would leave the root's bracket falls back to bisection. Tilts are
    rounded to single precision to mask differences in floating-point summation order across tasks.
    """
    max_tilt = f"float(ln({max_copies + 1}) / shortest)"
    is_capped = f"target >= {max_copies} * source_size"
    state = targets.selectExpr(
        "source",
        "source_size",
        "target",
        f"if(target > 0 AND {is_capped}, {max_tilt}, 0F) AS tilt",
        "float((least(ln(try_divide(target, source_size)), 0) - 1) / shortest) AS low",
        f"{max_tilt} AS high",
    )
    tokens = f"tokens * {_sampling_rate(max_copies)}"
    below_cap = f"exp(tilt * size) <= {max_copies}"
    derivatives = exprs(
        f"sum({tokens}) - target AS gradient",
        f"sum(if({below_cap}, {tokens} * size, 0)) AS curvature",
    )
    for _ in range(_MAX_STEPS):
        gradients = (
            join_results(histogram, state, _SOURCE_KEY)
            .groupBy(*state.columns)
            .agg(*derivatives)
        )
        gradients = materialize(
            gradients.selectExpr(
                "*", f"abs(gradient) <= {_TOLERANCE} * target AS is_solved"
            )
        )
        if gradients.where("NOT is_solved").isEmpty():
            return gradients.selectExpr(
                "source", "source_size", "target", "double(tilt) AS tilt"
            )
        bracketed = gradients.withColumns(
            {
                "low": F.expr("if(gradient < 0, tilt, low)"),
                "high": F.expr("if(gradient > 0, tilt, high)"),
                "newton": F.expr("tilt - try_divide(gradient, curvature)"),
            }
        )
        step = "CASE WHEN is_solved THEN tilt WHEN newton > low AND newton < high THEN newton ELSE (low + high) / 2 END"
        state = bracketed.withColumn("tilt", F.expr(f"float({step})")).select(
            *state.columns
        )
    raise ArithmeticError(f"the rates did not settle in {_MAX_STEPS} steps")


def _pareto_priority(seed: int) -> str:
    """Return SQL for the Pareto sampling priority (Rosen 1997); larger fractional rates tend to sort first."""
    rand = uniform(seed, "doc_id", "size")
    fraction = "(rate - floor(rate))"
    return f"try_divide({rand} * (1 - {fraction}), (1 - {rand}) * {fraction})"


def _priority_cutoffs(
    docs: DataFrame, tilts: DataFrame, max_copies: int, seed: int
) -> DataFrame:
    """Return the priority cutoff for rounding rates up that brings each source closest to its token target."""
    rates = join_results(docs, tilts, _SOURCE_KEY).selectExpr(
        "*", f"{_sampling_rate(max_copies)} AS rate"
    )
    deficits = rates.groupBy("source").agg(
        *exprs("max(target) - sum(size * floor(rate)) AS missing")
    )
    totals = rates.groupBy(
        "source", *exprs(f"{_pareto_priority(seed)} AS priority")
    ).agg(*exprs("sum(size) AS tokens"))
    totals = totals.where("priority IS NOT NULL")
    totals = with_window_columns(
        totals, ["source"], ["priority"], ALL_GROUPS, before=sum_preceding("tokens")
    )
    rounded_up = lookup(totals, deficits, "source", "inner", nulls_match=True).where(
        "before + tokens / 2 <= missing"
    )
    return rounded_up.groupBy("source").agg(*exprs("max(priority) AS cutoff"))
