"""Resolve each channel's overlapping airings into a non-overlapping schedule.

Selection is greedy: an airing is kept if the previously kept one has ended, so every decision depends on all earlier
ones. Skewed channels are still resolved in parallel, partitioned by day. Each day is first compressed into summary
intervals that map any possible start time to the resulting end time. A sequential pass over these few summaries then
determines when the channel actually becomes free for each day.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from airgrid.functions.shipping import runs_on_executors
from airgrid.functions.sql import exprs
from airgrid.functions.times import DAY, descending_time_key
from airgrid.operators.airings import filter_timed
from airgrid.operators.ordered import (
    NO_SKEWED_GROUPS,
    build_skew_condition,
    max_preceding,
    with_window_columns,
    sum_preceding,
)
from airgrid.sources.scratch import materialize

_INTERVAL_SCHEMA = (
    "channel_id long, day long, opens long, closes long, broadcast_id string"
)


def resolve_conflicts(export: DataFrame) -> DataFrame:
    """Return a ``kept`` flag for each timed airing, with its ``position`` if kept or ``blocked_by`` if dropped."""
    airings = filter_timed(export)
    is_skewed = build_skew_condition(export, ["channel_id"])
    # Among airings with the same start time, only the most recently imported can be kept.
    sort_key = f"struct({descending_time_key('date_inserted')} AS age, broadcast_id, unix_end_time AS closes)"
    candidates = (
        airings.groupBy("channel_id", *exprs("unix_start_time AS opens"))
        .agg(*exprs(f"min({sort_key}) AS best"))
        .selectExpr(
            "channel_id",
            f"if({is_skewed}, opens DIV {DAY}, 0) AS day",
            "opens",
            "best.closes",
            "best.broadcast_id",
        )
    )
    if is_skewed != NO_SKEWED_GROUPS:
        candidates = _drop_blocked_by_earlier_days(materialize(candidates), is_skewed)
    markers = materialize(_resolve_daily_conflicts(candidates)).selectExpr(
        "channel_id", "opens", "struct(opens, broadcast_id) AS holder"
    )

    # A kept airing's marker row has a null broadcast_id, so it sorts before all airings with the same start time.
    airing_starts = airings.selectExpr(
        "channel_id", "unix_start_time AS opens", "broadcast_id"
    )
    windowed = with_window_columns(
        airing_starts.unionByName(markers, allowMissingColumns=True),
        ["channel_id"],
        ["opens", "broadcast_id"],
        is_skewed,
        on_air=max_preceding("holder"),
        kept_count=sum_preceding("CAST(holder IS NOT NULL AS INT)"),
    )
    return windowed.where("holder IS NULL").selectExpr(
        "broadcast_id",
        "channel_id",
        "on_air.broadcast_id = broadcast_id AS kept",
        "if(on_air.broadcast_id = broadcast_id, kept_count, NULL) AS position",
        "nullif(on_air.broadcast_id, broadcast_id) AS blocked_by",
    )


def _drop_blocked_by_earlier_days(candidates: DataFrame, is_skewed: str) -> DataFrame:
    summaries = (
        candidates.where(is_skewed)
        .groupBy("channel_id", "day")
        .applyInPandas(_compress_chains, _INTERVAL_SCHEMA)
    )
    # At most one summary interval is selected per day, which bounds the size of the window partition.
    free_from = "lag(closes) OVER (PARTITION BY channel_id ORDER BY opens) AS free_from"
    day_cutoffs = _resolve_daily_conflicts(summaries).selectExpr(
        "channel_id", f"opens DIV {DAY} AS day", free_from
    )
    unblocked = candidates.join(day_cutoffs, ["channel_id", "day"]).where(
        "free_from IS NULL OR opens >= free_from"
    )
    return candidates.where(f"NOT {is_skewed}").unionByName(unblocked.drop("free_from"))


def _resolve_daily_conflicts(spans: DataFrame) -> DataFrame:
    """Select non-overlapping intervals independently for each channel and ``day``."""
    sorted_spans = spans.repartition("channel_id", "day").sortWithinPartitions(
        "channel_id", "day", "opens"
    )
    return sorted_spans.mapInPandas(_select_non_overlapping, _INTERVAL_SCHEMA)


def _find_successors(spans: pd.DataFrame) -> np.ndarray:
    """Return, for each sorted interval, the index of the first interval that starts at or after its end.

    If there is none in the same channel and day, the successor is the first row of the next group.
    """
    group_keys = spans[["channel_id", "day"]].to_numpy()
    group_ids = np.append(0, np.cumsum((group_keys[1:] != group_keys[:-1]).any(axis=1)))
    _, ranks = np.unique(spans[["opens", "closes"]].to_numpy(), return_inverse=True)
    starts, ends = ranks.reshape(-1, 2).T + group_ids * ranks.size
    return np.searchsorted(starts, ends)


@runs_on_executors
def _select_non_overlapping(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the first interval and its chain of successors, found by pointer doubling."""
    carryover = []
    for batch in batches:
        spans = pd.concat([*carryover, batch])
        jumps = np.append(_find_successors(spans), len(spans))
        is_selected = np.arange(len(spans) + 1) == 0
        while not is_selected[-1]:
            is_selected[jumps[is_selected]] = True
            jumps = jumps[jumps]
        selected = spans[is_selected[:-1]]
        yield selected.iloc[len(carryover) :]
        carryover = [selected.tail(1)]


@runs_on_executors
def _compress_chains(spans: pd.DataFrame) -> pd.DataFrame:
    """Extend each of a day's intervals to the end of its successor chain, keeping one per run of equal end times.

    A day has at most one interval per second. ``day`` is set to 0 in the result so that all days are resolved together.
    """
    spans = spans.sort_values("opens")
    successors = _find_successors(spans)
    tail_indices = np.where(successors < len(spans), successors, np.arange(len(spans)))
    for _ in range(len(spans).bit_length()):
        tail_indices = tail_indices[tail_indices]
    chain_ends = spans["closes"].to_numpy()[tail_indices]
    is_last_in_run = np.append(chain_ends[:-1] != chain_ends[1:], True)
    return spans.assign(day=0, closes=chain_ends)[is_last_in_run]
