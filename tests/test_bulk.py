"""Test that bulk mode returns the same rows as the small-table path and avoids shuffling airing text columns."""

from __future__ import annotations

import random
import threading
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from airgrid.operators.bulk import BULK_SETTING, apply_selection, with_outcome
from airgrid.operators.merging import append_new_versions
from airgrid.operators.parcels import rebalance_compressed
from airgrid.queries.web import refresh_web_site
from airgrid.session import COMPRESSED_REBALANCE_CONF, lent_settings
from airgrid.sources.tables import STAGING
from tests.rows import (
    LARGE_DATA_CONF,
    make_airing_row,
    at,
    to_multiset,
    make_feed_row,
    frame,
    session_settings,
    values,
)

NUM_AIRINGS = 1000

# Synthetic summaries made of random hex digits, which compress poorly within a row.
SUMMARIES = [random.Random(seed).randbytes(1000).hex() for seed in range(32)]
HALF_TOTAL_TEXT_BYTES = NUM_AIRINGS * len(SUMMARIES[0])


@pytest.fixture(autouse=True)
def everything_is_bulk(spark):
    with session_settings(spark, LARGE_DATA_CONF | {BULK_SETTING: "0"}):
        yield


def texts(index: int) -> dict:
    return {
        "summary_en": SUMMARIES[index % 16],
        "summary_vi": SUMMARIES[16 + index % 16],
    }


def make_large_text_feed(**overrides) -> list[dict]:
    """Build feed rows with long summaries; one in ten is ready and the rest start beyond the import horizon."""
    return [
        make_feed_row(f"B{n}", at("20:00", 20 * bool(n % 10)), **texts(n), **overrides)
        for n in range(NUM_AIRINGS)
    ]


@pytest.mark.parametrize("highest", [1, 2, 45])
def test_outcomes_align_with_rows_across_files_and_skipped_row_groups(
    spark, tmp_path, highest
):
    for start_id in (0, 3000):
        pq.write_table(
            pa.table({"id": range(start_id, start_id + 3000)}),
            tmp_path / f"from {start_id}.parquet",
            700,
        )
    input_df = spark.read.parquet(str(tmp_path)).where("id >= 1500")
    result_df = with_outcome(
        input_df,
        lambda df: df.where("id % 7 > 0").repartition(3),
        f"id % {highest} + 1",
        highest,
    )
    assert values(result_df, "id", "outcome") == [
        (n, n % highest + 1 if n % 7 else 0) for n in range(1500, 6000)
    ]
    assert apply_selection(input_df, lambda df: df.where("id % 2 = 2")).isEmpty()


def test_rebalance_compressed_preserves_values_and_colocates_keys(
    spark, awkward_snapshot
):
    df = spark.read.parquet(f"{awkward_snapshot}/{STAGING.name}.parquet").repartition(3)
    rebalanced = (
        rebalance_compressed(df, "end_date")
        .selectExpr("*", "spark_partition_id() AS task")
        .toArrow()
    )
    assert to_multiset(rebalanced.drop_columns("task")) == to_multiset(df)
    assert len(to_multiset(rebalanced.select(["end_date", "task"]))) == len(
        rebalanced["end_date"].unique()
    )


def test_temporary_conf_persists_until_last_overlapping_context_exits(spark):
    ((key, value),) = COMPRESSED_REBALANCE_CONF.items()
    first_context = lent_settings(spark, COMPRESSED_REBALANCE_CONF)
    first_context.__enter__()
    with lent_settings(spark, COMPRESSED_REBALANCE_CONF):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(key, None) == value
    assert spark.conf.get(key, None) is None


def test_bulk_web_site_refresh_matches_non_bulk_result(spark, awkward_snapshot):
    bulk_result = to_multiset(refresh_web_site(spark, awkward_snapshot))
    with session_settings(spark, {BULK_SETTING: str(1 << 40)}):
        assert bulk_result and bulk_result == to_multiset(
            refresh_web_site(spark, awkward_snapshot)
        )
