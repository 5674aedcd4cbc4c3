"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession

from airgrid.functions.sql import exprs
from airgrid.sources import folders

# DataFrames with at least this many columns include the text fields of an airing or a programme.
_WIDE_COLUMN_THRESHOLD = 20

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared folder configured in ``spark.checkpoint.dir``.

    Only a local session may run without a checkpoint directory; it falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="airgrid-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared scratch folder."""
    return f"{_scope.get() or get_scratch_root(spark)}/airgrid-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized inside the block on exit. Results written outside a scope are not cleaned up."""
    with folders.temporary(spark, get_scratch_root(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def is_wide(rows: DataFrame) -> bool:
    return len(rows.columns) >= _WIDE_COLUMN_THRESHOLD


def choose_codec(rows: DataFrame) -> str | None:
    """Return the Parquet codec: zstd for better compression of wide rows, otherwise None for the session default."""
    return "zstd" if is_wide(rows) else None


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the scratch folder and read them back, computing them once and truncating their lineage.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics, so joining a small
    result to a large table does not shuffle the table.
    """
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path, compression=choose_codec(rows))
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_totals(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return ``aggregates`` of ``rows``, observed on write without an extra job."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation,
            *exprs(*(f"{expr} AS {name}" for name, expr in aggregates.items())),
        )
    )
    return materialized_df, observation.get
