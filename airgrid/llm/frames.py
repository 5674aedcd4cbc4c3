"""DataFrame helpers that operators use to read input rows, materialize intermediate results and join output back."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, wraps
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airgrid.functions.sql import struct_of
from airgrid.llm.arrays import TextBlock, iter_text_blocks
from airgrid.operators.bloom import BloomFilter
from airgrid.session import LARGE_TEXT_CONF, lent_settings
from airgrid.sources.scratch import materialize, new_scratch_path, scratch_scope

# Sanitized document text used by every operator: null becomes empty, and invalid UTF-8 bytes become U+FFFD.
TEXT = "make_valid_utf8(coalesce(text, ''))"

# Composite key that identifies a document even if IDs are null or duplicated. Rows with equal keys are one document.
DOCUMENT_KEY = {"doc_id": "CAST(doc_id AS BIGINT)", "text_hash": "xxhash64(text)"}

# Hot-key predicate that makes ``with_window_columns`` split every group into blocks, regardless of size.
ALL_GROUPS = "true"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def with_text_metrics(
    docs: DataFrame,
    metrics_fn: Callable[[TextBlock], Sequence[np.ndarray | pa.Array]],
    columns: str,
) -> DataFrame:
    """Add ``columns`` (a DDL string) by applying ``metrics_fn`` to one text block at a time. Does not shuffle."""
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def measure_batch(texts: pa.Array) -> pa.Array:
        batches = (
            pa.record_batch(list(metrics_fn(block)), schema=arrow_schema)
            for _, block in iter_text_blocks(texts)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # The UDF is marked nondeterministic only to stop Spark from re-evaluating it for a filter on its result.
    result = F.arrow_udf(measure_batch, schema).asNondeterministic()(F.expr(TEXT))
    temp_col = unused_column_prefix(docs)
    return _flatten_struct(docs.withColumn(temp_col, result), temp_col, schema.names)


def join_results(
    df: DataFrame, results_df: DataFrame, join_key: Mapping[str, str], how: str = "left"
) -> DataFrame:
    """Join ``results_df`` to ``df``, which may have arbitrary column names.

    ``join_key`` maps each key column of ``results_df`` to an expression over ``df``. The join is null-safe. Both sides
    are joined on a struct that no other step uses, so adaptive query execution can split skewed keys.
    """
    temp_col = unused_column_prefix(df)
    value_cols = [name for name in results_df.columns if name not in join_key]
    packed_df = results_df.selectExpr(
        f"{struct_of(join_key)} AS {temp_col}_key",
        f"{struct_of(value_cols)} AS {temp_col}",
    )
    joined_df = df.selectExpr(
        "*", f"{struct_of(alias_expressions(join_key))} AS {temp_col}_key"
    ).join(packed_df, f"{temp_col}_key", how)
    return _flatten_struct(joined_df.drop(f"{temp_col}_key"), temp_col, value_cols)


def join_sparse_results(
    df: DataFrame, results_df: DataFrame, join_key: Mapping[str, str], how: str = "left"
) -> DataFrame:
    """Run a left or anti :func:`join_results`, skipping the shuffle for rows that a Bloom filter rules out.

    The filter is built on the first column of ``join_key``. Both ``df`` and ``results_df`` are read twice.
    """
    key_col, key_expr = next(iter(join_key.items()))
    may_match = BloomFilter(results_df.select(key_col)).admits(key_expr)
    joined_df = join_results(df.where(may_match), results_df, join_key, how)
    return joined_df.union(
        join_results(df.where(~may_match), results_df.limit(0), join_key, how)
    )


def has_duplicate_ids(docs: DataFrame) -> bool:
    return not docs.groupBy("doc_id").count().where("count > 1").isEmpty()


def join_document_results(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Join results on ``DOCUMENT_KEY``, or on ``doc_id`` alone if it is unique, so text is re-read only when needed."""
    if has_duplicate_ids(docs):
        return join_results(docs, results_df, DOCUMENT_KEY)
    return join_results(
        docs, results_df.drop("text_hash"), {"doc_id": DOCUMENT_KEY["doc_id"]}
    )


def stored(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``compute`` to write its result to the shared scratch directory and clean up its intermediate data."""

    @wraps(compute)
    def compute_and_store(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        output_path = new_scratch_path(df.sparkSession)
        with scratch_scope(spark):
            result_df = compute(df, *args, **kwargs)
            result_df.write.parquet(output_path)
        return spark.read.schema(result_df.schema).parquet(output_path)

    return compute_and_store


def text_job(
    job: Callable[..., DataFrame], ends_in_python: bool = False
) -> Callable[..., DataFrame]:
    """Decorate an entry point whose first argument is a session that may not come from ``build_session``.

    ``LARGE_TEXT_CONF`` is applied temporarily while the job runs. A result with pending Python work is materialized
    before the original settings are restored.
    """

    @wraps(job)
    def run_job(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with lent_settings(spark, LARGE_TEXT_CONF) as conf_overridden:
            result_df = job(spark, *args, **kwargs)
            return (
                materialize(result_df)
                if conf_overridden and ends_in_python
                else result_df
            )

    return run_job


python_text_job = partial(text_job, ends_in_python=True)


def unused_column_prefix(df: DataFrame) -> str:
    """Return a prefix that no column name in ``df`` starts with."""
    prefixes = (f"_spare{index}" for index in count())
    return next(
        prefix
        for prefix in prefixes
        if not any(column.lower().startswith(prefix) for column in df.columns)
    )


def _flatten_struct(df: DataFrame, struct_col: str, fields: Sequence[str]) -> DataFrame:
    return (
        df.drop(*fields)
        .selectExpr("*", *(f"{struct_col}.{field} AS {field}" for field in fields))
        .drop(struct_col)
    )
