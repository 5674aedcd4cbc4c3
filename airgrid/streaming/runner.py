"""Sources and checkpointing for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airgrid.plans.context import Guide
from airgrid.plans.store import gather_table
from airgrid.session import FEW_PARTITIONS_CONF, lent_settings
from airgrid.sources import folders
from airgrid.sources.scratch import choose_codec, scratch_scope, get_scratch_root
from airgrid.sources.tables import Table

BatchHandler = Callable[[Guide, DataFrame, int], None]
StreamJob = Callable[[Guide, DataFrame], StreamingQuery]

# Session config key and default for the number of micro-batches between small-file compactions.
COMPACTION_INTERVAL_SETTING = "spark.airgrid.gatherEveryBatches"
_DEFAULT_COMPACTION_INTERVAL = 16


def read_stream(
    spark: SparkSession, table: Table, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving under ``path``, including subdirectories, with the table's schema."""
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return table.with_derived(reader.parquet(path))


def should_compact(spark: SparkSession, batch_id: int) -> bool:
    return (batch_id + 1) % int(
        spark.conf.get(COMPACTION_INTERVAL_SETTING, str(_DEFAULT_COMPACTION_INTERVAL))
    ) == 0


def start_job(
    guide: Guide,
    name: str,
    df: DataFrame,
    handler: BatchHandler,
    interval: str | None,
    own: Sequence[Table] = (),
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to ``handler``, resuming from the checkpoint of job ``name``.

    With a trigger ``interval``, such as "1 minute", the job keeps running and advances its clock on each batch.
    Otherwise it processes the available data and stops. Each batch adds files to the job's ``own`` tables, which later
    batches must open, so these tables are compacted periodically to keep the cost per batch from growing over time.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(guide.spark):
            handler(
                guide.at(guide.wall_clock()) if interval else guide, batch_df, batch_id
            )
        if should_compact(guide.spark, batch_id):
            for table in own:
                gather_table(guide, table)

    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{guide.warehouse.root}/_streams/{name}")


def backfill(
    guide: Guide, job: StreamJob, table: Table, df: DataFrame, num_batches: int = 3
) -> None:
    """Replay ``df``, stored rows of ``table``, unchanged through a streaming job in ``num_batches`` random splits.

    The job is started once per split and resumes from its checkpoint, as it does under a scheduler.
    """
    spark = guide.spark
    with folders.temporary(spark, get_scratch_root(spark)) as temp_dir:
        staging_dir = f"{temp_dir}/parts"
        landing_dir = f"{temp_dir}/landing"
        split_df = df.selectExpr(
            *table.columns, f"floor(rand(1) * {num_batches}) AS part"
        )
        with lent_settings(spark, FEW_PARTITIONS_CONF):
            split_df.write.parquet(
                staging_dir, partitionBy="part", compression=choose_codec(split_df)
            )
        folders.create(spark, landing_dir)
        for batch_index in range(num_batches):
            for partition_dir in folders.glob_paths(
                spark, f"{staging_dir}/part={batch_index}"
            ):
                folders.rename(spark, partition_dir, f"{landing_dir}/{batch_index}")
            job(guide, read_stream(spark, table, landing_dir)).awaitTermination()
