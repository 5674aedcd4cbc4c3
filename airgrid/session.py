"""Spark session setup and recommended tuning for the jobs. None of these settings affects results."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Let each task keep one file open per output partition instead of sorting all its rows first.
FEW_PARTITIONS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
LARGE_TEXT_CONF = {
    # Use smaller Arrow batches than the 64 MB default, because a task holds several off-heap copies of each.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Each step writes its result to a table, so its shuffle files can be removed without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# Spark sizes tasks by shuffle bytes fetched, but compressed row batches expand to more than ten times that size.
COMPRESSED_REBALANCE_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "24m"}
# Rows in table files expand in the same way, which matters when the task that reads them also sorts them.
REWRITE_CONF = {"spark.sql.files.maxPartitionBytes": "24m"}
RECOMMENDED_CONF = LARGE_TEXT_CONF | {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state has no watermark to bound it, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Number of active contexts using each temporary setting, keyed by session and config key.
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_lock = threading.Lock()


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the recommended configuration.

    Set the master, resource sizes and ``spark.checkpoint.dir`` through ``spark-submit`` or ``overrides``.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_CONF | dict(overrides or {}))
        .getOrCreate()
    )


@contextmanager
def lent_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[bool]:
    """Temporarily apply the ``settings`` that the session has not set, and yield whether any were applied.

    Settings are reference counted: if contexts overlap across threads, a setting stays until the last one exits.
    """
    with _conf_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        acquired_keys = [
            key for key in settings if key in unset_keys or _conf_ref_counts[spark, key]
        ]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        _conf_ref_counts.update((spark, key) for key in acquired_keys)
    try:
        yield bool(unset_keys)
    finally:
        with _conf_lock:
            for key in acquired_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)
