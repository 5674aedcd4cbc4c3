"""Load a snapshot of the guide tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import SparkSession

from airgrid.plans.context import Guide
from airgrid.plans.json_export import JsonExport
from airgrid.settings import Settings
from airgrid.sources.scratch import new_scratch_path
from airgrid.sources.tables import JOB_LOG, Table
from airgrid.sources.warehouse import Warehouse, find_seed_tables

# Spark session config key for the snapshot timestamp (local time), and its default value.
SNAPSHOT_TIME_SETTING = "spark.airgrid.snapshotTime"
_DEFAULT_SNAPSHOT_TIME = "2024-01-28 12:00:00"

# Export defaults. The main partner receives every service; the co-distributor receives one day of one delivery group.
EXPORT_DAYS = 7
MAIN_PARTNER = "partner_a"
CO_DISTRIBUTOR = JsonExport(
    "partner_b",
    force=True,
    purge=True,
    remove_deleted=True,
    group="G1",
    service_type="SD",
)


def open_snapshot(
    spark: SparkSession,
    data_dir: str,
    without: Collection[Table] = (),
    with_log: bool = False,
) -> Guide:
    """Return a guide seeded from the tables in ``data_dir``, excluding those in ``without``.

    Writes go to a scratch directory. The job log starts empty unless ``with_log`` is set to load the snapshot's log.
    """
    root = new_scratch_path(spark)
    settings = Settings(
        now=datetime.fromisoformat(
            spark.conf.get(SNAPSHOT_TIME_SETTING, _DEFAULT_SNAPSHOT_TIME)
        )
    )
    seed_tables = find_seed_tables(
        spark, data_dir, without if with_log else [*without, JOB_LOG]
    )
    return Guide(
        Warehouse(spark, f"{root}/tables", seed_tables),
        f"{root}/outbound",
        settings,
        is_shared=False,
    )
