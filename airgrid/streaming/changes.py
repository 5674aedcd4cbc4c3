"""Streaming jobs over incoming export rows. None keeps streaming state: aggregates are stored by batch id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airgrid.functions.sql import exprs
from airgrid.functions.times import MINUTE, truncate_timestamp
from airgrid.operators.airings import IS_DELETED, filter_in_window, filter_live
from airgrid.operators.joins import pushdown_predicate
from airgrid.operators.lineup import get_satellite_channels
from airgrid.operators.ordered import first_per_group
from airgrid.plans import lookups
from airgrid.plans.context import Guide
from airgrid.plans.unsent import EXPORT_CHANGES, UNSENT_CHANGES, refresh_unsent_changes
from airgrid.plans.xml_export import publish_xml, xml_folder
from airgrid.sources.tables import EXPORT, SERVICES, Table
from airgrid.sources.xml_guides import channels_on_file
from airgrid.streaming.runner import start_job

# The channels whose XML files each batch invalidates.
STALE_CHANNELS = Table("stale_channels", "batch_id bigint, channel_id bigint")

BURSTS = Table(
    "change_bursts",
    """channel_id bigint, first_change timestamp_ntz, last_change timestamp_ntz, row_count bigint,
    first_day date, last_day date""",
    key=("channel_id",),
)
BURST_SLICES = Table(
    "change_burst_slices",
    f"batch_id bigint, slice timestamp_ntz, {BURSTS.schema}",
    key=("batch_id", "channel_id", "slice"),
    order=("channel_id",),
)
_BURST_AGGREGATES = (
    "min(first_change) AS first_change",
    "max(last_change) AS last_change",
    "sum(row_count) AS row_count",
    "min(first_day) AS first_day",
    "max(last_day) AS last_day",
)


def keep_xml_current(
    guide: Guide, rows: DataFrame, every: str | None = None, days: int = 7
) -> StreamingQuery:
    """Upsert incoming export rows and rewrite the XML files of the affected channels.

    Missing channel files are backfilled first. When the date changes, run the full XML export once.
    """
    channels_df = get_satellite_channels(guide.read(SERVICES))
    missing_channels_df = channels_df.join(
        channels_on_file(guide.spark, xml_folder(guide)), "channel_id", "left_anti"
    )
    if not missing_channels_df.isEmpty():
        publish_xml(guide, days, changed=missing_channels_df)

    def publish_batch(guide: Guide, batch_df: DataFrame, batch_id: int) -> None:
        # Moving an airing also invalidates its previous channel. Record that channel before the upsert overwrites it
        # in the export table. A replayed batch adds to the channels recorded by its earlier attempt.
        lookups.ensure_lookups(guide.warehouse)
        airings = lookups.locate_airings(guide.warehouse, batch_df)
        affected_files = airings.files(EXPORT)
        visible_df = filter_live(
            filter_in_window(
                airings.among(affected_files.rows).unionByName(batch_df),
                guide.settings.export_window(days),
            )
        )
        previous_stale_df = guide.read(STALE_CHANNELS).where(f"batch_id = {batch_id}")
        stale_df = previous_stale_df.unionByName(
            visible_df.selectExpr(f"{batch_id}L AS batch_id", "channel_id")
        ).distinct()
        affected_channels_df = guide.warehouse.replace(STALE_CHANNELS, stale_df).rows
        lookups.reserve_program_ids(guide.warehouse, batch_df)
        affected_files.replace(
            affected_files.merged(
                first_per_group(batch_df, EXPORT.key, ["date_inserted DESC"]),
                airings.ids,
            )
        )
        publish_xml(guide, days, changed=affected_channels_df)

    return start_job(guide, "keep_xml_current", rows, publish_batch, every)


def track_unsent_changes(
    guide: Guide, rows: DataFrame, every: str | None = None, days: int = 7
) -> StreamingQuery:
    """Track the changes not yet sent to each partner, refreshing the services affected by each batch."""

    def update_unsent_changes(guide: Guide, batch_df: DataFrame, batch_id: int) -> None:
        count_exprs = exprs(
            "count(*) AS row_count", f"count_if({IS_DELETED}) AS deleted_count"
        )
        changes_df = (
            batch_df.selectExpr("*", f"{batch_id} AS batch_id")
            .groupBy(*EXPORT_CHANGES.key)
            .agg(*count_exprs)
        )
        upserted_df = guide.warehouse.merge(
            EXPORT_CHANGES, changes_df, f"batch_id = {batch_id}"
        )
        refresh_unsent_changes(guide, days, upserted_df.select("channel_id").distinct())

    return start_job(
        guide,
        "track_unsent_changes",
        rows,
        update_unsent_changes,
        every,
        own=(EXPORT_CHANGES, UNSENT_CHANGES),
    )


def track_bursts(
    guide: Guide, rows: DataFrame, every: str | None = None, gap_minutes: int = 30
) -> StreamingQuery:
    """Sessionize each channel's changes into bursts, in which consecutive changes are at most ``gap_minutes`` apart.

    Changes within one time slice of that length always belong to the same burst, so each batch is only pre-aggregated
    by slice. A channel's bursts are then rebuilt from its slices, so a late row can merge two bursts at any time.
    """

    def rebuild_bursts(guide: Guide, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = batch_df.where("channel_id <> 0").selectExpr(
            f"{batch_id} AS batch_id",
            "channel_id",
            f"{truncate_timestamp('date_inserted', gap_minutes * MINUTE)} AS slice",
            "1 AS row_count",
            *(f"date_inserted AS {bound}_change" for bound in ("first", "last")),
            *(f"guide_day AS {bound}_day" for bound in ("first", "last")),
        )
        batch_slices_df = changes_df.groupBy(*BURST_SLICES.key).agg(
            *exprs(*_BURST_AGGREGATES)
        )
        affected_channels_df = (
            guide.warehouse.merge(
                BURST_SLICES, batch_slices_df, f"batch_id = {batch_id}"
            )
            .select("channel_id")
            .distinct()
        )
        stored_slices_df = guide.read(
            BURST_SLICES, pushdown_predicate(affected_channels_df, "channel_id")
        ).join(affected_channels_df, "channel_id", "left_semi")
        guide.warehouse.merge(
            BURSTS, _sessionize_changes(stored_slices_df, gap_minutes)
        )

    return start_job(
        guide, "track_bursts", rows, rebuild_bursts, every, own=(BURST_SLICES, BURSTS)
    )


def _sessionize_changes(slices_df: DataFrame, gap_minutes: int) -> DataFrame:
    # Each window partition has one row per time slice, regardless of how many changes the channel has.
    window_spec = "OVER (PARTITION BY channel_id ORDER BY slice)"
    exceeds_gap = f"first_change > lag(last_change) {window_spec} + INTERVAL {gap_minutes} MINUTES"
    return (
        slices_df.groupBy("channel_id", "slice")
        .agg(*exprs(*_BURST_AGGREGATES))
        .selectExpr("*", f"{exceeds_gap} AS after_pause")
        .selectExpr("*", f"count_if(after_pause) {window_spec} AS burst")
        .groupBy("channel_id", "burst")
        .agg(*exprs(*_BURST_AGGREGATES))
    )
