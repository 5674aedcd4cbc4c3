"""Set-top box outputs: XML files and channel lineups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airgrid.operators.joins import lookup
from airgrid.operators.lineup import build_set_top_box_lineups
from airgrid.plans import xml_export
from airgrid.queries.snapshot import EXPORT_DAYS, open_snapshot
from airgrid.sources.tables import CHANNELS, SERVICES
from airgrid.sources.xml_guides import read_xml_guides


def publish_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each satellite channel's XML file and return the written events, with filler titles set to null."""
    guide = open_snapshot(spark, data_dir)
    xml_export.publish_xml(guide, EXPORT_DAYS)
    headers_df, events_df = read_xml_guides(spark, xml_export.xml_folder(guide))
    return lookup(events_df, headers_df, "channel_id").selectExpr(
        "channel_id",
        "position",
        "xml_name",
        "broadcast_id",
        "is_filler",
        "start_utc",
        "end_utc",
        "if(is_filler, NULL, title_en) AS title_en",
        "if(is_filler, NULL, title_vi) AS title_vi",
        "short_summary_vi",
        "genre_vi",
    )


def stb_lineup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered channel lineup for each set-top box type."""
    guide = open_snapshot(spark, data_dir)
    return build_set_top_box_lineups(guide.read(SERVICES), guide.read(CHANNELS))
