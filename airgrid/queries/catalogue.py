"""Programme catalogue queries: duplicates, missing translations and indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airgrid.operators.catalogue import (
    count_airings,
    cluster_duplicate_programs,
    find_misspelt_titles,
)
from airgrid.operators.joins import lookup
from airgrid.operators.search import build_vocabulary
from airgrid.plans.catalogue import build_title_index, merge_duplicate_programs
from airgrid.queries.snapshot import open_snapshot
from airgrid.reports import programs as reports
from airgrid.sources.tables import BROADCASTS, EXPORT, PROGRAMS


def program_duplicate_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge programmes that share a code and return each removed duplicate with its counts of reassigned airings."""
    guide = open_snapshot(spark, data_dir)
    broadcast_counts_df = count_airings(guide.read(BROADCASTS), "broadcasts_moved")
    export_counts_df = count_airings(guide.read(EXPORT), "export_rows_moved")
    removed_df = merge_duplicate_programs(guide)
    survivor_counts_df = count_airings(guide.read(BROADCASTS), "survivor_broadcasts")
    moved_counts_df = removed_df.join(broadcast_counts_df, "program_id", "left").join(
        export_counts_df, "program_id", "left"
    )
    return lookup(
        moved_counts_df,
        survivor_counts_df.withColumnRenamed("program_id", "survivor_id"),
        "survivor_id",
    ).fillna(0)


def program_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster catalogue entries that represent the same programme under different codes or spellings."""
    guide = open_snapshot(spark, data_dir)
    return cluster_duplicate_programs(guide.read(PROGRAMS), guide.read(BROADCASTS))


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles in the same genre that differ by a typo."""
    return find_misspelt_titles(open_snapshot(spark, data_dir).read(PROGRAMS))


def program_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each programme's premiere and reruns."""
    guide = open_snapshot(spark, data_dir)
    return reports.summarize_reruns(guide.read(BROADCASTS), guide.read(PROGRAMS))


def translation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing translations in each source's catalogue."""
    guide = open_snapshot(spark, data_dir)
    return reports.count_missing_translations(
        guide.read(PROGRAMS), guide.read(EXPORT), guide.settings
    )


def credits_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return directors and cast members with their next appearance."""
    guide = open_snapshot(spark, data_dir)
    return reports.build_credits_index(
        guide.read(PROGRAMS), guide.read(EXPORT), guide.settings
    )


def title_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the title index and return each indexed word with its next airing."""
    return build_vocabulary(build_title_index(open_snapshot(spark, data_dir)))
