"""Model queries. Each model is trained on the older part of the snapshot and applied to the rest."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from airgrid.learning import related
from airgrid.learning.channel_profiles import cluster_channels
from airgrid.learning.delivery_risk import predict_delivery_risk
from airgrid.learning.durations import propose_durations
from airgrid.learning.genres import propose_genres
from airgrid.queries.snapshot import open_snapshot
from airgrid.sources.tables import EXPORT, GENRES, PROGRAMS, STAGING, TRACE


def genre_predict(
    spark: SparkSession, data_dir: str, holdout_days: int = 13
) -> DataFrame:
    """Predict a genre for each programme that has none or was created in the holdout period."""
    guide = open_snapshot(spark, data_dir)
    training_cutoff = datetime.combine(guide.settings.days_ago(holdout_days), time.min)
    return propose_genres(
        guide.read(PROGRAMS), guide.read(GENRES), training_cutoff, guide.settings
    )


def missing_duration_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a duration for each airing that has no valid end time or starts today or later."""
    guide = open_snapshot(spark, data_dir)
    return propose_durations(guide.read(STAGING), guide.settings.today, guide.settings)


def ack_failure_predict(
    spark: SparkSession, data_dir: str, holdout_days: int = 6
) -> DataFrame:
    """Predict the risk that each file in the holdout period is not processed."""
    guide = open_snapshot(spark, data_dir)
    return predict_delivery_risk(
        guide.read(TRACE),
        datetime.combine(guide.settings.days_ago(holdout_days), time.min),
    )


def channel_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the channels into eight clusters by genre mix."""
    return cluster_channels(open_snapshot(spark, data_dir).read(EXPORT))


def related_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five upcoming programmes for each programme's page."""
    guide = open_snapshot(spark, data_dir)
    return related.recommend_related_programs(
        guide.read(PROGRAMS), guide.read(EXPORT), guide.settings
    )
