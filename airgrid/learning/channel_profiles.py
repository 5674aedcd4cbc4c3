"""Cluster channels by genre distribution using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airgrid.functions.sql import exprs
from airgrid.operators.airings import AIR_SECONDS, filter_timed
from airgrid.operators.joins import lookup
from airgrid.operators.ordered import number_rows
from airgrid.sources.scratch import materialize


def cluster_channels(
    export_df: DataFrame, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Return each channel's airtime, main genre and ``cluster``, clustering on airtime share per genre.

    Each channel profile is a sparse vector with one dimension per genre.
    """
    airtime_df = materialize(
        filter_timed(export_df)
        .groupBy("channel_id", "genre_id")
        .agg(*exprs(f"sum({AIR_SECONDS}) AS seconds"))
    )
    genre_index_df = number_rows(
        airtime_df.select("genre_id").distinct(), ["genre_id"], "axis", first=0
    )
    profiles_df = (
        lookup(airtime_df, genre_index_df, "genre_id", "inner", nulls_match=True)
        .groupBy("channel_id")
        .agg(
            *exprs(
                "sum(seconds) AS air_seconds",
                "min(struct(-seconds AS most_first, genre_id)).genre_id AS main_genre_id",
                "sort_array(collect_list(struct(axis, seconds))) AS features",
            )
        )
    )
    num_genres = genre_index_df.count()
    if not num_genres:
        return profiles_df.selectExpr("* EXCEPT (features)", "0 AS cluster")

    # Spark has no function that builds a sparse vector, but it can parse one from JSON.
    shares = "transform(features.seconds, seconds -> seconds / air_seconds)"
    fields = f"named_struct('type', 0, 'size', {num_genres}, 'indices', features.axis, 'values', {shares})"
    vector = F.from_json(
        F.expr(f"to_json(struct({fields} AS vector))"),
        StructType().add("vector", VectorUDT()),
    ).vector
    features_df = materialize(profiles_df.withColumn("features", vector))
    # The block solver fails when there are fewer distinct profiles than clusters.
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, solver="row", predictionCol="cluster"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
