"""Predict the probability that a partner will not process a file, using logistic regression."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs, literal
from airgrid.operators.delivery import IS_PROCESSED, sent_files
from airgrid.operators.joins import lookup
from airgrid.operators.ordered import lag_value, with_window_columns, sum_preceding
from airgrid.sources.scratch import materialize, new_scratch_path

_FEATURES = {
    "partner": "partner",
    "time_of_day": "CAST(hour(created) DIV 3 AS STRING)",
    "size": "ln(1 + greatest(event_count, 0) / 100)",
    "first_file": "last_failed IS NULL",
    "last_failed": "coalesce(last_failed, 0)",
    "failure_rate": "(failures_before + 1) / (files_before + 5)",
}
_NUM_HASHED_FEATURES = 1 << 10


def predict_delivery_risk(trace_df: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Train on files created before ``train_cutoff`` and predict ``risk`` for those created at or after it.

    Features are the file's size, partner and time of day, plus the partner's acknowledgements of strictly earlier
    files for the same service. With no training data, the risk falls back to the service's smoothed failure rate.
    """
    files_df = materialize(
        _with_history_features(trace_df).selectExpr(
            "trace_id",
            "unprocessed",
            "CAST(unprocessed AS DOUBLE) AS label",
            f"created < {literal(train_cutoff)} AS is_example",
            *(f"{expression} AS {name}" for name, expression in _FEATURES.items()),
        )
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    train_df = hasher.transform(files_df.where("is_example"))
    inference_df = hasher.transform(files_df.where("NOT is_example"))
    if train_df.isEmpty():
        return inference_df.selectExpr(
            "trace_id", "partner", "unprocessed", "failure_rate AS risk"
        )

    # Save and reload the model to drop its training summary. The summary references the session, which cannot be
    # serialized for tasks once it has observed a metric.
    model_path = new_scratch_path(trace_df.sparkSession)
    LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(train_df).save(
        model_path
    )
    return (
        LogisticRegressionModel.load(model_path)
        .transform(inference_df)
        .select(
            "trace_id",
            "partner",
            "unprocessed",
            vector_to_array("probability")[1].alias("risk"),
        )
    )


def _with_history_features(trace_df: DataFrame) -> DataFrame:
    """Add delivery history features, grouping by timestamp first to avoid label leakage between simultaneous files."""
    service_keys = ["partner", "name_key"]
    files_df = sent_files(trace_df).selectExpr(
        "*", f"NOT {IS_PROCESSED} AS unprocessed"
    )
    counts_df = files_df.groupBy(*service_keys, "created").agg(
        *exprs("count(*) AS files", "count_if(unprocessed) AS failures")
    )
    history_df = with_window_columns(
        counts_df,
        service_keys,
        ["created"],
        files_before=sum_preceding("files"),
        failures_before=sum_preceding("failures"),
        last_failed=lag_value("failures / files"),
    )
    return lookup(files_df, history_df, [*service_keys, "created"])
