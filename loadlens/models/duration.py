"""Predict call duration from work metrics. A duration far above the prediction indicates waiting, not extra work."""

from __future__ import annotations

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.functions.numbers import or_zero
from loadlens.models.features import (
    build_feature_vector,
    linear_score,
    encode_time_of_day,
)
from loadlens.operators.calls import get_completed_calls
from loadlens.operators.polls import last_day_start
from loadlens.storage.scratch import keeps_only_result, materialize

WORK_METRICS = ["cpu_ms", "logical_reads", "row_count"]

# Shrinkage strength: the call count at which a procedure's mean and the global mean have equal weight.
_PRIOR_CALLS = 5

_MAX_LOG_DURATION = math.log(2**63)


def _log(col_name: str) -> Column:
    return F.when(F.col(col_name) >= 0, F.log1p(col_name))


@keeps_only_result
def predict_durations(events: DataFrame) -> DataFrame:
    """Return ``predicted_us`` for each call on the last day, using a model trained on earlier days.

    The model is a log-log linear regression plus each procedure's mean residual, shrunk towards zero.
    Missing work metrics are imputed with the procedure's mean on the log scale.
    """
    valid_events = events.filter(F.col("duration_us") >= 0)
    calls = materialize(
        get_completed_calls(
            valid_events, ["duration_us"], also=["event_ts", "object_id", *WORK_METRICS]
        )
    )
    is_training = F.col("event_ts") < last_day_start(calls, "event_ts")
    training = calls.filter(is_training)
    holdout = calls.filter(~is_training)

    mean_exprs = [F.avg(_log(name)).alias(f"typical_{name}") for name in WORK_METRICS]
    global_stats = training.agg(
        F.min("duration_us").alias("low"),
        F.max("duration_us").alias("high"),
        *mean_exprs,
    ).first()
    if global_stats.low == global_stats.high:
        return holdout.select(
            "event_id",
            "duration_us",
            F.lit(float(global_stats.low or 0)).alias("predicted_us"),
        )

    procedure_means = materialize(training.groupBy("object_id").agg(*mean_exprs))
    log_metrics = [
        F.coalesce(
            _log(name), f"typical_{name}", F.lit(global_stats[f"typical_{name}"] or 0.0)
        )
        for name in WORK_METRICS
    ]
    # CPU time has millisecond resolution, so the shortest calls must rely more on the other metrics.
    is_zero_cpu = (or_zero("cpu_ms") <= 0).cast("double")
    features = [
        *log_metrics,
        is_zero_cpu,
        *[is_zero_cpu * metric for metric in log_metrics],
        *encode_time_of_day("event_ts"),
    ]

    examples = materialize(
        training.join(procedure_means, "object_id", "left")
    ).withColumn("label", _log("duration_us"))
    model = LinearRegression(solver="normal", regParam=1e-4).fit(
        examples.select(build_feature_vector(*features), "label")
    )
    prediction = linear_score(model, features)
    shrunk_residual = F.sum(F.col("label") - prediction) / (F.count("*") + _PRIOR_CALLS)
    procedure_stats = materialize(
        examples.groupBy(procedure_means.columns).agg(
            shrunk_residual.alias("correction")
        )
    )

    log_duration = F.least(prediction + or_zero("correction"), F.lit(_MAX_LOG_DURATION))
    return holdout.join(procedure_stats, "object_id", "left").select(
        "event_id",
        "duration_us",
        F.greatest(F.expm1(log_duration), F.lit(0.0)).alias("predicted_us"),
    )
