"""Predict whether a call will be repeated exactly, and therefore whether its result is worth caching."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.distributed.timeline import highest, lowest, total
from loadlens.functions.clock import DAY, HOUR, seconds_between, add_seconds
from loadlens.functions.numbers import or_zero
from loadlens.models.features import (
    build_feature_vector,
    linear_score,
    encode_time_of_day,
)
from loadlens.operators.calls import call_timeline, fingerprint_calls
from loadlens.operators.polls import last_day_start
from loadlens.storage.scratch import keeps_only_result, materialize


def _build_labeled_calls(events: DataFrame, horizon_s: float) -> DataFrame:
    """Return each call with running counts over earlier calls and a ``repeated`` label derived from later calls."""
    text_timeline = call_timeline("object_id", "text_id")
    calls = text_timeline.after(
        materialize(fingerprint_calls(events)), next_ts=lowest("event_ts")
    )
    calls = text_timeline.before(
        materialize(calls),
        previous_ts=highest("event_ts"),
        first_ts=lowest("event_ts"),
        same_calls=total(F.lit(1)),
    )
    was_quick_repeat = (seconds_between("previous_ts", "event_ts") <= horizon_s).cast(
        "int"
    )
    is_repeated = F.coalesce(
        seconds_between("event_ts", "next_ts") <= horizon_s, F.lit(False)
    )
    calls = materialize(
        calls.withColumn("repeated", is_repeated).drop("text_id", "next_ts")
    )
    return call_timeline("object_id").before(
        calls, all_calls=total(F.lit(1)), quick_repeats=total(was_quick_repeat)
    )


def _feature_columns() -> list[Column]:
    same_text_calls = or_zero("same_calls")
    procedure_calls = or_zero("all_calls")
    since_first_seen_s = or_zero(seconds_between("first_ts", "event_ts")).cast("double")
    return [
        same_text_calls == 0,
        F.log1p(same_text_calls * DAY / (since_first_seen_s + DAY)),
        F.log1p(or_zero(seconds_between("previous_ts", "event_ts"))),
        same_text_calls / (procedure_calls + 1),
        or_zero("quick_repeats") / (procedure_calls + 1),
        F.log1p(procedure_calls),
        *encode_time_of_day("event_ts"),
    ]


@keeps_only_result
def predict_repeats(events: DataFrame, horizon_s: float = HOUR) -> DataFrame:
    """Return ``repeat_probability`` and the ``repeated`` label for last-day calls whose horizon ends within the trace.

    Fits a logistic regression on the frequency and recency of the same call text and on the procedure's repeat rate.
    To avoid label leakage, training uses only calls whose horizon ends before the last day.
    """
    calls = materialize(_build_labeled_calls(events, horizon_s))
    last_day = last_day_start(calls, "event_ts")
    horizon_end = add_seconds("event_ts", horizon_s)
    holdout = calls.filter(
        (F.col("event_ts") >= last_day)
        & (horizon_end <= calls.agg(F.max("event_ts")).scalar())
    )
    features = _feature_columns()
    label = F.col("repeated").cast("double").alias("label")
    examples = calls.filter(horizon_end < last_day).select(
        build_feature_vector(*features), label
    )

    base_rate = examples.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
    if base_rate in (0, 1):
        return holdout.select(
            "event_id", "repeated", F.lit(base_rate).alias("repeat_probability")
        )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(examples)
    probability = 1 / (1 + F.exp(-linear_score(model, features)))
    return holdout.select(
        "event_id", "repeated", probability.alias("repeat_probability")
    )
