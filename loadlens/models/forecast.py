"""Forecast next-day call volume per procedure and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.functions.clock import HOUR, period_start
from loadlens.functions.numbers import or_zero, sum_or_zero
from loadlens.operators.calls import get_completed_calls
from loadlens.operators.polls import last_day_start
from loadlens.storage.scratch import materialize

# A day's weight halves every week, and is quartered if its type (weekday or weekend) differs from the target day's.
_HALF_LIFE_DAYS = 7
_DAY_TYPE_MISMATCH_WEIGHT = 0.25

# Shrinkage strength: the weighted call count at which the procedure and database hourly profiles have equal weight.
_PRIOR_CALLS = 300


def _is_weekend(ts: Column) -> Column:
    return F.weekday(ts) >= 5


def forecast_hourly_calls(events: DataFrame) -> DataFrame:
    """Return hourly ``forecast_calls`` and ``actual_calls`` on the last day for each procedure called before that day.

    Each procedure's weighted mean daily volume is distributed by its hourly profile, shrunk towards the database-wide
    profile. A rarely called procedure therefore follows business hours, while a busy nightly job keeps its own pattern.
    """
    hourly_counts = materialize(
        get_completed_calls(events, ["object_id"], also=["event_ts"])
        .groupBy("object_id", period_start("event_ts", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("calls"))
    )
    target_day = last_day_start(hourly_counts, "hour_start")
    hour_start = F.col("hour_start")
    history = hourly_counts.filter(hour_start < target_day)
    age_days = F.date_diff(last_day_start(history, "hour_start"), hour_start)
    day_type_weight = F.when(
        _is_weekend(hour_start) == _is_weekend(target_day), 1
    ).otherwise(_DAY_TYPE_MISMATCH_WEIGHT)
    history = history.withColumn(
        "weight", day_type_weight * F.pow(0.5, age_days / _HALF_LIFE_DAYS)
    )

    weighted_calls = F.col("calls") * F.col("weight")
    calls_by_hour = F.array(
        *[
            sum_or_zero(F.when(F.hour(hour_start) == hour, weighted_calls))
            for hour in range(24)
        ]
    )
    hourly_profile = F.struct(
        calls_by_hour.alias("by_hour"), F.sum(weighted_calls).alias("calls")
    )
    total_day_weight = (
        history.select(hour_start.cast("date"), "weight")
        .distinct()
        .agg(F.sum("weight"))
    )

    global_share = F.col("common.by_hour")[F.col("hour")] / F.col("common.calls")
    smoothed_share = (F.col("own_in_hour") + _PRIOR_CALLS * global_share) / (
        F.col("own.calls") + _PRIOR_CALLS
    )
    return (
        history.groupBy("object_id")
        .agg(hourly_profile.alias("own"))
        .withColumns(
            {
                "common": history.agg(hourly_profile).scalar(),
                "days": total_day_weight.scalar(),
            }
        )
        .select("*", F.posexplode("own.by_hour").alias("hour", "own_in_hour"))
        .withColumn("hour_start", F.timestamp_add("HOUR", "hour", target_day))
        .withColumn(
            "forecast_calls", F.col("own.calls") / F.col("days") * smoothed_share
        )
        .join(
            hourly_counts.filter(hour_start >= target_day),
            ["object_id", "hour_start"],
            "left",
        )
        .select(
            "object_id",
            "hour_start",
            or_zero("calls").alias("actual_calls"),
            "forecast_calls",
        )
    )
