"""Analyze traffic patterns to guide funnel and cache configuration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.distributed.timeline import highest, nearest_non_null
from loadlens.functions.clock import DAY, HOUR, MINUTE, seconds_between
from loadlens.functions.numbers import decimal_literal, sum_or_zero
from loadlens.operators.calls import get_calls_with_previous_ts, get_completed_calls
from loadlens.operators.traces import session_timeline
from loadlens.storage.scratch import keeps_only_result, materialize

CACHE_TTLS_S = (MINUTE, 10 * MINUTE, HOUR, DAY)


@keeps_only_result
def cache_hit_rates(
    events: DataFrame, lifetimes_s: Sequence[int] = CACHE_TTLS_S
) -> DataFrame:
    """Estimate cache hits and time saved per procedure and TTL, assuming that each access resets the TTL.

    Invalidation by writes is ignored, so the result is an upper bound. All TTLs are evaluated in one pass.
    """
    idle_s = seconds_between("previous_ts", "event_ts")
    ttl_metrics = [
        F.struct(
            F.lit(ttl_s).alias("lifetime_s"),
            F.count("*").alias("calls"),
            F.count_if(idle_s <= ttl_s).alias("hits"),
            sum_or_zero(F.when(idle_s <= ttl_s, F.col("duration_us"))).alias(
                "saved_us"
            ),
        )
        for ttl_s in lifetimes_s
    ]
    return (
        get_calls_with_previous_ts(events)
        .groupBy("object_id")
        .agg(F.array(*ttl_metrics).alias("outcomes"))
        .select("object_id", F.inline("outcomes"))
        .withColumn("hit_share", F.col("hits") / F.col("calls"))
    )


@keeps_only_result
def call_loops(events: DataFrame, min_calls: int = 3) -> DataFrame:
    """Find runs of consecutive calls to one procedure in a session, which a single set-based call might replace."""
    calls = get_completed_calls(
        events, ["object_id"], also=["session_id", "event_ts", "duration_us"]
    )
    timeline = session_timeline()
    run_start_id = F.when(
        ~F.col("previous_id").eqNullSafe(F.col("object_id")), F.col("event_id")
    )
    calls_with_previous = materialize(
        timeline.before(calls, previous_id=nearest_non_null("object_id"))
    )
    return (
        timeline.before(calls_with_previous, earlier_start=highest(run_start_id))
        .groupBy(
            F.coalesce(run_start_id, "earlier_start").alias("first_event_id"),
            "session_id",
            "object_id",
        )
        .agg(
            F.count("*").alias("calls"),
            F.min("event_ts").alias("start_ts"),
            F.max("event_ts").alias("end_ts"),
            sum_or_zero("duration_us").alias("total_duration_us"),
        )
        .filter(F.col("calls") >= min_calls)
    )


def find_peak_hours(events: DataFrame, share: float = 0.8) -> DataFrame:
    """Find each day's observed peak hours: the shortest range of clock hours with at least ``share`` of its calls.

    Ties are broken by highest call count, then by earliest start.
    """
    hourly_counts = F.array(*[F.count_if(F.col("hour") == hour) for hour in range(24)])
    range_length = F.col("last_hour") - F.col("first_hour") + 1
    range_counts = F.slice("by_hour", F.col("first_hour") + 1, range_length)
    sort_key = F.struct(range_length, -F.col("peak_calls"), "first_hour")
    best_range = F.min_by(F.struct("first_hour", "last_hour", "peak_calls"), sort_key)
    return (
        get_completed_calls(events, ["event_ts"])
        .withColumn("hour", F.hour("event_ts"))
        .groupBy(F.col("event_ts").cast("date").alias("call_date"))
        .agg(F.count("*").alias("calls"), hourly_counts.alias("by_hour"))
        .withColumn("first_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("last_hour", F.explode(F.sequence("first_hour", F.lit(23))))
        .withColumn(
            "peak_calls",
            F.aggregate(
                range_counts, F.lit(0).cast("long"), lambda acc, calls: acc + calls
            ),
        )
        .filter(F.col("peak_calls") >= F.col("calls") * decimal_literal(share))
        .groupBy("call_date", "calls")
        .agg(best_range.alias("best"))
        .select("call_date", "calls", "best.*")
    )
