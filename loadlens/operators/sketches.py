"""Approximate call statistics from mergeable, bounded-size sketches, for when exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.functions.numbers import decimal_literal
from loadlens.operators.calls import get_completed_calls, filter_completion_events
from loadlens.storage.scratch import materialize

# 2**14 HyperLogLog registers: at most about 8 KB, with a standard error under one percent.
_SKETCH_BITS = 14

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}

# Hash buckets per possible heavy hitter, sized so that few infrequent texts collide with a heavy hitter.
_BUCKETS_PER_HEAVY_HITTER = 64


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate a HyperLogLog sketch. Values are hashed first, as the sketch itself would skip empty strings."""
    return F.hll_sketch_agg(F.xxhash64(value), _SKETCH_BITS)


def compute_latency_quantiles(events: DataFrame) -> DataFrame:
    """Estimate each procedure's median and tail latency, along with its exact call count and maximum duration."""
    quantiles = F.percentile_approx(
        "duration_us", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        get_completed_calls(events, ["object_id", "duration_us"])
        .groupBy("object_id")
        .agg(
            F.count("*").alias("calls"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
            F.max("duration_us").alias("max_us"),
        )
    )


def find_heavy_hitter_calls(events: DataFrame, share: float = 0.001) -> DataFrame:
    """Return the lowercased call texts that make up at least ``share`` of all calls.

    The first pass counts calls in a fixed number of hash buckets without shuffling any text. A heavy hitter's bucket
    always reaches the threshold, so the second pass counts only the texts in such buckets, of which there are at most
    ``1 / share``.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    calls = (
        filter_completion_events(events, ["text_data"])
        .select("event_id", F.lower("text_data").alias("call_text"))
        .withColumn(
            "counter",
            F.pmod(
                F.xxhash64("call_text"), F.lit(round(_BUCKETS_PER_HEAVY_HITTER / share))
            ),
        )
    )
    call_count = F.count_distinct("event_id").alias("approx_calls")
    meets_threshold = F.col("approx_calls") >= F.col("total_calls") * decimal_literal(
        share
    )
    bucket_counts = calls.groupBy("counter").agg(call_count)
    candidate_buckets = materialize(
        bucket_counts.withColumn(
            "total_calls", bucket_counts.agg(F.sum("approx_calls")).scalar()
        )
        .filter(meets_threshold)
        .select("counter", "total_calls")
    )
    return (
        calls.join(candidate_buckets, "counter")
        .groupBy("call_text")
        .agg(call_count, F.max("total_calls").alias("total_calls"))
        .filter(meets_threshold)
    )


def build_daily_call_sketches(events: DataFrame) -> DataFrame:
    """Count calls and build a ``sketch`` of their distinct lowercased texts, per procedure and day."""
    call_date = F.col("event_ts").cast("date").alias("call_date")
    return (
        filter_completion_events(events, ["object_id", "text_data"])
        .select(
            "event_id",
            "object_id",
            call_date,
            F.xxhash64(F.lower("text_data")).alias("text_hash"),
        )
        .distinct()
        .groupBy("object_id", "call_date")
        .agg(F.count("*").alias("calls"), distinct_sketch("text_hash").alias("sketch"))
    )


def estimate_cumulative_distinct_calls(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct call counts. The window holds one sketch per day."""
    cumulative_window = (
        Window.partitionBy("object_id")
        .orderBy("call_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sketches.select(
        "object_id",
        "call_date",
        "calls",
        F.least(F.hll_sketch_estimate("sketch"), "calls").alias("approx_distinct_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "approx_distinct_to_date"
        ),
    )
