"""Derive load time series and recompilation metrics from plan cache counters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.distributed.ranking import exact_median
from loadlens.distributed.timeline import Timeline, highest, nearest_non_null
from loadlens.functions.clock import DAY, HOUR, minute_boundaries_between, period_start
from loadlens.functions.numbers import or_zero
from loadlens.settings import PROCEDURE, PeakHours
from loadlens.storage.scratch import materialize

PLAN_KEY = ["object_id", "plan_id"]

# Maps each load metric to the cumulative counter that its deltas are computed from.
LOAD_COUNTERS = {
    "executions": "execution_count",
    "physical_reads": "total_physical_reads",
    "worker_time": "total_worker_time",
    "elapsed_time": "total_elapsed_time",
}


def filter_procedure_plans(snapshots: DataFrame) -> DataFrame:
    """Filter snapshots to stored procedure plans."""
    return snapshots.filter(F.col("object_type") == PROCEDURE)


def _aggregate_plan_maxima(
    snapshots: DataFrame, metrics: Sequence[str], *by: str
) -> DataFrame:
    """Return each plan's maximum counter values. Duplicates do not affect a maximum, so no deduplication is needed."""
    max_exprs = [
        F.greatest(F.max(LOAD_COUNTERS[name]), F.lit(0)).alias(name) for name in metrics
    ]
    return filter_procedure_plans(snapshots).groupBy(*PLAN_KEY, *by).agg(*max_exprs)


def compute_plan_deltas(
    snapshots: DataFrame,
    time_col: str,
    metrics: Sequence[str],
    slice_seconds: int = HOUR,
) -> DataFrame:
    """Compute each counter's increase over its previous high-water mark, per plan and ``time_col`` value."""
    timeline = Timeline.by_time(PLAN_KEY, time_col, slice_seconds=slice_seconds)
    with_previous_max = timeline.before(
        _aggregate_plan_maxima(snapshots, metrics, time_col),
        **{f"{m}_mark": highest(m) for m in metrics},
    )
    delta_exprs = [
        F.greatest(F.col(name) - or_zero(f"{name}_mark"), F.lit(0)).alias(name)
        for name in metrics
    ]
    return with_previous_max.select(*PLAN_KEY, time_col, *delta_exprs)


def compute_hourly_deltas(
    snapshots: DataFrame, metrics: Sequence[str] = tuple(LOAD_COUNTERS)
) -> DataFrame:
    """Compute each procedure's load per clock hour.

    Per-poll deltas sum to the change in the high-water mark, so each hour's polls are first reduced to their maximum.
    """
    hourly = snapshots.withColumn("hour_start", period_start("poll_ts", HOUR))
    return (
        compute_plan_deltas(hourly, "hour_start", metrics, slice_seconds=DAY)
        .groupBy("object_id", "hour_start")
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )


def compute_hourly_load(snapshots: DataFrame, peak_hours: PeakHours) -> DataFrame:
    """Compute executions, physical reads, CPU and elapsed time per procedure and hour, with an ``on_peak`` flag."""
    return compute_hourly_deltas(snapshots).select(
        "object_id",
        "hour_start",
        peak_hours.cover("hour_start").alias("on_peak"),
        *LOAD_COUNTERS,
    )


def compute_total_load(snapshots: DataFrame) -> DataFrame:
    """Compute each procedure's total load by summing its plans' maximum counter values, which requires no sort."""
    return (
        _aggregate_plan_maxima(snapshots, list(LOAD_COUNTERS))
        .groupBy("object_id")
        .agg(*[F.sum(name).alias(name) for name in LOAD_COUNTERS])
    )


def compute_cache_churn(snapshots: DataFrame) -> DataFrame:
    """Compute each procedure's total, single-use and maximum concurrent plan counts, and its median plan lifetime."""
    snapshots = filter_procedure_plans(snapshots)
    lifetime = F.greatest(
        minute_boundaries_between(F.min("cached_time"), F.max("last_execution_time")),
        F.lit(0),
    )
    plans = materialize(
        snapshots.groupBy(*PLAN_KEY).agg(
            F.max("execution_count").alias("executions"), lifetime.alias("lifetime")
        )
    )
    counts = plans.groupBy("object_id").agg(
        F.count("*").alias("plan_count"),
        F.count_if(F.col("executions") == 1).alias("single_use_plans"),
    )
    max_concurrent_plans = (
        snapshots.groupBy("object_id", "poll_ts")
        .agg(F.count_distinct("plan_id").alias("plans"))
        .groupBy("object_id")
        .agg(F.max("plans").alias("max_plans_at_once"))
    )
    medians = exact_median(plans, "object_id", "lifetime").select(
        "object_id", F.col("median").alias("median_lifetime_minutes")
    )
    return counts.join(max_concurrent_plans, "object_id").join(medians, "object_id")


def find_plan_regressions(
    snapshots: DataFrame, factor: float = 2, min_executions: int = 10
) -> DataFrame:
    """Find plans whose CPU per call is at least ``factor`` times that of the procedure's previous plan.

    Each plan is evaluated on its latest complete snapshot, and only if it has enough executions for a reliable average.
    """
    plans = (
        filter_procedure_plans(snapshots)
        .dropna(subset=["execution_count", "total_worker_time"])
        .groupBy(*PLAN_KEY)
        .agg(
            *[
                F.max_by(c, "poll_ts").alias(c)
                for c in ("cached_time", "execution_count", "total_worker_time")
            ]
        )
        .filter(
            (F.col("execution_count") >= max(min_executions, 1))
            & (F.col("total_worker_time") > 0)
        )
        .select(
            *PLAN_KEY,
            "cached_time",
            (F.col("total_worker_time") / F.col("execution_count")).alias(
                "cpu_per_call"
            ),
        )
    )
    return (
        Timeline.by_time(["object_id"], "cached_time", "plan_id")
        .before(
            plans,
            previous_plan_id=nearest_non_null("plan_id"),
            previous_cpu_per_call=nearest_non_null("cpu_per_call"),
        )
        .filter(F.col("cpu_per_call") >= factor * F.col("previous_cpu_per_call"))
    )
