"""Queries that analyze the server trace."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadlens.jobs import traces as jobs
from loadlens.operators import blocking, calls, sketches, traces, traffic
from loadlens.operators.catalog import get_table_dependencies
from loadlens.operators.co_calls import co_call_rules
from loadlens.operators.tuning_effect import tuning_effect
from loadlens.queries.workload import DEFAULT_SCOPE, Scope, Workload
from loadlens.storage.tracking import TrackingStore

DEFAULT_RELEASE = datetime(2025, 2, 6, 12)


def capture_finalist_trace(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Capture the finalists' call and transaction events for replay."""
    workload = Workload(spark, folder, scope)
    store = TrackingStore.temporary(spark)
    return jobs.capture_finalist_trace(
        store, workload.trace_events, workload.finalist_names(), database=scope.database
    )


def trace_call_pairs(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Pair each call's start and completion events, keeping unmatched events."""
    return traces.pair_call_events(Workload(spark, folder, scope).events())


def trace_transactions(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Summarize each transaction's duration, call count and outcome."""
    return traces.summarize_transactions(Workload(spark, folder, scope).events())


def peak_session_concurrency(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute peak concurrent sessions per hour, to validate the configured peak hours against actual traffic."""
    return traces.compute_session_concurrency(
        Workload(spark, folder, scope).events(), scope.peak_hours
    ).drop("database_name")


def sample_trace_sessions(
    spark: SparkSession,
    folder: str,
    scope: Scope = DEFAULT_SCOPE,
    fraction: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Return a deterministic sample of complete sessions to use as a smaller replay workload."""
    return traces.sample_sessions(
        Workload(spark, folder, scope).events(), fraction, seed
    )


def call_templates(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate call counts and costs per template (the call text with literals masked)."""
    return calls.aggregate_call_templates(Workload(spark, folder, scope).events())


def slow_call_outliers(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find outlier calls whose duration is far above their procedure's median."""
    return calls.slow_outliers(Workload(spark, folder, scope).events())


def blocking_suspects(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """For each slow outlier call, find other sessions' transactions that were open on its tables while it ran."""
    workload = Workload(spark, folder, scope)
    return blocking.blocking_suspects(
        workload.events(), workload.edges(), workload.objects
    )


def measure_tuning_effect(
    spark: SparkSession,
    folder: str,
    scope: Scope = DEFAULT_SCOPE,
    release: datetime = DEFAULT_RELEASE,
) -> DataFrame:
    """Compare each procedure's durations before and after a release and test for statistical significance."""
    return tuning_effect(Workload(spark, folder, scope).events(), release)


def repeat_calls_between_writes(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count each procedure's repeat calls with no write to its tables since the previous identical call."""
    workload = Workload(spark, folder, scope)
    return calls.repeats_between_writes(
        workload.events(),
        workload.index_polls(),
        get_table_dependencies(workload.dependencies, workload.objects),
    )


def procedure_co_call_rules(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Mine association rules for procedures called in the same session, to find merge or prefetch candidates."""
    return co_call_rules(Workload(spark, folder, scope).events())


def cache_lifetime_hit_rates(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate each procedure's cache hit rate and time saved for TTLs of a minute, ten minutes, an hour and a day."""
    return traffic.cache_hit_rates(Workload(spark, folder, scope).events())


def session_call_loops(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find batching candidates: runs of three or more consecutive calls to the same procedure in a session."""
    return traffic.call_loops(Workload(spark, folder, scope).events())


def observed_peak_hours(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find the shortest hour range covering 80% of each day's calls, to help configure the funnel's peak hours."""
    return traffic.find_peak_hours(Workload(spark, folder, scope).events())


def approx_call_latency_quantiles(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate median and tail call latency per procedure."""
    return sketches.compute_latency_quantiles(Workload(spark, folder, scope).events())


def approx_heavy_calls(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find heavy hitters: call texts that account for at least 0.1% of all calls."""
    return sketches.find_heavy_hitter_calls(Workload(spark, folder, scope).events())


def approx_distinct_calls_to_date(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate cumulative distinct calls per procedure and day from stored daily sketches."""
    events = Workload(spark, folder, scope).trace_events
    store = TrackingStore.temporary(spark)
    return sketches.estimate_cumulative_distinct_calls(
        jobs.summarize_daily_calls(store, events, database=scope.database)
    )
