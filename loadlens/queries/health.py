"""Health checks for input data, the plan cache and server memory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from loadlens.distributed.parallelism import map_concurrently
from loadlens.jobs import ingest
from loadlens.operators import audit, memory, plan_cache, polls
from loadlens.queries.workload import DEFAULT_SCOPE, Scope, Workload
from loadlens.schemas import TELEMETRY_KEYS
from loadlens.storage.tracking import TrackingStore


def ingest_telemetry(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Ingest all three kinds of telemetry into history tables by date, and return a row count reconciliation."""
    workload = Workload(spark, folder, scope)
    store = TrackingStore.temporary(spark)

    def ingest_kind(kind: str) -> DataFrame:
        return ingest.ingest_telemetry(
            store, workload.path_of(f"{kind}_snapshots"), kind, database=scope.database
        )

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, ingest_kind, TELEMETRY_KEYS)
    )


def audit_catalog(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find IDs and listed names that have no match in the catalog."""
    workload = Workload(spark, folder, scope)
    manual_lists = workload.tracked_tables, workload.candidate_lines
    return audit.audit_catalog(
        workload.objects, workload.dependencies, workload.partitions, *manual_lists
    )


def collector_outages(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find gaps of more than two minutes between a collector's polls."""
    workload = Workload(spark, folder, scope)
    return polls.find_collector_outages(
        workload.procedure_snapshots,
        workload.index_snapshots,
        workload.counter_snapshots,
    )


def procedure_hourly_load(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute each procedure's executions, reads, CPU and elapsed time per hour."""
    return plan_cache.compute_hourly_load(
        Workload(spark, folder, scope).procedure_polls(), scope.peak_hours
    )


def plan_cache_churn(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Measure each procedure's recompilation frequency and plan lifetimes."""
    return plan_cache.compute_cache_churn(
        Workload(spark, folder, scope).procedure_polls()
    )


def plan_regressions(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find recompilations that at least doubled a procedure's CPU per call."""
    return plan_cache.find_plan_regressions(
        Workload(spark, folder, scope).procedure_polls()
    )


def track_page_life(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Store and return each server's page life expectancy history."""
    return ingest.track_page_life(
        TrackingStore.temporary(spark), Workload(spark, folder, scope).counter_snapshots
    )


def page_life_low_episodes(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find episodes in which a server's page life expectancy stayed below five minutes."""
    return memory.find_low_page_life_episodes(
        memory.get_page_life_readings(Workload(spark, folder, scope).counter_snapshots)
    )


def memory_pressure_suspects(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the top three procedures by physical reads around each sharp drop in page life expectancy."""
    workload = Workload(spark, folder, scope)
    readings = memory.get_page_life_readings(workload.counter_snapshots)
    return memory.find_memory_pressure_suspects(
        readings, workload.procedure_polls(), scope.server
    )


def page_life_read_correlation(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the correlation between each procedure's hourly physical reads and page life expectancy."""
    workload = Workload(spark, folder, scope)
    readings = memory.get_page_life_readings(workload.counter_snapshots)
    return memory.compute_read_correlation(
        readings, workload.procedure_polls(), scope.server
    )
