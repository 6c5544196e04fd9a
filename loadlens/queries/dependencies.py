"""Queries over the database object dependency graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadlens.graph import components, coverage, cycles, layers, mentions, paths, reach
from loadlens.graph.load_rank import load_rank
from loadlens.graph.shared_tables import shared_table_pairs
from loadlens.operators.calls import filter_completion_events
from loadlens.operators.candidates import summarize_screening_results
from loadlens.operators.finalists import count_table_writes
from loadlens.operators.plan_cache import filter_procedure_plans, compute_total_load
from loadlens.queries.workload import DEFAULT_SCOPE, Scope, Workload
from loadlens.settings import SHORTLISTED
from loadlens.storage.scratch import materialize


def dependency_edges(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the dependency export as a cleaned edge list, with source and target names and types."""
    return Workload(spark, folder, scope).edges()


def reconcile_source_dependencies(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Reconcile the dependency export with references in procedure source code, reporting matches and mismatches."""
    workload = Workload(spark, folder, scope)
    return mentions.reconcile_dependencies(
        workload.sources, workload.objects, workload.dependencies
    )


def dependency_paths(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """List every dependency path from each procedure, with the object names along the path."""
    workload = Workload(spark, folder, scope)
    return paths.with_name_path(
        paths.dependency_closure(
            workload.edges(), paths.procedure_roots(workload.objects)
        )
    )


def detect_nested_objects(
    spark: SparkSession,
    folder: str,
    scope: Scope = DEFAULT_SCOPE,
    roots: str | Sequence[str] | None = None,
) -> DataFrame:
    """Find tables and views nested three or more levels below each procedure, optionally limited to ``roots``."""
    workload = Workload(spark, folder, scope)
    closure = paths.dependency_closure(
        workload.edges(), paths.procedure_roots(workload.objects, roots)
    )
    return paths.deeply_nested_objects(closure)


def transitive_dependent_tables(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the tables that each procedure depends on, directly or transitively."""
    workload = Workload(spark, folder, scope)
    return reach.transitive_dependent_tables(workload.edges(), workload.objects)


def table_change_impact(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count the views, procedures and executions that a change to each table would affect."""
    workload = Workload(spark, folder, scope)
    return reach.table_change_impact(
        workload.edges(),
        workload.objects,
        compute_total_load(workload.procedure_polls()),
    )


def indirect_writers(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find procedures that pass read-only screening but write indirectly through a called procedure."""
    workload = Workload(spark, folder, scope)
    return reach.find_indirect_writers(
        workload.edges(),
        workload.objects,
        summarize_screening_results(workload.sources),
    )


def dependency_cycles(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find groups of objects with circular dependencies (strongly connected components)."""
    return cycles.strong_components(Workload(spark, folder, scope).edges())


def dependency_components(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find the dependency graph's connected components, which can be tuned or migrated independently."""
    workload = Workload(spark, folder, scope)
    return components.connected_components(workload.edges(), workload.objects)


def dependency_layers(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute each object's maximum dependency depth, so the deepest chains can be refactored bottom-up."""
    workload = Workload(spark, folder, scope)
    return layers.dependency_layers(workload.edges(), workload.objects)


def object_load_rank(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute each object's share of procedure CPU load, to prioritize shared objects for tuning."""
    workload = Workload(spark, folder, scope)
    return load_rank(
        workload.edges(),
        workload.objects,
        compute_total_load(workload.procedure_polls()),
    )


def shared_table_procedure_pairs(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find procedure pairs that use largely the same tables and could be tuned together or share a cache."""
    workload = Workload(spark, folder, scope)
    return shared_table_pairs(workload.dependencies, workload.objects)


def hidden_table_writes(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count writes to tables that a stage-2 candidate uses only indirectly, which could silently make its cache stale."""
    workload = Workload(spark, folder, scope)
    indirect_tables = materialize(
        coverage.find_indirect_tables(
            workload.edges(), workload.objects, workload.listed(SHORTLISTED)
        )
    )
    return count_table_writes(
        indirect_tables,
        workload.index_polls(),
        workload.objects,
        workload.partitions,
        scope.interval_s,
    )


def unused_objects(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find objects unreachable from any procedure in the plan cache or trace. They need no tuning and may be dead code."""
    workload = Workload(spark, folder, scope)
    cached_plans = filter_procedure_plans(workload.procedure_polls())
    calls = filter_completion_events(workload.events(), ["object_id"])
    active_ids = cached_plans.select("object_id").union(calls.select("object_id"))
    return coverage.find_unused_objects(workload.edges(), workload.objects, active_ids)
