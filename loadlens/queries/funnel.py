"""Queries that run the tuning funnel and explain its candidate selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadlens.jobs import funnel as jobs
from loadlens.jobs import study
from loadlens.operators import finalists, scoring
from loadlens.operators.pareto import compute_pareto_front
from loadlens.operators.polls import split_at_last_day
from loadlens.operators.repetition import compute_request_repetition
from loadlens.operators.request_logs import extract_requests
from loadlens.operators.screening import find_write_evidence
from loadlens.queries.workload import DEFAULT_SCOPE, Scope, Workload
from loadlens.settings import FINALIST, MEASURED, SHORTLISTED
from loadlens.storage.scratch import materialize, allocate_scratch_folder
from loadlens.storage.tracking import TrackingStore


def screen_read_only_procedures(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the source files of read-only, non-report procedures, and write their names to a list."""
    return jobs.screen_sources(
        Workload(spark, folder, scope).sources,
        allocate_scratch_folder(spark, "names").path,
    )


def write_screen_evidence(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the source lines that caused a procedure to fail read-only screening."""
    return find_write_evidence(Workload(spark, folder, scope).sources)


def load_candidate_stages(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Load all manually maintained candidate lists and return the candidates table."""
    lines = Workload(spark, folder, scope).candidate_lines
    return jobs.load_candidate_stages(TrackingStore.temporary(spark), lines).drop(
        "objective_value"
    )


def collect_procedure_stats(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Store and return one row per stage-1 candidate and plan cache epoch, flagged if it ran during peak hours."""
    workload = Workload(spark, folder, scope)
    store = TrackingStore.temporary(spark)
    inputs = workload.procedure_snapshots, workload.objects, workload.listed(MEASURED)
    return jobs.collect_procedure_stats(
        store, *inputs, database=scope.database, peak_hours=scope.peak_hours
    )


def collect_all_procedure_stats(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Store and return one row per procedure and plan cache epoch, including non-candidates."""
    workload = Workload(spark, folder, scope)
    store = TrackingStore.temporary(spark)
    return jobs.collect_all_procedure_stats(
        store, workload.procedure_snapshots, workload.objects, database=scope.database
    )


def upsert_cache_epochs(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Run the daily upsert, merging the last day's polls into the statistics stored for earlier days."""
    workload = Workload(spark, folder, scope)
    store = TrackingStore.temporary(spark)
    earlier_polls, last_day_polls = split_at_last_day(workload.procedure_snapshots)
    lookups = workload.objects, workload.listed(MEASURED)
    jobs.collect_procedure_stats(
        store,
        earlier_polls,
        *lookups,
        database=scope.database,
        peak_hours=scope.peak_hours,
    )
    return jobs.merge_new_polls(
        store,
        last_day_polls,
        *lookups,
        database=scope.database,
        peak_hours=scope.peak_hours,
    )


def procedure_objective_scores(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the rates, normalized cost terms and objective score of each measured candidate."""
    return scoring.score_procedures(Workload(spark, folder, scope).procedure_stats())


def select_costliest_procedures(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Select the top decile of measured candidates by cost and store them as stage 2, along with their tables."""
    workload = Workload(spark, folder, scope)
    store = TrackingStore.temporary(spark)
    shortlist = jobs.select_costliest_procedures(
        store, workload.procedure_stats(), workload.objects, workload.dependencies
    )
    return shortlist.drop("score_rank")


def daily_costliest_procedures(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each day's top decile of candidates by cost, flagging new entries."""
    return scoring.select_daily_costliest(
        Workload(spark, folder, scope).procedure_stats()
    )


def score_weight_sensitivity(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Measure how the shortlist changes when each weight is halved or doubled."""
    return scoring.compute_weight_sensitivity(
        procedure_objective_scores(spark, folder, scope)
    )


def procedure_pareto_front(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the non-dominated candidates across the three cost metrics, as a shortlist that needs no weights."""
    return compute_pareto_front(
        scoring.compute_eligible_rates(Workload(spark, folder, scope).procedure_stats())
    )


def register_dependent_tables(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Store and return the watch list of tables that each stage-2 candidate references directly."""
    workload = Workload(spark, folder, scope)
    store = TrackingStore.temporary(spark)
    return jobs.register_dependent_tables(
        store, workload.listed(SHORTLISTED), workload.objects, workload.dependencies
    )


def _run_write_exposure_job(workload: Workload, store: TrackingStore) -> DataFrame:
    jobs.register_dependent_tables(
        store, workload.listed(SHORTLISTED), workload.objects, workload.dependencies
    )
    inputs = workload.index_snapshots, workload.objects, workload.partitions
    return jobs.update_write_exposure(
        store,
        *inputs,
        database=workload.scope.database,
        interval_s=workload.scope.interval_s,
    )


def procedure_write_exposure(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Measure the write frequency of each stage-2 candidate's tables."""
    return _run_write_exposure_job(
        Workload(spark, folder, scope), TrackingStore.temporary(spark)
    )


def choose_finalists(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Select the top quartile of stage 2 by cacheable cost after accounting for writes, and store it as stage 3."""
    workload = Workload(spark, folder, scope)
    store = TrackingStore.temporary(spark)
    _run_write_exposure_job(workload, store)
    return jobs.select_finalists(
        store,
        workload.listed(SHORTLISTED),
        scoring.score_procedures(workload.procedure_stats()),
    )


def finalist_cache_report(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Report each finalist's cost, request repetition and table writes, to assess the benefit of caching."""
    workload = Workload(spark, folder, scope)
    tables = materialize(workload.tables_of_stage(FINALIST))
    return finalists.build_cache_report(
        workload.listed(FINALIST),
        scoring.score_procedures(workload.procedure_stats()),
        compute_request_repetition(
            extract_requests(workload.request_files), workload.finalist_names()
        ),
        finalists.count_table_writes(
            tables,
            workload.index_polls(),
            workload.objects,
            workload.partitions,
            scope.interval_s,
        ),
    )


def tuning_funnel(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Run the funnel on source files and raw counters to find the costliest read-only procedures and their tables."""
    workload = Workload(spark, folder, scope)
    store = TrackingStore.temporary(spark)
    inputs = (
        workload.sources,
        workload.procedure_snapshots,
        workload.objects,
        workload.dependencies,
    )
    return jobs.run_tuning_funnel(
        store, *inputs, database=scope.database, peak_hours=scope.peak_hours
    )


def run_caching_study(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Run the funnel through finalist selection, then measure request repetition in the finalists' trace."""
    workload = Workload(spark, folder, scope)
    store = TrackingStore.temporary(spark)
    settings = {
        "database": scope.database,
        "peak_hours": scope.peak_hours,
        "interval_s": scope.interval_s,
    }
    return study.run_caching_study(store, workload, **settings)


def funnel_attrition(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Report whether :func:`tuning_funnel` selected each procedure and, if not, which step filtered it out."""
    workload = Workload(spark, folder, scope)
    return finalists.compute_funnel_attrition(
        workload.sources, workload.procedure_polls(), workload.objects, scope.peak_hours
    )
