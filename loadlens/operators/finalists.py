"""Final funnel stage: select expensive procedures that read rarely written tables, and report funnel attrition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.distributed.ranking import with_rank
from loadlens.functions.numbers import or_zero
from loadlens.operators.candidates import summarize_screening_results
from loadlens.operators.catalog import get_procedures
from loadlens.operators.epochs import collect_procedure_stats
from loadlens.operators.scoring import (
    is_eligible,
    score_procedures,
    select_top_percent_candidates,
    within_top_percent,
)
from loadlens.operators.usage import (
    resolve_index_usage,
    compute_writes_per_table,
    get_watched_indexes,
)
from loadlens.schemas import PROCEDURE_KEY
from loadlens.settings import FINALIST, PeakHours
from loadlens.storage.scratch import materialize

FINALIST_PERCENT = 25


def count_table_writes(
    dependencies: DataFrame,
    snapshots: DataFrame,
    objects: DataFrame,
    partitions: DataFrame,
    interval_s: float,
) -> DataFrame:
    """Recompute ``total_writes`` for each table in ``dependencies``. Shared tables count in full for each procedure."""
    index_usage = resolve_index_usage(
        snapshots, get_watched_indexes(objects, partitions, dependencies)
    )
    tables = dependencies.drop("total_writes")
    with_writes = tables.join(
        compute_writes_per_table(index_usage, interval_s), "table_name", "left"
    )
    return with_writes.select(
        *tables.columns, or_zero("total_writes").alias("total_writes")
    )


def _aggregate_writes_per_procedure(dependencies: DataFrame) -> DataFrame:
    return dependencies.groupBy(*PROCEDURE_KEY).agg(
        F.count("*").alias("table_count"), F.sum("total_writes").alias("table_writes")
    )


def add_write_exposure(dependencies: DataFrame) -> DataFrame:
    """Add ``procedure_writes``, the total writes across all tables that the row's procedure depends on."""
    totals = _aggregate_writes_per_procedure(dependencies).select(
        *PROCEDURE_KEY, F.col("table_writes").alias("procedure_writes")
    )
    return dependencies.join(totals, PROCEDURE_KEY)


def choose_finalists(
    shortlist: DataFrame,
    scores: DataFrame,
    dependencies: DataFrame,
    percent: float = FINALIST_PERCENT,
) -> DataFrame:
    """Select the scored, shortlisted procedures with the highest expected caching benefit as stage-3 candidates.

    A write to any of a procedure's tables invalidates its cached results. If calls and writes interleave randomly, the
    fraction of calls with no write since the previous call is ``quiet_share = calls / (calls + writes)``. ``benefit``
    is that fraction times the procedure's score. The top ``percent`` by benefit are selected, rounding the count up.

    The score is the ``objective_value`` recorded on the shortlist, so it reflects the weights used at that time.
    Only manually added procedures fall back to the value in ``scores``.
    """
    shortlist_score = (
        F.col("objective_value")
        if "objective_value" in shortlist.columns
        else F.lit(None)
    )
    with_benefit = (
        scores.join(
            shortlist.select(*PROCEDURE_KEY, shortlist_score.alias("listed_value")),
            PROCEDURE_KEY,
        )
        .withColumn("objective_value", F.coalesce("listed_value", "objective_value"))
        .join(_aggregate_writes_per_procedure(dependencies), PROCEDURE_KEY, "left")
        .select(
            *PROCEDURE_KEY,
            "objective_value",
            "executions",
            or_zero("table_writes").alias("table_writes"),
        )
        .withColumn(
            "quiet_share",
            F.col("executions") / (F.col("executions") + F.col("table_writes")),
        )
        .withColumn("benefit", F.col("objective_value") * F.col("quiet_share"))
    )
    return (
        with_rank(with_benefit, [F.desc("benefit"), *PROCEDURE_KEY])
        .filter(within_top_percent(percent))
        .select(
            *with_benefit.columns,
            F.col("rank").cast("int").alias("finalist_rank"),
            F.lit(FINALIST).alias("stage"),
            F.col("objective_value").cast("int").alias("objective_weight"),
        )
    )


def build_cache_report(
    finalists: DataFrame,
    scores: DataFrame,
    repetition: DataFrame,
    dependencies: DataFrame,
) -> DataFrame:
    """Report each finalist's cost, fraction of repeated requests and number of cache-invalidating writes."""
    repeat_count = F.col("total_requests") - F.col("unique_requests")
    return (
        finalists.select(PROCEDURE_KEY)
        .join(repetition, "procedure_name")
        .join(scores, PROCEDURE_KEY, "left")
        .join(_aggregate_writes_per_procedure(dependencies), PROCEDURE_KEY, "left")
        .select(
            *PROCEDURE_KEY,
            "objective_value",
            "total_requests",
            "unique_requests",
            F.try_divide(repeat_count, "total_requests").alias("repeat_share"),
            or_zero("table_count").alias("table_count"),
            or_zero("table_writes").alias("table_writes"),
        )
    )


def build_shortlist_report(shortlist: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Report each shortlisted procedure with its table count and sorted table names."""
    tables = dependencies.groupBy(*PROCEDURE_KEY).agg(
        F.count("*").alias("table_count"),
        F.array_join(F.sort_array(F.collect_list("table_name")), ",").alias(
            "table_names"
        ),
    )
    return (
        shortlist.select(
            *PROCEDURE_KEY, "score_rank", "objective_value", "objective_weight"
        )
        .join(tables, PROCEDURE_KEY, "left")
        .fillna({"table_count": 0, "table_names": ""})
    )


def compute_funnel_attrition(
    sources: DataFrame, snapshots: DataFrame, objects: DataFrame, peak_hours: PeakHours
) -> DataFrame:
    """Label each catalog procedure with an ``outcome``: the first step that filtered it out, or ``selected``."""
    screening_results = materialize(summarize_screening_results(sources))
    epochs = materialize(
        collect_procedure_stats(
            snapshots, objects, screening_results.filter("survives"), peak_hours
        )
    )
    procedure_flags = epochs.groupBy(*PROCEDURE_KEY).agg(
        F.bool_or("ran_on_peak").alias("ran_on_peak"),
        F.bool_or(is_eligible()).alias("is_eligible"),
    )
    outcome = (
        F.when(F.isnull("survives"), "no_source")
        .when(~F.col("survives"), "screened_out")
        .when(F.isnull("ran_on_peak"), "never_polled")
        .when(~F.col("ran_on_peak"), "off_peak")
        .when(~F.col("is_eligible"), "not_eligible")
        .when(F.isnull("score_rank"), "below_cut")
        .otherwise("selected")
    )
    return (
        get_procedures(objects)
        .join(screening_results, PROCEDURE_KEY, "left")
        .join(procedure_flags, PROCEDURE_KEY, "left")
        .join(
            select_top_percent_candidates(score_procedures(epochs)),
            PROCEDURE_KEY,
            "left",
        )
        .select(*PROCEDURE_KEY, outcome.alias("outcome"))
    )
