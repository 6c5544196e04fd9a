"""Data quality checks on landed data: referential integrity of the catalog and validity of the telemetry."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.functions.numbers import sum_or_zero
from loadlens.operators.candidates import split_name_lines
from loadlens.operators.catalog import get_procedures, get_user_tables
from loadlens.schemas import INDEX_COUNTERS, PLAN_COUNTERS, PROCEDURE_KEY

# Validation rules per telemetry kind: counters must be non-negative, and timestamps must not be after the poll.
_COUNTER_COLUMNS = {
    "procedure": PLAN_COUNTERS,
    "index": INDEX_COUNTERS,
    "counter": ("cntr_value",),
}
_PAST_TIMESTAMP_COLUMNS = {
    "procedure": ("cached_time", "last_execution_time"),
    "index": ("last_user_seek", "last_user_update"),
    "counter": (),
}


def audit_catalog(
    objects: DataFrame,
    dependencies: DataFrame,
    partitions: DataFrame,
    tracked: DataFrame,
    candidate_lines: DataFrame,
) -> DataFrame:
    """Report ids and listed names that match no catalog object, which the other jobs silently drop."""

    def find_unmatched(
        problem: str, keys: DataFrame, reference: DataFrame
    ) -> DataFrame:
        key_counts = keys.groupBy(*keys.columns).agg(F.count("*").alias("occurrences"))
        return key_counts.join(reference, keys.columns, "left_anti").withColumn(
            "problem", F.lit(problem)
        )

    candidates = split_name_lines(candidate_lines).select(PROCEDURE_KEY)
    unknown_tables = find_unmatched(
        "unknown_table", tracked.select("table_name"), get_user_tables(objects)
    )
    unknown_candidates = find_unmatched(
        "unknown_candidate", candidates, get_procedures(objects)
    )
    problems = [
        find_unmatched("unknown_user", dependencies.select("object_id"), objects),
        find_unmatched(
            "unknown_target",
            dependencies.select(F.col("referenced_id").alias("object_id")),
            objects,
        ),
        find_unmatched(
            "unknown_partition_owner", partitions.select("object_id"), objects
        ),
        unknown_tables.withColumnRenamed("table_name", "listed_name"),
        unknown_candidates.withColumn("listed_name", F.concat_ws(".", *PROCEDURE_KEY)),
    ]
    report = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), problems
    )
    return report.select("problem", "object_id", "listed_name", "occurrences")


def _rejection_reason(kind: str) -> Column:
    counter_errors = [
        F.when(F.col(name) < 0, f"{name} is negative")
        for name in _COUNTER_COLUMNS[kind]
    ]
    ts_errors = [
        F.when(F.col(name) > F.col("poll_ts"), f"{name} is after poll_ts")
        for name in _PAST_TIMESTAMP_COLUMNS[kind]
    ]
    return F.nullif(F.concat_ws("; ", *counter_errors, *ts_errors), F.lit(""))


def classify_telemetry(snapshots: DataFrame, kind: str, database: str) -> DataFrame:
    """Deduplicate rows and add ``copies``, ``is_foreign`` (not from ``database``) and any rejection ``reason``."""
    is_foreign = (
        F.lit(False)
        if kind == "counter"
        else ~F.col("database_name").eqNullSafe(database)
    )
    return (
        snapshots.groupBy(*snapshots.columns)
        .agg(F.count("*").alias("copies"))
        .withColumns({"is_foreign": is_foreign, "reason": _rejection_reason(kind)})
    )


def reconcile_row_counts(classified: DataFrame, kind: str) -> DataFrame:
    """Break down the rows read per poll date into other-database, duplicate, rejected and stored counts."""
    is_target_db = ~F.col("is_foreign")
    return classified.groupBy(
        F.lit(kind).alias("kind"), F.col("poll_ts").cast("date").alias("poll_date")
    ).agg(
        F.sum("copies").alias("rows_read"),
        sum_or_zero(F.when(~is_target_db, F.col("copies"))).alias("foreign_rows"),
        sum_or_zero(F.when(is_target_db, F.col("copies") - 1)).alias("repeated_rows"),
        F.count_if(is_target_db & F.isnotnull("reason")).alias("rejected_rows"),
        F.count_if(is_target_db & F.isnull("reason")).alias("stored_rows"),
    )
