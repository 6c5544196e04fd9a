"""Aggregate polled plan cache counters to one row per *epoch*: one period during which a procedure stays cached.

Counters are cumulative within an epoch, so later polls supersede earlier ones. Merging polls is associative,
commutative and idempotent, so batch, daily incremental and streaming runs all produce the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.numbers import sum_or_zero
from loadlens.schemas import EPOCH_KEY, PLAN_COUNTERS, PROCEDURE_KEY
from loadlens.settings import PROCEDURE, PeakHours

_PLAN_COLUMNS = (
    "plan_id",
    "poll_ts",
    "cached_time",
    "last_execution_time",
    *PLAN_COUNTERS,
)


def resolve_procedures(
    snapshots: DataFrame, objects: DataFrame, candidates: DataFrame | None = None
) -> DataFrame:
    """Return one row per poll and cached procedure plan with its catalog name, filtered to ``candidates`` if given."""
    names = objects.select(
        "object_id", "schema_name", F.col("object_name").alias("procedure_name")
    )
    if candidates is not None:
        names = names.join(candidates, PROCEDURE_KEY, "left_semi")
    return (
        snapshots.filter(F.col("object_type") == PROCEDURE)
        .join(names, "object_id")
        .select(*PROCEDURE_KEY, *_PLAN_COLUMNS)
        .distinct()
    )


def aggregate_procedure_snapshots(resolved_snapshots: DataFrame) -> DataFrame:
    """Sum plan counters per procedure and poll. The latest plan's cache time identifies the epoch."""
    return resolved_snapshots.groupBy(*PROCEDURE_KEY, "poll_ts").agg(
        F.max("cached_time").alias("cache_creation_date"),
        *[sum_or_zero(counter).alias(counter) for counter in PLAN_COUNTERS],
        F.max("last_execution_time").alias("last_execution_date"),
    )


def flag_peak_hours(totals: DataFrame, peak_hours: PeakHours) -> DataFrame:
    """Add ``ran_on_peak``, which is true if the poll's last recorded execution falls within peak hours."""
    return totals.withColumn("ran_on_peak", peak_hours.cover("last_execution_date"))


def get_latest_per_epoch(epoch_snapshots: DataFrame) -> DataFrame:
    """Return the latest poll's values for each epoch, with ``ran_on_peak`` set if any of its polls had it set."""
    return epoch_snapshots.groupBy(*EPOCH_KEY).agg(
        F.bool_or("ran_on_peak").alias("ran_on_peak"),
        *[
            F.max_by(column, "poll_ts").alias(column)
            for column in (*PLAN_COUNTERS, "last_execution_date")
        ],
        F.max("poll_ts").alias("poll_ts"),
    )


def collect_procedure_stats(
    snapshots: DataFrame,
    objects: DataFrame,
    candidates: DataFrame | None,
    peak_hours: PeakHours,
) -> DataFrame:
    """Compute epochs across all polls for ``candidates``, or for all procedures in ``objects`` if it is None."""
    totals = aggregate_procedure_snapshots(
        resolve_procedures(snapshots, objects, candidates)
    )
    return get_latest_per_epoch(flag_peak_hours(totals, peak_hours))


def collect_all_procedure_stats(snapshots: DataFrame, objects: DataFrame) -> DataFrame:
    """Compute epochs for every procedure. The memory monitor has no peak hours, so all are flagged as peak."""
    totals = aggregate_procedure_snapshots(resolve_procedures(snapshots, objects))
    return get_latest_per_epoch(totals.withColumn("ran_on_peak", F.lit(True)))


def merge_cache_epochs(stored: DataFrame, seen: DataFrame) -> DataFrame:
    """Upsert ``seen`` into ``stored``. Late or replayed polls never overwrite newer values or clear ``ran_on_peak``."""
    return get_latest_per_epoch(stored.unionByName(seen))


def find_new_cache_epochs(seen: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the epochs in ``seen`` that are not in ``stored`` (the insert step of the upsert)."""
    return seen.join(stored, EPOCH_KEY, "left_anti")


def refresh_cache_epochs(stored: DataFrame, seen: DataFrame) -> DataFrame:
    """Return all stored epochs, updating those with a match in ``seen`` (the update step of the upsert)."""
    return merge_cache_epochs(stored, seen.join(stored, EPOCH_KEY, "left_semi"))


def label_merge_actions(
    merged: DataFrame, stored: DataFrame, seen: DataFrame
) -> DataFrame:
    """Add ``merge_action`` to the result of a merge: ``inserted``, ``refreshed`` or ``untouched``."""
    action = (
        F.when(F.isnull("was_stored"), "inserted")
        .when(F.col("was_seen"), "refreshed")
        .otherwise("untouched")
    )
    return (
        merged.join(
            stored.select(*EPOCH_KEY, F.lit(True).alias("was_stored")),
            EPOCH_KEY,
            "left",
        )
        .join(seen.select(*EPOCH_KEY, F.lit(True).alias("was_seen")), EPOCH_KEY, "left")
        .select(*merged.columns, action.alias("merge_action"))
    )
