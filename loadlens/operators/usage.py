"""Derive read and write counts for watched tables from the cumulative counters of their indexes.

At each poll, a table's total includes only the indexes that were active within the polling interval, so it is not
monotonic. Deltas are therefore measured against the high-water mark, not the previous poll. The first observation
reports the full counter value, and after a restart no deltas are emitted until the old high-water mark is exceeded.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.distributed.timeline import Timeline, highest
from loadlens.functions.clock import add_seconds
from loadlens.functions.numbers import or_zero
from loadlens.schemas import INDEX_COUNTERS, INDEX_READ_COUNTERS
from loadlens.settings import READ, TABLE, WRITE
from loadlens.storage.scratch import materialize

# Default polling interval for the index counters.
POLL_INTERVAL_S = 5

INDEX_KEY = ["object_id", "index_id"]
USAGE_KEY = ["table_name", "action_type"]

# The counter columns and recency timestamp column for each action. For reads, only seeks determine recency.
_ACTION_COUNTERS = {READ: INDEX_READ_COUNTERS, WRITE: ("user_updates",)}
_ACTION_TIME = {READ: "last_user_seek", WRITE: "last_user_update"}


def get_watched_indexes(
    objects: DataFrame,
    partitions: DataFrame,
    watch_list: DataFrame,
    user_tables_only: bool = True,
) -> DataFrame:
    """Return the existing indexes of the objects that match a watched ``table_name``, in any schema.

    The result is materialized so that Spark knows its size and can broadcast it instead of shuffling the snapshots.
    """
    if user_tables_only:
        objects = objects.filter(F.col("object_type") == TABLE)
    return materialize(
        objects.select("object_id", F.col("object_name").alias("table_name"))
        .join(watch_list, "table_name", "left_semi")
        .join(partitions, "object_id")
        .select(*INDEX_KEY, "table_name")
        .distinct()
    )


def resolve_index_usage(snapshots: DataFrame, indexes: DataFrame) -> DataFrame:
    """Inner join batch or streaming snapshots to the output of :func:`get_watched_indexes`, adding ``table_name``.

    If an index has a ``watched_from`` timestamp, its earlier snapshots are dropped.
    """
    resolved = snapshots.join(indexes, INDEX_KEY)
    if "watched_from" in indexes.columns:
        resolved = resolved.filter(
            F.col("poll_ts") >= F.coalesce("watched_from", "poll_ts")
        )
    return resolved.select(
        "table_name",
        *INDEX_KEY,
        "poll_ts",
        *INDEX_COUNTERS,
        "last_user_seek",
        "last_user_update",
    )


def is_recent(action_time_col: str, interval_s: float) -> Column:
    """Return whether an action occurred no more than one interval before its poll."""
    return F.col(action_time_col) >= add_seconds("poll_ts", -interval_s)


def sum_over_indexes(activity: DataFrame, by: Sequence[str]) -> DataFrame:
    """Deduplicate index rows, then sum ``operations`` and take the latest ``last_action_time`` per poll and ``by``.

    The index key is packed into a struct. Otherwise Spark would deduplicate within the join on that key, and could
    then no longer split the skewed partition of a very busy index.
    """
    return (
        activity.select(
            *by, "poll_ts", F.struct(*INDEX_KEY), "last_action_time", "operations"
        )
        .distinct()
        .groupBy(*by, "poll_ts")
        .agg(
            F.max("last_action_time").alias("last_action_time"),
            F.sum("operations").alias("total_rows_affected"),
        )
    )


def _activity(action: int) -> Column:
    """Build a struct with an index's operation count and recency timestamp for an action."""
    return F.struct(
        F.lit(action).alias("action_type"),
        F.col(_ACTION_TIME[action]).alias("last_action_time"),
        sum(map(or_zero, _ACTION_COUNTERS[action])).alias("operations"),
    )


def compute_usage_totals(
    index_usage: DataFrame, interval_s: float, actions: Sequence[int] = (READ, WRITE)
) -> DataFrame:
    """Compute the total and latest action time of recently active indexes per table, action and poll, in one scan.

    Idle indexes are dropped by a separate filter, which Spark can push down before shuffling snapshots for a join.
    """
    active = index_usage.filter(
        reduce(or_, (is_recent(_ACTION_TIME[action], interval_s) for action in actions))
    )
    activity = active.select("*", F.inline(F.array(*map(_activity, actions))))
    return sum_over_indexes(
        activity.filter(is_recent("last_action_time", interval_s)), USAGE_KEY
    )


def compute_table_read_totals(index_usage: DataFrame, interval_s: float) -> DataFrame:
    """Sum seeks, scans and lookups per table and poll. Tables that are only ever scanned are omitted."""
    return compute_usage_totals(index_usage, interval_s, [READ])


def compute_table_write_totals(index_usage: DataFrame, interval_s: float) -> DataFrame:
    """Sum updates per table and poll."""
    return compute_usage_totals(index_usage, interval_s, [WRITE])


def get_high_water_marks(history: DataFrame) -> DataFrame:
    """Return the high-water mark per table and action, which is the only state needed to process later polls."""
    return history.groupBy(*USAGE_KEY).agg(
        F.max("total_rows_affected").alias("total_rows_affected")
    )


def compute_usage_deltas(
    totals: DataFrame, prior_history: DataFrame | None = None
) -> DataFrame:
    """Return the totals that exceed the high-water mark, with their deltas. Resume from ``prior_history`` if given."""
    if prior_history is not None:
        # The stored high-water marks have a null poll_ts, so they sort before every poll.
        totals = totals.unionByName(
            get_high_water_marks(prior_history), allowMissingColumns=True
        )
    delta = F.col("total_rows_affected") - F.greatest("mark", F.lit(0))
    return (
        Timeline.by_time(USAGE_KEY, "poll_ts")
        .before(totals, mark=highest("total_rows_affected"))
        .filter(F.isnotnull("poll_ts") & (delta > 0))
        .select(*totals.columns, delta.alias("delta_rows_affected"))
    )


def compute_read_deltas(index_usage: DataFrame, interval_s: float) -> DataFrame:
    """Compute read deltas per table and poll."""
    return compute_usage_deltas(compute_table_read_totals(index_usage, interval_s))


def compute_write_deltas(index_usage: DataFrame, interval_s: float) -> DataFrame:
    """Compute write deltas per table and poll."""
    return compute_usage_deltas(compute_table_write_totals(index_usage, interval_s))


def usage_history(
    index_usage: DataFrame, interval_s: float, prior_history: DataFrame | None = None
) -> DataFrame:
    """Build a combined history of read and write deltas, distinguished by ``action_type``."""
    return compute_usage_deltas(
        compute_usage_totals(index_usage, interval_s), prior_history
    )


def compute_writes_per_table(index_usage: DataFrame, interval_s: float) -> DataFrame:
    """Compute ``total_writes`` per written table. Deltas sum to the high-water mark, so no history has to be built."""
    return (
        get_high_water_marks(compute_table_write_totals(index_usage, interval_s))
        .select("table_name", F.col("total_rows_affected").alias("total_writes"))
        .filter(F.col("total_writes") > 0)
    )


def _get_latest_reading(history: DataFrame, *by: Column) -> DataFrame:
    latest_reading = F.max(F.struct("last_action_time", "total_rows_affected")).alias(
        "reading"
    )
    return (
        history.groupBy(*USAGE_KEY, *by)
        .agg(latest_reading)
        .select("*", "reading.*")
        .drop("reading")
    )


def get_prior_reading(history: DataFrame, cutoff: Column) -> DataFrame:
    """Return the stored total with the latest action time strictly before ``cutoff``, per table and action."""
    return _get_latest_reading(history.filter(F.col("last_action_time") < cutoff))


def get_end_of_day_readings(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the result of :func:`get_prior_reading` as of the end of every polled day.

    The history is reduced to one reading per day, and each is forward-filled until the next. The cost therefore scales
    with the output size rather than with the history size times the number of days.
    """
    polled_days = materialize(
        snapshots.select(F.col("poll_ts").cast("date").alias("day")).distinct()
    )
    next_reading_day = F.lead("day").over(Window.partitionBy(*USAGE_KEY).orderBy("day"))
    cutoff = F.date_add("day", 1).cast("timestamp_ntz").alias("cutoff_ts")
    return (
        _get_latest_reading(
            history, F.col("last_action_time").cast("date").alias("day")
        )
        .withColumn("until", F.date_sub(next_reading_day, 1))
        .withColumn("until", F.least("until", polled_days.agg(F.max("day")).scalar()))
        .filter(F.col("day") <= F.col("until"))
        .withColumn("day", F.explode(F.sequence("day", "until")))
        .join(polled_days, "day", "left_semi")
        .select(cutoff, *USAGE_KEY, "last_action_time", "total_rows_affected")
    )


def diff_usage_history(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows that must be ``inserted``, ``deleted`` or ``updated`` to turn ``old`` into ``new``."""
    join_keys = [*USAGE_KEY, "poll_ts"]
    change_type = (
        F.when(F.isnull("old_delta"), "inserted")
        .when(F.isnull("new_delta"), "deleted")
        .otherwise("updated")
    )
    return (
        old.select(*join_keys, F.col("delta_rows_affected").alias("old_delta"))
        .join(
            new.select(*join_keys, F.col("delta_rows_affected").alias("new_delta")),
            join_keys,
            "full",
        )
        .filter(~F.col("old_delta").eqNullSafe(F.col("new_delta")))
        .select(*join_keys, change_type.alias("repair"), "old_delta", "new_delta")
    )
