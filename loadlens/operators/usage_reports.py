"""Reports on table and index usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.distributed.timeline import Timeline, nearest_non_null
from loadlens.functions.clock import DAY, HOUR, period_start
from loadlens.functions.numbers import or_zero, sum_or_zero
from loadlens.operators.catalog import compute_table_sizes, get_user_tables
from loadlens.operators.usage import INDEX_KEY
from loadlens.schemas import INDEX_COUNTERS, INDEX_READ_COUNTERS
from loadlens.settings import READ, WRITE


def _read_and_write_counts() -> list[Column]:
    return [
        sum_or_zero(
            F.when(F.col("action_type") == action, F.col("delta_rows_affected"))
        ).alias(name)
        for action, name in ((READ, "read_count"), (WRITE, "write_count"))
    ]


def build_read_write_profile(
    history: DataFrame,
    objects: DataFrame,
    partitions: DataFrame,
    tracked_tables: DataFrame,
) -> DataFrame:
    """Report each tracked table's size, reads and writes. Tables with a high ``read_share`` are caching candidates."""
    sizes = (
        get_user_tables(objects)
        .join(tracked_tables, "table_name", "left_semi")
        .join(
            compute_table_sizes(objects, partitions),
            ["schema_name", "table_name"],
            "left",
        )
        .select("schema_name", "table_name", "total_rows")
        .distinct()
        .groupBy("table_name")
        .agg(F.sum("total_rows").alias("total_rows"))
    )
    last_write = F.max(F.when(F.col("action_type") == WRITE, F.col("last_action_time")))
    activity = history.groupBy("table_name").agg(
        *_read_and_write_counts(), last_write.alias("last_write_time")
    )
    return sizes.join(activity, "table_name", "left").select(
        "table_name",
        "total_rows",
        or_zero("read_count").alias("read_count"),
        or_zero("write_count").alias("write_count"),
        F.try_divide("read_count", F.col("read_count") + F.col("write_count")).alias(
            "read_share"
        ),
        "last_write_time",
    )


def build_usage_rollup(history: DataFrame) -> DataFrame:
    """Roll up reads and writes by hour and day, per table and overall. Coarser grains are summed from the finest."""
    grain = F.concat_ws(
        "_",
        F.when(F.grouping("table_name") == 0, "table").otherwise("all"),
        F.when(F.grouping("hour") == 0, "hour").otherwise("day"),
    )
    return (
        history.groupBy(
            "table_name", period_start("last_action_time", HOUR).alias("hour")
        )
        .agg(*_read_and_write_counts())
        .withColumn("day", period_start("hour", DAY))
        .groupingSets(
            [["table_name", "hour"], ["table_name", "day"], ["hour"], ["day"]],
            "table_name",
            "hour",
            "day",
        )
        .agg(
            grain.alias("grain"),
            F.sum("read_count").alias("read_count"),
            F.sum("write_count").alias("write_count"),
        )
        .select(
            "grain",
            "table_name",
            F.coalesce("hour", "day").alias("period_start"),
            "read_count",
            "write_count",
        )
    )


def classify_index_usage(
    snapshots: DataFrame, objects: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Count the reads and updates of every user table index across counter resets, and assign a ``verdict``.

    A ``write_only`` index is maintained but never read, so it is a candidate for dropping.
    """

    def is_reset(counter: str) -> Column:
        return F.col(counter) < F.col(f"previous_{counter}")

    def compute_delta(counter: str) -> Column:
        return or_zero(
            F.col(counter)
            - F.when(is_reset(counter), 0).otherwise(or_zero(f"previous_{counter}"))
        )

    polls = snapshots.select(*INDEX_KEY, "poll_ts", *INDEX_COUNTERS).distinct()
    activity = (
        Timeline.by_time(INDEX_KEY, "poll_ts")
        .before(
            polls,
            **{
                f"previous_{counter}": nearest_non_null(counter)
                for counter in INDEX_COUNTERS
            },
        )
        .groupBy(*INDEX_KEY)
        .agg(
            F.sum(sum(map(compute_delta, INDEX_READ_COUNTERS))).alias("read_count"),
            F.sum(compute_delta("user_updates")).alias("update_count"),
            F.count_if(F.greatest(*map(is_reset, INDEX_COUNTERS))).alias("resets"),
        )
    )
    verdict = (
        F.when(F.isnull("read_count"), "unseen")
        .when(F.col("read_count") > 0, "read")
        .when(F.col("update_count") > 0, "write_only")
        .otherwise("idle")
    )
    return (
        partitions.join(get_user_tables(objects), "object_id", "left_semi")
        .select(INDEX_KEY)
        .distinct()
        .join(activity, INDEX_KEY, "left")
        .withColumn("verdict", verdict)
        .fillna(0, ["read_count", "update_count", "resets"])
    )
