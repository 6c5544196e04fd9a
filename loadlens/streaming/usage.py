"""Emit read and write deltas for tracked tables as their polls arrive.

State is a small table of baselines stored alongside the history. It never expires, because a table with an evicted
baseline would report its full cumulative counter again. Unlike a stateful function, this lets Spark aggregate a busy
table's indexes in parallel before sorting its polls. See :class:`~loadlens.jobs.usage.DeltaLog` for how duplicate and
out-of-order polls are handled.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadlens.functions.clock import micros_to_date, from_micros
from loadlens.jobs.usage import DependentWriteLog, UsageLog
from loadlens.operators.polls import find_late_polls, get_poll_arrivals
from loadlens.operators.usage import POLL_INTERVAL_S
from loadlens.settings import require_parameters
from loadlens.sources.landed import filter_by_database
from loadlens.storage.scratch import materialize
from loadlens.storage.tracking import TrackingStore
from loadlens.streaming.runner import start_stream


def stream_table_usage(
    store: TrackingStore,
    polls: DataFrame,
    indexes: DataFrame,
    *,
    database: str,
    interval_s: float = POLL_INTERVAL_S,
    drain: bool = False,
) -> StreamingQuery:
    """Append the deltas of the tracked ``indexes`` to ``usage_stats``. A poll must not be split across batches."""
    write_batch = partial(
        UsageLog(store, interval_s, streaming=True).add, indexes=indexes
    )
    return start_stream(
        filter_by_database(polls, database),
        store,
        "table_usage",
        write_batch,
        interval_s=interval_s,
        drain=drain,
    )


def stream_dependent_writes(
    store: TrackingStore,
    polls: DataFrame,
    indexes: DataFrame,
    *,
    database: str,
    interval_s: float,
    drain: bool = False,
) -> StreamingQuery:
    """Append the dependent tables' write deltas to ``table_usage_stats``. A poll must not be split across batches."""
    write_batch = partial(
        DependentWriteLog(store, interval_s, streaming=True).add, indexes=indexes
    )
    polls = filter_by_database(polls, database)
    return start_stream(
        polls,
        store,
        "dependent_writes",
        write_batch,
        interval_s=interval_s,
        drain=drain,
    )


def stream_usage_with_late_polls(
    store: TrackingStore,
    polls: DataFrame,
    indexes: DataFrame,
    *,
    database: str,
    interval_s: float = POLL_INTERVAL_S,
    drain: bool = False,
) -> StreamingQuery:
    """Append usage deltas like :func:`stream_table_usage`, for polls delivered in arrival order.

    A poll that arrives after a newer one would invalidate deltas already emitted. Its rows are routed to
    ``late_index_snapshots`` instead, for :func:`~loadlens.jobs.usage.backfill_usage`. Lateness is determined from the
    arrival times in ``index_polls``, so it does not depend on batch boundaries or retries.
    """
    require_parameters(database=database)
    usage_log, arrivals_table = (
        UsageLog(store, interval_s, streaming=True),
        store["index_polls"],
    )
    high_water_mark = arrivals_table.newest_time()

    def write_batch(batch: DataFrame) -> None:
        nonlocal high_water_mark
        if not (time_range := arrivals_table.time_span(batch)):
            return
        first_day = micros_to_date(time_range[0]).isoformat()
        partitions = (
            []
            if time_range[0] > high_water_mark
            else [day for day in arrivals_table.partitions() if day >= first_day]
        )
        batch_arrivals = get_poll_arrivals(batch)
        existing_arrivals = arrivals_table.read(partitions).filter(
            F.col("poll_ts") >= from_micros(F.lit(time_range[0]))
        )
        late_polls = materialize(
            find_late_polls(batch_arrivals.union(existing_arrivals).distinct())
        )
        if not late_polls.isEmpty():
            store["late_index_snapshots"].append_new(
                batch.join(late_polls, "poll_ts", "left_semi").distinct()
            )
        usage_log.add(
            filter_by_database(batch, database).join(
                late_polls, "poll_ts", "left_anti"
            ),
            indexes,
        )
        arrivals_table.append(
            batch_arrivals.join(existing_arrivals, "poll_ts", "left_anti")
        )
        high_water_mark = max(high_water_mark, time_range[1])

    return start_stream(
        polls,
        store,
        "usage_with_late_polls",
        write_batch,
        interval_s=interval_s,
        drain=drain,
    )
