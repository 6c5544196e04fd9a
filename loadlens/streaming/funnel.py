"""A single streaming job for statistics collection, nightly shortlist selection and write tracking."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadlens.functions.clock import start_of_day
from loadlens.jobs.funnel import read_candidate_stats, replace_shortlist, upsert_epochs
from loadlens.jobs.usage import DependentWriteLog
from loadlens.operators.catalog import dependent_tables
from loadlens.operators.epochs import collect_procedure_stats
from loadlens.operators.usage import POLL_INTERVAL_S, get_watched_indexes
from loadlens.schemas import PROCEDURE_KEY
from loadlens.settings import MEASURED, SHORTLISTED, PeakHours, require_parameters
from loadlens.sources.export import Export
from loadlens.sources.landed import filter_by_database
from loadlens.storage.scratch import materialize
from loadlens.storage.tracking import TrackingStore
from loadlens.streaming.runner import start_stream


class _StreamingFunnel:
    """Micro-batch handler for the live funnel.

    ``funnel_progress`` stores the latest date with procedure polls and whether its shortlist has been selected.
    A selection is committed before any later poll is stored, so an interrupted selection is retried on the same polls.
    Shortlists are staged in ``pending_shortlists`` until the batch reaches write tracking, so they survive a restart
    and the catalog is queried only once, however many days the batch spans.
    """

    def __init__(
        self,
        store: TrackingStore,
        catalog: Export,
        database: str,
        peak_hours: PeakHours,
        interval_s: float,
    ) -> None:
        self._store = store
        self._catalog = catalog
        self._database = database
        self._peak = peak_hours
        self._writes = DependentWriteLog(store, interval_s, streaming=True)
        self._day, self._is_selected = store["funnel_progress"].read().first() or (
            date.min,
            True,
        )

    def _record(self, day: date, is_selected: bool) -> None:
        progress_cols = F.lit(day).alias("last_polled_day"), F.lit(is_selected).alias(
            "is_selected"
        )
        self._store["funnel_progress"].replace(
            self._store.spark.range(1, numPartitions=1).select(*progress_cols)
        )
        self._day, self._is_selected = day, is_selected

    def _select(self) -> None:
        store = self._store
        watched_from = start_of_day(self._day + timedelta(days=1))
        replace_shortlist(store, read_candidate_stats(store))
        store["pending_shortlists"].append(
            store.stage(SHORTLISTED).withColumn("watched_from", watched_from)
        )

    def _collect(self, procedure_polls: DataFrame) -> None:
        """Upsert cache epochs one day at a time, selecting a shortlist at each day boundary."""
        poll_dates = sorted(
            row.poll_date
            for row in procedure_polls.select("poll_date").distinct().collect()
        )
        if not poll_dates:
            return
        candidates_df = self._store.stage(MEASURED).withColumnRenamed(
            "procedure_name", "object_name"
        )
        objects_df = materialize(
            self._catalog.objects.join(
                candidates_df, ["schema_name", "object_name"], "left_semi"
            )
        )
        for poll_date in poll_dates:
            if poll_date > self._day:
                if not self._is_selected:
                    self._select()
                self._record(poll_date, is_selected=False)
            daily_df = filter_by_database(procedure_polls, self._database).filter(
                F.col("poll_date") == poll_date
            )
            upsert_epochs(
                self._store,
                collect_procedure_stats(
                    daily_df, objects_df, candidates=None, peak_hours=self._peak
                ),
            )

    def _extend_watch_list(self) -> None:
        """Add the dependent tables of pending shortlists to the watch list.

        A new table is tracked from the midnight at which it was first selected.
        """
        store = self._store
        watch_list = self._store["dependent_tables"]
        pending_df = store["pending_shortlists"].read()
        tables_df = materialize(
            dependent_tables(
                self._catalog.dependencies, self._catalog.objects, pending_df
            )
        )
        new_df = tables_df.join(watch_list.read(), "table_name", "left_anti").join(
            pending_df, PROCEDURE_KEY
        )
        store["watch_starts"].append_new(
            new_df.groupBy("table_name").agg(
                F.min("watched_from").alias("watched_from")
            )
        )
        watch_list.append_new(tables_df)
        store["pending_shortlists"].clear()

    def __call__(self, batch_df: DataFrame) -> None:
        store = self._store
        catalog = self._catalog
        is_procedure = F.col("is_procedure")
        # Parquet predicate pushdown works on dates but not TIMESTAMP_NTZ. Add a date so daily reads skip other days.
        polls_df = materialize(
            batch_df.withColumn("poll_date", F.col("poll_ts").cast("date"))
        )
        self._collect(polls_df.filter(is_procedure))
        if (
            not self._is_selected
            and not polls_df.filter(F.col("poll_date") > self._day).isEmpty()
        ):
            self._select()
            self._record(self._day, is_selected=True)
        if not store["pending_shortlists"].is_empty():
            self._extend_watch_list()

        watch_list_df = store["dependent_tables"].read()
        watch_starts_df = store["watch_starts"].read()
        indexes_df = get_watched_indexes(
            catalog.objects, catalog.partitions, watch_list_df, user_tables_only=False
        )
        index_polls_df = filter_by_database(
            polls_df.filter(~is_procedure), self._database
        )
        self._writes.add(
            index_polls_df, indexes_df.join(watch_starts_df, "table_name", "left")
        )


def stream_live_funnel(
    store: TrackingStore,
    procedure_polls: DataFrame,
    index_polls: DataFrame,
    catalog: Export,
    *,
    database: str,
    peak_hours: PeakHours,
    interval_s: float = POLL_INTERVAL_S,
    drain: bool = False,
) -> StreamingQuery:
    """Update ``procedure_stats``, select stage 2 at each midnight, and track writes to its dependent tables.

    Each poll must arrive complete and in chronological order across both streams, since the first poll of a day marks
    the day boundary. A table's writes are counted from its start time in ``watch_starts``. Stage 1 and
    ``dependent_tables`` are reloaded for each micro-batch, so changes to either take effect without a restart.
    """
    require_parameters(database=database, peak_hours=peak_hours)
    polls_df = procedure_polls.withColumn("is_procedure", F.lit(True)).unionByName(
        index_polls.withColumn("is_procedure", F.lit(False)), allowMissingColumns=True
    )
    funnel = _StreamingFunnel(store, catalog, database, peak_hours, interval_s)
    return start_stream(
        polls_df, store, "live_funnel", funnel, interval_s=interval_s, drain=drain
    )
