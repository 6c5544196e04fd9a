"""Build, incrementally update and backfill the stored table usage histories."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.clock import micros_to_date, start_of_day
from loadlens.operators import usage
from loadlens.operators.dependent_writes import (
    compute_dependent_write_deltas,
    dependent_write_totals,
    prune_history,
)
from loadlens.settings import READ, WRITE, require_parameters
from loadlens.sources.landed import filter_by_database
from loadlens.storage.scratch import keeps_only_result, materialize, scratch_scope
from loadlens.storage.table import BaseTable, Table
from loadlens.storage.tracking import TrackingStore


class DeltaLog(ABC):
    """A stored history of deltas whose final state is independent of the order in which complete polls arrive.

    Polls newer than all stored polls are appended. Any other poll triggers a recompute from its date onward, using the
    totals in ``polls``, and the changed date partitions are rewritten. This also recovers from an interrupted write.

    In streaming mode, ``baselines`` holds the few rows that later polls depend on, so a micro-batch reads nothing else.
    Every other write clears that table first, and the baselines are then rebuilt from the history.
    """

    def __init__(
        self,
        history: Table,
        polls: BaseTable,
        baselines: Table,
        interval_s: float,
        streaming: bool,
    ) -> None:
        require_parameters(interval_s=interval_s)
        self.history = history
        self._polls = polls
        self._baselines = baselines
        self._interval_s = interval_s
        self._streaming = streaming
        self._newest: int | None = None

    @abstractmethod
    def totals(self, index_usage: DataFrame) -> DataFrame: ...

    @abstractmethod
    def _deltas(self, totals: DataFrame, baselines: DataFrame | None) -> DataFrame: ...

    @abstractmethod
    def _condensed(self, history: DataFrame) -> DataFrame: ...

    def _recorded(self, totals: DataFrame, all_new: bool) -> DataFrame:
        return totals

    def add(self, snapshots: DataFrame, indexes: DataFrame) -> None:
        """Apply one database's polls for the watched ``indexes``. Polls that produce no totals are ignored."""
        totals = self.totals(usage.resolve_index_usage(snapshots, indexes))
        with scratch_scope():
            if not self._streaming:
                self._baselines.clear()
                if self._polls.is_empty():
                    self._start(totals)
                    return
            totals = materialize(totals)
            if time_span := self.history.time_span(totals):
                self._newest = (
                    self._polls.newest_time() if self._newest is None else self._newest
                )
                if time_span[0] > self._newest:
                    self._append(totals)
                else:
                    self._merge(totals, since=micros_to_date(time_span[0]))
                self._newest = max(self._newest, time_span[1])

    def _start(self, totals: DataFrame) -> None:
        self._append(totals)

    def _append(self, totals: DataFrame) -> None:
        if not self._baselines.is_empty():
            baselines = self._baselines.read()
        else:
            baselines = (
                None
                if self.history.is_empty()
                else materialize(self._condensed(self.history.read()))
            )
        deltas = self._deltas(self._recorded(totals, all_new=True), baselines)
        if not self._streaming:
            self.history.append(deltas)
            return
        deltas = materialize(deltas)
        self.history.append(deltas)
        self._baselines.replace(
            self._condensed(
                deltas.select(baselines.columns).union(baselines)
                if baselines
                else deltas
            )
        )

    def known_totals(self, since: date) -> DataFrame:
        """Return the stored poll totals from ``since`` onward."""
        return self._polls.read(
            [day for day in self._polls.partitions() if day >= since.isoformat()]
        )

    def _merge(self, totals: DataFrame, since: date) -> None:
        """Merge late or replayed totals. A poll replayed with more of its indexes replaces the stored version."""
        stored_totals = self.known_totals(since)
        combined = self._recorded(totals, all_new=False).union(
            stored_totals.select(totals.columns)
        )
        value_columns = ["total_rows_affected", "last_action_time"]
        max_totals = combined.groupBy(combined.drop(*value_columns).columns).agg(
            F.max(F.struct(*value_columns)).alias("reading")
        )
        self.rewrite(max_totals.select("*", "reading.*").drop("reading"), since)

    def rewrite(self, totals: DataFrame, since: date) -> tuple[DataFrame, DataFrame]:
        """Recompute the history from ``since`` onward using ``totals``, and return the removed and added rows."""
        days = self.history.partitions()
        prior_days = [day for day in days if day < since.isoformat()]
        baselines = (
            self._condensed(self.history.read(prior_days)) if prior_days else None
        )
        old = self.history.read(days[len(prior_days) :])
        new = materialize(self._deltas(totals, baselines).select(old.columns))
        combined = old.withColumn("change", F.lit(-1)).union(
            new.withColumn("change", F.lit(1))
        )
        changed = materialize(
            combined.groupBy(old.columns)
            .agg(F.sum("change").alias("change"))
            .filter("change != 0")
        )
        removed = changed.filter("change < 0").drop("change")
        added = changed.filter("change > 0").drop("change")

        self._baselines.clear()
        stale_partitions = self.history.partitions_of(removed)
        in_stale_partition = F.col("poll_ts").cast("date").isin(stale_partitions)
        if stale_partitions:
            self.history.replace(new.filter(in_stale_partition), stale_partitions)
        self.history.append(added.filter(~in_stale_partition))
        return removed, added


class UsageLog(DeltaLog):
    """Maintains ``usage_stats``. Late polls cannot lower a high-water mark, so the history has all required totals."""

    def __init__(
        self,
        store: TrackingStore,
        interval_s: float,
        actions: Sequence[int] = (READ, WRITE),
        streaming: bool = False,
    ) -> None:
        super().__init__(
            store["usage_stats"],
            store["usage_stats"],
            store["usage_marks"],
            interval_s,
            streaming,
        )
        self._actions = actions

    def totals(self, index_usage: DataFrame) -> DataFrame:
        return usage.compute_usage_totals(index_usage, self._interval_s, self._actions)

    def _deltas(self, totals: DataFrame, baselines: DataFrame | None) -> DataFrame:
        return usage.compute_usage_deltas(totals, baselines)

    def _condensed(self, history: DataFrame) -> DataFrame:
        return usage.get_high_water_marks(history)

    def _start(self, totals: DataFrame) -> None:
        """Materialize the totals first: the running high-water marks read them twice, and no table stores them all."""
        super()._start(materialize(totals))


class DependentWriteLog(DeltaLog):
    """Maintains ``table_usage_stats``. Late polls can lower a baseline, so the totals of all polls are also stored."""

    def __init__(
        self, store: TrackingStore, interval_s: float, streaming: bool = False
    ) -> None:
        tables = (
            store["table_usage_stats"],
            store["dependent_write_totals"],
            store["dependent_write_baselines"],
        )
        super().__init__(*tables, interval_s, streaming)

    def totals(self, index_usage: DataFrame) -> DataFrame:
        return dependent_write_totals(index_usage, self._interval_s)

    def _deltas(self, totals: DataFrame, baselines: DataFrame | None) -> DataFrame:
        return compute_dependent_write_deltas(totals, self._interval_s, baselines)

    def _condensed(self, history: DataFrame) -> DataFrame:
        return prune_history(history, self._interval_s)

    def _recorded(self, totals: DataFrame, all_new: bool) -> DataFrame:
        if self._polls.is_empty():
            self._polls.append(totals)
            return self._polls.read()
        (self._polls.append if all_new else self._polls.append_new)(totals)
        return totals


def capture_table_usage(
    store: TrackingStore,
    snapshots: DataFrame,
    indexes: DataFrame,
    *,
    database: str,
    interval_s: float,
    actions: Sequence[int] = (READ, WRITE),
) -> DataFrame:
    """Add usage deltas for ``indexes`` to ``usage_stats`` and return the full table.

    ``indexes`` comes from :func:`~loadlens.operators.usage.get_watched_indexes`. Baselines come from the stored
    history, so ``snapshots`` only needs the polls that landed since the last run. Replayed polls have no effect, and
    late-arriving polls correct subsequent rows.
    """
    require_parameters(database=database)
    UsageLog(store, interval_s, actions).add(
        filter_by_database(snapshots, database), indexes
    )
    return store["usage_stats"].read()


@keeps_only_result
def backfill_usage(
    store: TrackingStore,
    snapshots: DataFrame,
    indexes: DataFrame,
    *,
    database: str,
    interval_s: float,
    since: date = date.min,
    late: DataFrame | None = None,
) -> DataFrame:
    """Backfill ``usage_stats`` as if every poll had arrived on time, and return the changes.

    ``snapshots`` must contain every poll from ``since`` onward, which should be the date of the earliest late poll.
    Earlier dates only supply baselines, and only changed date partitions are rewritten.

    If the history is complete except for specific polls, pass their ``poll_ts`` values as ``late``. Only those polls
    are aggregated, and the stored history is reused for the rest. This is safe because a total that did not exceed the
    high-water mark before cannot exceed it once more polls are added.
    """
    usage_log = UsageLog(store, interval_s)
    polls = filter_by_database(snapshots, database).filter(
        F.col("poll_ts") >= start_of_day(since)
    )
    if late is not None:
        polls = polls.join(late, "poll_ts", "left_semi")
    totals = materialize(usage_log.totals(usage.resolve_index_usage(polls, indexes)))
    if late is not None:
        totals = totals.union(
            usage_log.known_totals(since)
            .join(late, "poll_ts", "left_anti")
            .select(totals.columns)
        )
    return usage.diff_usage_history(*usage_log.rewrite(totals, since))


def track_dependent_writes(
    store: TrackingStore,
    snapshots: DataFrame,
    indexes: DataFrame,
    *,
    database: str,
    interval_s: float,
) -> DataFrame:
    """Add write deltas for the dependent tables' ``indexes`` to ``table_usage_stats`` and return the full table.

    As with :func:`capture_table_usage`, polls may be split across runs and arrive in any order.
    """
    require_parameters(database=database)
    DependentWriteLog(store, interval_s).add(
        filter_by_database(snapshots, database), indexes
    )
    return store["table_usage_stats"].read()
