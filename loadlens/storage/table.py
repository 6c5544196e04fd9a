"""Keyed Parquet tables with idempotent writes that touch only the affected partitions."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadlens.functions.clock import HOUR, period_from_number, period_number, to_micros
from loadlens.storage.file_sizes import split_by_row_size
from loadlens.storage.location import HadoopPath, OwnedPath
from loadlens.storage.scratch import (
    NO_SUCCESS_MARKER_OPTIONS,
    materialize,
    scratch_scope,
)
from loadlens.storage.versions import UNPARTITIONED, Version, VersionedFolder, Writes


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, key and partitioning.

    ``partition`` names a non-null integer or date column. If ``date_of`` is set, the partition column is not part of
    the schema and is derived from that timestamp column: its date, or its hour number if ``hourly`` is set.
    """

    schema: StructType
    key: tuple[str, ...]
    partition: str | None = None
    date_of: str | None = None
    hourly: bool = False
    max_file_bytes: int | None = None
    append_only: bool = False


class BaseTable(ABC):
    """Base class for tables. Partitions are identified by value, such as ``2`` or ``"2025-02-03"``."""

    def __init__(self, location: HadoopPath, layout: TableLayout) -> None:
        self.location = location
        self.layout = layout

    @abstractmethod
    def partitions(self) -> list[str]:
        """Return the existing partition values in lexicographic order."""

    @abstractmethod
    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (all by default). Later writes do not affect the result."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append ``df``, atomically per file. After a partial failure, :meth:`append_new` adds the missing rows."""

    def is_empty(self) -> bool:
        """Return whether the table has no data files. A table emptied by a write may still have some."""
        return not self.partitions()

    def partitions_of(self, df: DataFrame) -> list[str] | None:
        """Return the distinct partition values (dates, hours or stages) in ``df``, or None if unpartitioned."""
        if self.layout.partition is None:
            return None
        return df.agg(
            F.collect_set(self._partition_value()).cast("array<string>")
        ).first()[0]

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the partitions overlapping ``df``, filtered to the clock hours it spans if partitioned by time."""
        if self.layout.date_of is None:
            return self.read(self.partitions_of(df))
        timestamp = F.col(self.layout.date_of)
        hour = period_number(self.layout.date_of, HOUR)
        partitions, min_hour, max_hour = df.agg(
            F.collect_set(self._partition_value()), F.min(hour), F.max(hour)
        ).first()
        if not partitions:
            return self.read([])
        start, end = (
            period_from_number(F.lit(number).cast("long"), HOUR)
            for number in (min_hour, max_hour + 1)
        )
        return self.read(partitions).filter((timestamp >= start) & (timestamp < end))

    def time_span(self, df: DataFrame) -> tuple[int, int] | None:
        """Return the min and max of the ``date_of`` column in ``df``, converted with ``to_micros``."""
        min_ts, max_ts = df.agg(
            *(to_micros(agg_fn(self.layout.date_of)) for agg_fn in (F.min, F.max))
        ).first()
        return None if min_ts is None else (min_ts, max_ts)

    def newest_time(self) -> int:
        """Return the latest stored timestamp in microseconds (see :meth:`time_span`), or -1 if there is none."""
        span = (
            None
            if self.is_empty()
            else self.time_span(self.read(self.partitions()[-1:]))
        )
        return span[1] if span else -1

    def append_new(self, df: DataFrame) -> None:
        """Append only rows with new keys. Keys must be unique in ``df``, and a key's timestamp must never change."""
        if self.is_empty():
            self.append(df)
            return
        with scratch_scope():
            incoming_df = materialize(df)
            self.append(self._without_keys(incoming_df, self.read_around(incoming_df)))

    def stream_appender(self) -> Callable[[DataFrame], None]:
        """Return a per-batch :meth:`append_new` for the sole writer of a time-partitioned table.

        Batches entirely above the timestamp high-water mark skip the lookup of existing keys.
        """
        high_water_mark = self.newest_time()

        def append_batch(batch_df: DataFrame) -> None:
            nonlocal high_water_mark
            df = materialize(batch_df)
            if span := self.time_span(df):
                self.append(
                    df
                    if span[0] > high_water_mark
                    else self._without_keys(df, self.read_around(df))
                )
                high_water_mark = max(high_water_mark, span[1])

        return append_batch

    def _without_keys(self, df: DataFrame, exclude_df: DataFrame) -> DataFrame:
        return df.join(exclude_df, list(self.layout.key), "left_anti")

    def _partition_value(self) -> Column:
        if self.layout.hourly:
            return period_number(self.layout.date_of, HOUR)
        return (
            F.col(self.layout.date_of).cast("date")
            if self.layout.date_of
            else F.col(self.layout.partition)
        )

    def _partition_folders(self, folder: HadoopPath) -> list[str]:
        if self.layout.partition:
            return folder.names(f"{self.layout.partition}=*")
        return [UNPARTITIONED] if folder.last_name("part-*") else []

    def _read(self, folders: list[HadoopPath]) -> DataFrame:
        spark = self.location.spark
        schema = self.layout.schema
        if not folders:
            return (
                spark.range(1)
                .select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
                .limit(0)
            )
        reader = spark.read.schema(schema).option("basePath", self.location.path)
        return reader.parquet(*(folder.path for folder in folders)).select(schema.names)

    def _write(self, df: DataFrame, folder: OwnedPath) -> list[str]:
        """Write ``df`` to a new folder and return its partition folder names. Rewrite only if a file is too large."""
        df = df.select(
            [F.col(field.name).cast(field.dataType) for field in self.layout.schema]
        )
        self._writer(df).parquet(folder.path)
        max_bytes = self.layout.max_file_bytes
        partition_names = self._partition_folders(folder)
        if max_bytes and any(
            (folder / name).largest_size("part-*") > max_bytes
            for name in partition_names
        ):
            with scratch_scope():
                df = materialize(df)
                folder.remove()
                for bucket_df, rows_per_file in split_by_row_size(df, max_bytes):
                    self._writer(bucket_df).option(
                        "maxRecordsPerFile", rows_per_file
                    ).parquet(folder.path, mode="append")
        return partition_names

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a writer, rebalancing partitioned data so the file count scales with partition size."""
        partition_col = self.layout.partition
        if partition_col is None:
            return df.write.options(**NO_SUCCESS_MARKER_OPTIONS)
        rebalanced_df = df.withColumn(partition_col, self._partition_value()).hint(
            "rebalance", partition_col
        )
        return rebalanced_df.write.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy(
            partition_col
        )


def _move_files(source: HadoopPath, target: HadoopPath) -> None:
    if not target.exists():
        source.move_to(target)
        return
    for name in source.names("part-*"):
        (source / name).move_to(target / name)


class AppendOnlyTable(BaseTable):
    """An append-only table stored as plain Parquet with no extra metadata files, so any tool can read it."""

    def partitions(self) -> list[str]:
        return [
            name.partition("=")[2] for name in self._partition_folders(self.location)
        ]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        if partitions is None:
            return self._read([] if self.is_empty() else [self.location])
        folders = (
            self.location / f"{self.layout.partition}={value}" for value in partitions
        )
        return self._read([folder for folder in folders if folder.exists()])

    def append(self, df: DataFrame) -> None:
        staging_folder = self.location.new_folder("_incoming-")
        try:
            for name in self._write(df, staging_folder):
                _move_files(staging_folder / name, self.location / name)
        finally:
            staging_folder.remove()


class Table(BaseTable):
    """A versioned table that supports atomic overwrites. Read it through this class rather than as plain Parquet."""

    def __init__(self, location: HadoopPath, layout: TableLayout) -> None:
        super().__init__(location, layout)
        self._versions = VersionedFolder(location)

    def exists(self) -> bool:
        return self._versions.current().number > 0

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        base = self._versions.current()
        if base.number == 0:
            self._versions.commit(base, {})

    def clear(self) -> None:
        """Truncate the table."""
        base = self._versions.current()
        if base.writes:
            self._versions.commit(base, {})

    def partitions(self) -> list[str]:
        return sorted(
            name.partition("=")[2] for name in self._versions.current().writes
        )

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        selected_writes, _ = self._split(self._versions.current(), partitions)
        return self._read_writes(selected_writes)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, reusing existing partition folders so the manifest keeps one entry per partition."""
        base = self._versions.current()
        folder = self._versions.new_write()
        partition_names = self._write(df, folder)
        for name in base.writes.keys() & partition_names:
            _move_files(folder / name, self.location / base.writes[name][-1] / name)
        if new_writes := {
            name: [folder.name] for name in partition_names if name not in base.writes
        }:
            self._versions.commit(base, base.writes | new_writes)
        else:
            folder.remove()
            self.create()

    def replace(
        self, df: DataFrame, partitions: Iterable[object] | None = None
    ) -> None:
        """Overwrite the table or the given partitions with ``df``. Target partitions with no new rows are cleared."""
        base = self._versions.current()
        _, unaffected_writes = self._split(base, partitions)
        self._commit(base, df, kept=unaffected_writes)

    def upsert(
        self,
        df: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert ``df`` by key, or overwrite the affected partitions with ``merge(existing_df, df)`` if provided."""
        base = self._versions.current()
        if not base.writes:
            self._commit(base, df, kept={})
            return
        with scratch_scope():
            updates_df = materialize(df)
            affected_writes, unaffected_writes = self._split(
                base, self.partitions_of(updates_df)
            )
            existing_df = self._read_writes(affected_writes)
            merged_df = (
                merge(existing_df, updates_df)
                if merge
                else self._without_keys(existing_df, updates_df).unionByName(updates_df)
            )
            self._commit(base, merged_df, kept=unaffected_writes)

    def _split(
        self, version: Version, partitions: Iterable[object] | None
    ) -> tuple[Writes, Writes]:
        """Split a version's writes into those for ``partitions`` (all if None) and the rest."""
        if partitions is None:
            return version.writes, {}
        names = {f"{self.layout.partition}={value}" for value in partitions}
        selected_writes = {
            name: writes for name, writes in version.writes.items() if name in names
        }
        return selected_writes, {
            name: writes for name, writes in version.writes.items() if name not in names
        }

    def _read_writes(self, writes: Writes) -> DataFrame:
        return self._read(
            [
                self.location / name / partition
                for partition, names in writes.items()
                for name in names
            ]
        )

    def _commit(self, base: Version, df: DataFrame, kept: Writes) -> None:
        folder = self._versions.new_write()
        self._versions.commit(
            base, kept | {name: [folder.name] for name in self._write(df, folder)}
        )
