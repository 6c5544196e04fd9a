"""Reader for an export: a folder containing all the data collected about a database."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.functions.text import base_name
from loadlens.schemas import LONG, TIME
from loadlens.settings import require_parameters
from loadlens.sources.files import list_files
from loadlens.sources.folders import (
    REQUEST_LOG_PATTERN,
    scan_procedure_sources,
    scan_stage_lists,
    scan_xml_documents,
)
from loadlens.sources.landed import scan_catalog, scan_table, scan_telemetry
from loadlens.storage.location import HadoopPath


class Export:
    """Lazily read each input from ``<name>.parquet``. Only inputs that are accessed need to exist.

    The four file-based inputs may instead be supplied as raw files in a ``<name>`` folder.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        require_parameters(folder=folder)
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path_of(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _table(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.path_of(name), name)

    def _raw_folder(self, name: str) -> str | None:
        table_path = HadoopPath(self.spark, self.path_of(name))
        raw_folder = HadoopPath(self.spark, self.folder) / name
        return (
            raw_folder.path if not table_path.exists() and raw_folder.exists() else None
        )

    @cached_property
    def objects(self) -> DataFrame:
        return scan_catalog(self.spark, self.path_of("catalog_objects"), "objects")

    @cached_property
    def partitions(self) -> DataFrame:
        return scan_catalog(
            self.spark, self.path_of("catalog_partitions"), "partitions"
        )

    @cached_property
    def dependencies(self) -> DataFrame:
        return scan_catalog(
            self.spark, self.path_of("catalog_dependencies"), "dependencies"
        )

    @cached_property
    def tracked_tables(self) -> DataFrame:
        return self._table("tracked_tables")

    @cached_property
    def procedure_snapshots(self) -> DataFrame:
        return scan_telemetry(
            self.spark, self.path_of("procedure_snapshots"), "procedure"
        )

    @cached_property
    def index_snapshots(self) -> DataFrame:
        return scan_telemetry(self.spark, self.path_of("index_snapshots"), "index")

    @cached_property
    def counter_snapshots(self) -> DataFrame:
        return scan_telemetry(self.spark, self.path_of("counter_snapshots"), "counter")

    @cached_property
    def trace_events(self) -> DataFrame:
        return self._table("trace_events")

    @cached_property
    def candidate_lines(self) -> DataFrame:
        """Lines from the manually maintained candidate lists, each with its ``stage``."""
        folder = self._raw_folder("candidate_lines")
        return (
            scan_stage_lists(self.spark, folder)
            if folder
            else self._table("candidate_lines")
        )

    @cached_property
    def sources(self) -> DataFrame:
        """The ``file_name``, ``base_name`` and ``body`` of each procedure file, excluding subfolders."""
        if folder := self._raw_folder("procedure_files"):
            return scan_procedure_sources(self.spark, folder)
        return (
            self._table("procedure_files")
            .filter(~F.col("file_path").contains("/"))
            .select(
                F.col("file_path").alias("file_name"),
                base_name("file_path").alias("base_name"),
                "body",
            )
        )

    @cached_property
    def request_files(self) -> DataFrame:
        """The request logs. For a raw folder, this is a file listing so the parser can stream each file."""
        folder = self._raw_folder("request_files")
        return (
            list_files(self.spark, folder, REQUEST_LOG_PATTERN)
            if folder
            else self._table("request_files")
        )

    @cached_property
    def plan_files(self) -> DataFrame:
        """The saved plans. ``object_id`` and ``saved_ts`` are null for raw files, which lack that metadata."""
        if folder := self._raw_folder("plan_files"):
            null_columns = {
                "object_id": F.lit(None).cast(LONG),
                "saved_ts": F.lit(None).cast(TIME),
            }
            return scan_xml_documents(self.spark, folder).withColumns(null_columns)
        return self._table("plan_files")
