"""List and read raw files regardless of name, size or encoding.

Spark's file sources skip empty files and names starting with ``_`` or ``.``, but an empty ``_helper.sql`` is still a
valid procedure file. Spark therefore only distributes the files across tasks, which open them with Arrow filesystems.

A *listing* has one row per file, with its ``folder_uri``, ``file_name`` and ``size`` in bytes.
"""

from __future__ import annotations

import codecs
import math
import os
import zlib
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from loadlens.distributed.parallelism import get_parallelism
from loadlens.schemas import LONG, STRING, build_schema
from loadlens.settings import require_parameters
from loadlens.storage.location import HadoopPath
from loadlens.storage.scratch import materialize, allocate_scratch_folder

CHUNK_BYTES = 1 << 20
PAGE_FILES = 50_000
TASK_BYTES = 128 << 20
# Estimated cost of opening a file, expressed as the bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 64 << 10

_LISTING_SCHEMA = build_schema(folder_uri=STRING, file_name=STRING, size=LONG)
_filesystem_cache: dict[str, tuple[arrow_fs.FileSystem, str]] = {}


def resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    if uri not in _filesystem_cache:
        scheme, _, rest = uri.partition(":")
        _filesystem_cache[uri] = arrow_fs.FileSystem.from_uri(
            f"s3:{rest}" if scheme == "s3a" else uri
        )
    return _filesystem_cache[uri]


def read_text_chunks(folder_uri: str, file_name: str) -> Iterator[str]:
    """Yield a file's text in chunks, decoded according to its BOM (default UTF-8). Invalid bytes become U+FFFD."""
    fs, path = resolve_filesystem(folder_uri)
    with fs.open_input_stream(f"{path}/{file_name}", compression=None) as stream:
        chunk = stream.read(CHUNK_BYTES)
        is_utf16 = chunk.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))
        decoder = codecs.getincrementaldecoder("utf-16" if is_utf16 else "utf-8-sig")(
            errors="replace"
        )
        while chunk:
            yield decoder.decode(chunk)
            chunk = stream.read(CHUNK_BYTES)
        yield decoder.decode(b"", final=True)


def _entries(uri: str) -> Iterator[tuple[str, str, int]]:
    fs, path = resolve_filesystem(uri)
    if isinstance(fs, arrow_fs.LocalFileSystem):
        with os.scandir(path) as entries:
            yield from (
                (uri, entry.name, entry.stat().st_size)
                for entry in entries
                if entry.is_file()
            )
    else:
        entries = fs.get_file_info(arrow_fs.FileSelector(path))
        yield from (
            (uri, entry.base_name, entry.size) for entry in entries if entry.is_file
        )


def _to_record_batches(
    entries: Iterator[tuple[str, str, int]],
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(zip(*page)), to_arrow_schema(_LISTING_SCHEMA))
        for page in batched(entries, PAGE_FILES)
    )


def _list_mounted_folder(folder: HadoopPath) -> DataFrame:
    uri = folder.uri()
    return materialize(
        folder.spark.range(1, numPartitions=1).mapInArrow(
            lambda _: _to_record_batches(_entries(uri)), _LISTING_SCHEMA
        )
    )


def list_remote_folder(folder: HadoopPath) -> DataFrame:
    """List a remote folder in batches through Hadoop, since Arrow would load the entire listing at once."""
    spark = folder.spark
    uri = folder.uri()
    scratch_folder = allocate_scratch_folder(folder.spark, "listing")
    scratch_folder.make_folder()
    for batch in _to_record_batches((uri, name, size) for name, size in folder.files()):
        spark.createDataFrame(pa.table(batch), _LISTING_SCHEMA).write.parquet(
            scratch_folder.path, mode="append"
        )
    return spark.read.schema(_LISTING_SCHEMA).parquet(scratch_folder.path)


def list_files(spark: SparkSession, path: str, name_pattern: str = "") -> DataFrame:
    """List a single file, or the top-level files in a folder whose names match ``name_pattern``.

    The folder is listed once, eagerly. Files are assigned round-robin, largest first, to balance bytes across tasks.
    """
    require_parameters(path=path)
    location = HadoopPath(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"no such file or folder: {path}")
    if not location.is_folder():
        entry = location.parent().uri(), *next(location.files())
        return (
            spark.range(1, numPartitions=1)
            .select(*map(F.lit, entry))
            .toDF(*_LISTING_SCHEMA.names)
        )

    listing = (
        _list_mounted_folder(location)
        if location.uri().startswith("file:")
        else list_remote_folder(location)
    )
    listing = listing.where(F.col("file_name").rlike(name_pattern))
    cost_bytes = (
        listing.agg(F.sum(F.col("size") + _FILE_OPEN_COST_BYTES)).first()[0] or 1
    )
    num_tasks = max(
        min(get_parallelism(spark), math.ceil(cost_bytes / CHUNK_BYTES)),
        math.ceil(cost_bytes / TASK_BYTES),
    )
    task_id = (F.monotonically_increasing_id() + F.spark_partition_id()) % num_tasks
    assigned_files = listing.sortWithinPartitions(
        F.desc("size"), "file_name"
    ).withColumn("task", task_id.cast("int"))
    return assigned_files.repartitionById(num_tasks, "task").drop("task")


class _FolderListingStreamReader(DataSourceStreamReader):
    """Emit the folder listing whenever its set of file names changes. Modification times cannot identify new
    files, because a file moved into the folder keeps its original timestamp."""

    def __init__(self, uri: str) -> None:
        self._uri = uri

    def initialOffset(self) -> dict:
        return {"names": 0}

    def latestOffset(self) -> dict:
        return {
            "names": sum(
                zlib.crc32(name.encode()) + 1 for _, name, _ in _entries(self._uri)
            )
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(self._uri)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(_entries(partition.value))


class FolderListingDataSource(DataSource):
    def schema(self):
        return _LISTING_SCHEMA

    def streamReader(self, schema) -> _FolderListingStreamReader:
        return _FolderListingStreamReader(self.options["uri"])


def stream_file_listing(
    spark: SparkSession, folder: str, name_pattern: str = ""
) -> DataFrame:
    """Stream a listing like :func:`list_files`, deduplicated by file name. Move files in only once fully written."""
    require_parameters(folder=folder)
    spark.dataSource.register(FolderListingDataSource)
    listings = (
        spark.readStream.format(FolderListingDataSource.name())
        .option("uri", HadoopPath(spark, folder).uri())
        .load()
    )
    return listings.where(F.col("file_name").rlike(name_pattern)).dropDuplicates(
        ["file_name"]
    )
