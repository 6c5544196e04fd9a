"""Read and write folders of raw files: procedure sources, request logs, saved plans and name lists."""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.distributed.parallelism import get_parallelism
from loadlens.functions.markup import describe_documents
from loadlens.functions.rows import flat_map_rows
from loadlens.functions.text import base_name
from loadlens.schemas import INPUTS, STRING, build_schema
from loadlens.settings import require_parameters
from loadlens.sources.files import list_files, resolve_filesystem, read_text_chunks
from loadlens.storage.location import HadoopPath

# Matches request log file names.
REQUEST_LOG_PATTERN = r"(?i)\.(bece|rml)\z"

# Default file name for a name list when the given path is a folder.
NAME_LIST_FILE = "names.txt"

# Excludes the .crc checksum files that Hadoop writes alongside its output.
_NON_CHECKSUM_PATTERN = r"\A(?!\..+\.crc\z)"


def read_texts(listing: DataFrame) -> DataFrame:
    """Return the ``file_name`` and decoded ``text`` of each file in the listing."""

    def read_file(file: dict) -> Iterator[dict]:
        yield {
            "file_name": file["file_name"],
            "text": "".join(read_text_chunks(file["folder_uri"], file["file_name"])),
        }

    return flat_map_rows(
        listing, read_file, build_schema(file_name=STRING, text=STRING)
    )


def scan_folder(spark: SparkSession, folder: str, name_pattern: str = "") -> DataFrame:
    """Apply :func:`read_texts` to the top-level files in ``folder`` whose names match ``name_pattern``."""
    require_parameters(folder=folder)
    return read_texts(list_files(spark, folder, name_pattern))


def scan_procedure_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``file_name``, ``base_name`` and ``body`` of each file in a source folder, excluding subfolders."""
    return scan_folder(spark, folder).select(
        "file_name",
        base_name("file_name").alias("base_name"),
        F.col("text").alias("body"),
    )


def scan_xml_documents(
    spark: SparkSession, folder: str, name_pattern: str = ""
) -> DataFrame:
    """Read the ``file_name`` and ``xml_text`` of saved plans, or of request logs with :data:`REQUEST_LOG_PATTERN`."""
    return scan_folder(spark, folder, name_pattern).withColumnRenamed(
        "text", "xml_text"
    )


def validate_xml_folders(
    spark: SparkSession, request_folder: str, plan_folder: str
) -> DataFrame:
    """Report whether each request log and saved plan is a usable XML document, labelled by ``kind``."""
    requests = list_files(spark, request_folder, REQUEST_LOG_PATTERN).select(
        F.lit("request").alias("kind"), "*"
    )
    plans = list_files(spark, plan_folder).select(F.lit("plan").alias("kind"), "*")
    return describe_documents(requests.unionByName(plans))


def scan_name_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder of files into one ``line_text`` row per line. Accepts CR, LF and CRLF endings."""

    def read_lines(file: dict) -> Iterator[dict]:
        newline_decoder = io.IncrementalNewlineDecoder(None, translate=True)
        partial_line = ""
        for chunk in read_text_chunks(file["folder_uri"], file["file_name"]):
            *lines, partial_line = (partial_line + newline_decoder.decode(chunk)).split(
                "\n"
            )
            yield from ({"line_text": line} for line in lines)
        if partial_line or newline_decoder.decode("", final=True):
            yield {"line_text": partial_line}

    return flat_map_rows(
        list_files(spark, path, _NON_CHECKSUM_PATTERN),
        read_lines,
        build_schema(line_text=STRING),
    )


def scan_stage_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``stage`` and ``line_text`` from the text files in the partition folders ``stage=1``, ``stage=2``, etc.

    Each stage also gets a row with a null ``line_text`` to distinguish an empty list from a missing one.
    """
    stages = {
        int(name.removeprefix("stage=")): name
        for name in HadoopPath(spark, folder).names("stage=[0-9]*")
    }
    stage_dfs = (
        scan_name_list(spark, f"{folder}/{name}").select(F.lit(stage), "*")
        for stage, name in stages.items()
    )
    sentinel_df = spark.createDataFrame(
        [(stage, None) for stage in stages], INPUTS["candidate_lines"]
    )
    return reduce(DataFrame.union, stage_dfs, sentinel_df)


def write_name_list(sources: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one ``base_name`` per line, sorted. If it is a folder, write ``names.txt`` inside it.

    The output is a single file for manual editing. Sorted names are streamed to it one partition at a time.
    """
    require_parameters(path=path)
    target = HadoopPath(sources.sparkSession, path)
    names = sources.select("base_name").orderBy("base_name").toLocalIterator()
    (target / NAME_LIST_FILE if target.is_folder() else target).replace_text(
        f"{name}\n" for (name,) in names
    )


def assign_output_files(
    folder: HadoopPath, stem: str, extension: str, min_files: int, key: Column
) -> tuple[DataFrame, Column]:
    """Return a DataFrame of numbered ``file_name`` values and a column that hashes ``key`` to one of them.

    The file count never decreases between runs, so writing every file replaces earlier output without any deletes.
    """
    last_file = folder.last_name(f"{stem}-{'[0-9]' * 8}.{extension}")
    num_files = max(
        min_files, 1, int(last_file[len(stem) + 1 :][:8]) + 1 if last_file else 0
    )

    def format_name(index: Column) -> Column:
        return F.format_string(f"{stem}-%08d.{extension}", index).alias("file_name")

    return folder.spark.range(num_files).select(format_name(F.col("id"))), format_name(
        F.pmod(F.xxhash64(key), F.lit(num_files))
    )


def write_files(chunks: DataFrame, folder: str, replace: bool = False) -> None:
    """Write one file per ``file_name`` by concatenating its binary ``content`` in ``position`` order.

    The folder must be new or empty unless ``replace`` is set, which overwrites files with the same names. Chunks are
    streamed, so files do not need to fit in memory. Each file is written to a temporary path and renamed once complete,
    so failed or retried tasks leave no partial files.
    """
    spark = chunks.sparkSession
    location = HadoopPath(spark, folder)
    if not replace and location.last_name("*"):
        raise FileExistsError(f"{folder} is not empty")
    staging_folder = location.new_folder("_drafts-")
    staging_folder.make_folder()
    uri = location.uri()
    staging_name = staging_folder.name

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_filesystem(uri)
        rows = (
            row
            for batch in batches
            for row in zip(batch["file_name"].to_pylist(), batch["content"].to_pylist())
        )
        for name, file_rows in groupby(rows, key=itemgetter(0)):
            if ".." in name.split("/"):
                raise ValueError(f"{name!r} lies outside the output folder")
            temp_path = f"{path}/{staging_name}/{uuid4().hex}"
            target_path = f"{path}/{name}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=64 * 1024
            ) as stream:
                for _, content in file_rows:
                    stream.write(content)
            if "/" in name:
                fs.create_dir(target_path.rpartition("/")[0])
            fs.move(temp_path, target_path)
        yield from ()

    sorted_chunks = chunks.repartition(
        get_parallelism(spark), "file_name"
    ).sortWithinPartitions("file_name", "position")
    write_df = sorted_chunks.select("file_name", "content").mapInArrow(
        write_partition, "file_name string"
    )
    try:
        write_df.write.save(format="noop", mode="append")
    finally:
        staging_folder.remove()
