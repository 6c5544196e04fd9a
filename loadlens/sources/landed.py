"""Readers for telemetry and catalog tables landed as Parquet."""

from __future__ import annotations

import re
from collections.abc import Collection
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.schemas import INPUTS, TELEMETRY_KEYS
from loadlens.settings import require_parameters

CATALOG_KINDS = ("objects", "partitions", "dependencies")


def _validate_choice(label: str, value: str, choices: Collection[str]) -> None:
    if value not in choices:
        raise ValueError(
            f"unknown {label} {value!r}; expected one of {', '.join(choices)}"
        )


def _read_parquet_column_names(spark: SparkSession, file_uri: str) -> set[str]:
    """Read column names from a Parquet file's footer and partition path, avoiding a Spark job for schema inference."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(
        getattr(jvm, "java.net.URI")(file_uri)
    )
    input_file = getattr(
        jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(path, hadoop_conf)
    with closing(
        getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(input_file)
    ) as reader:
        schema = reader.getFileMetaData().getSchema()
    names = [schema.getFieldName(index) for index in range(schema.getFieldCount())]
    return {name.lower() for name in (*names, *re.findall("/([^/=]+)=", file_uri))}


def scan_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read one of the :data:`~loadlens.schemas.INPUTS`. Raise on missing columns, which Spark would fill with nulls."""
    _validate_choice("table", table_name, INPUTS)
    df = spark.read.schema(INPUTS[table_name]).parquet(path)
    files = df._jdf.inputFiles()
    actual_columns = (
        _read_parquet_column_names(spark, files[0]) if len(files) else set()
    )
    missing_columns = [
        column for column in INPUTS[table_name].names if column not in actual_columns
    ]
    if missing_columns:
        raise ValueError(
            f"{path} lacks these columns of {table_name}: {', '.join(missing_columns)}"
        )
    return df.select(INPUTS[table_name].names)


def scan_telemetry(
    spark: SparkSession, path: str, kind: str, database: str | None = None
) -> DataFrame:
    """Read ``procedure``, ``index`` or server ``counter`` snapshots, optionally filtering the first two by database."""
    _validate_choice("kind of telemetry", kind, TELEMETRY_KEYS)
    snapshots = scan_table(spark, path, f"{kind}_snapshots")
    return (
        filter_by_database(snapshots, database)
        if database and "database_name" in snapshots.columns
        else snapshots
    )


def scan_catalog(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read the catalog's ``objects``, ``partitions`` or ``dependencies``."""
    _validate_choice("part of the catalog", kind, CATALOG_KINDS)
    return scan_table(spark, path, f"catalog_{kind}")


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files that land in ``folder`` or its subfolders.

    A poll arrives in a single micro-batch if it is stored in one file, or if its subfolder is moved in atomically
    and ``max_files_per_trigger`` is unset.
    """
    _validate_choice("table", table_name, INPUTS)
    reader = spark.readStream.schema(INPUTS[table_name]).option(
        "recursiveFileLookup", True
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def filter_by_database(df: DataFrame, database: str) -> DataFrame:
    """Filter snapshots or trace events to one database. Object IDs are only unique within a database."""
    require_parameters(database=database)
    return df.filter(F.col("database_name") == database)
