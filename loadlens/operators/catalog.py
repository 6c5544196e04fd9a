"""Lookups on the catalog export: procedures, tables, table sizes and dependencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.schemas import PROCEDURE_KEY
from loadlens.settings import PROCEDURE, TABLE

# Index ids that store a table's base rows: the heap (0) and the clustered index (1).
BASE_INDEX_IDS = (0, 1)


def get_procedures(objects: DataFrame) -> DataFrame:
    """Return ``object_id``, ``schema_name`` and ``procedure_name`` for every stored procedure."""
    return objects.filter(F.col("object_type") == PROCEDURE).select(
        "object_id", "schema_name", F.col("object_name").alias("procedure_name")
    )


def get_user_tables(objects: DataFrame) -> DataFrame:
    """Return ``object_id``, ``schema_name`` and ``table_name`` for every user table."""
    return objects.filter(F.col("object_type") == TABLE).select(
        "object_id", "schema_name", F.col("object_name").alias("table_name")
    )


def get_table_dependencies(dependencies: DataFrame, objects: DataFrame) -> DataFrame:
    """Return ``object_id``, ``table_id`` and ``table_name`` for each distinct direct dependency on a user table."""
    tables = get_user_tables(objects).select(
        F.col("object_id").alias("table_id"), "table_name"
    )
    references = dependencies.select(
        "object_id", F.col("referenced_id").alias("table_id")
    )
    return references.distinct().join(tables, "table_id")


def dependent_tables(
    dependencies: DataFrame, objects: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the distinct unqualified table names each candidate references directly, with ``total_writes`` set to 0."""
    return (
        get_procedures(objects)
        .join(candidates, PROCEDURE_KEY, "left_semi")
        .join(dependencies, "object_id")
        .join(
            get_user_tables(objects).select(
                F.col("object_id").alias("referenced_id"), "table_name"
            ),
            "referenced_id",
        )
        .select(*PROCEDURE_KEY, "table_name")
        .distinct()
        .withColumn("total_writes", F.lit(0).cast("long"))
    )


def compute_table_sizes(
    objects: DataFrame, partitions: DataFrame, tracked: DataFrame | None = None
) -> DataFrame:
    """Return ``total_rows`` (null if unknown) per schema and table, optionally limited to the names in ``tracked``."""
    tables = (
        get_user_tables(objects)
        if tracked is None
        else get_user_tables(objects).join(tracked, "table_name", "left_semi")
    )
    return (
        partitions.filter(F.col("index_id").isin(*BASE_INDEX_IDS))
        .join(tables, "object_id")
        .groupBy("schema_name", "table_name")
        .agg(F.sum("row_count").alias("total_rows"))
    )


def build_row_count_report(
    objects: DataFrame, partitions: DataFrame, tracked: DataFrame
) -> DataFrame:
    """Return the row counts of the tracked tables in ascending order."""
    return compute_table_sizes(objects, partitions, tracked).orderBy(
        "total_rows", "schema_name", "table_name"
    )
