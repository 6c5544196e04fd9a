"""Coverage gaps in the funnel: tables missing from its watch list, and objects unreachable from any running object."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.graph.edges import graph_nodes
from loadlens.graph.reach import find_reachable_objects, tables_below
from loadlens.operators.catalog import get_procedures, get_user_tables
from loadlens.schemas import PROCEDURE_KEY


def find_indirect_tables(
    edges: DataFrame, objects: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Find the table names that each candidate references only indirectly, which its dependent tables omit."""
    procedures = get_procedures(objects).join(candidates, PROCEDURE_KEY, "left_semi")
    return (
        tables_below(edges, procedures)
        .toDF("procedure_id", "table_id", "min_level")
        .join(procedures.withColumnRenamed("object_id", "procedure_id"), "procedure_id")
        .join(
            get_user_tables(objects).select(
                F.col("object_id").alias("table_id"), "table_name"
            ),
            "table_id",
        )
        .groupBy(*PROCEDURE_KEY, "table_name")
        .agg(F.min("min_level").alias("min_level"))
        .filter(F.col("min_level") > 1)
    )


def find_unused_objects(
    edges: DataFrame, objects: DataFrame, active_ids: DataFrame
) -> DataFrame:
    """Find the procedures, views, functions and tables that are neither in ``active_ids`` nor reachable from them."""
    unused = graph_nodes(objects).join(
        find_reachable_objects(edges, active_ids), "object_id", "left_anti"
    )
    return objects.join(unused, "object_id", "left_semi")
