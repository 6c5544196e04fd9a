"""Dependency graph construction and edge composition."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.settings import FUNCTION, PROCEDURE, TABLE, VIEW

REFERENCING_TYPES = (PROCEDURE, VIEW, FUNCTION)
NODE_TYPES = (*REFERENCING_TYPES, TABLE)

# Row budget for building shortcuts: this many rows per edge, but no less than a single task can handle at once.
_SHORTCUTS_PER_EDGE = 16
_MIN_SHORTCUT_BUDGET = 1_000_000


def graph_nodes(objects: DataFrame) -> DataFrame:
    """Return the ``object_id`` and ``object_type`` of every procedure, view, scalar function and user table."""
    return objects.filter(F.col("object_type").isin(*NODE_TYPES)).select(
        "object_id", "object_type"
    )


def dependency_edges(dependencies: DataFrame, objects: DataFrame) -> DataFrame:
    """Build distinct edges from procedures, views and functions, with each endpoint's id, unqualified name and type."""
    metadata = objects.select("object_id", "object_name", "object_type")
    referencing = metadata.filter(F.col("object_type").isin(*REFERENCING_TYPES))
    referenced = metadata.filter(F.col("object_type").isin(*NODE_TYPES)).toDF(
        "referenced_id", "referenced_name", "referenced_type"
    )
    return (
        dependencies.select("object_id", "referenced_id")
        .distinct()
        .join(referencing, "object_id")
        .join(referenced, "referenced_id")
        .select(*referencing.columns, *referenced.columns)
    )


def to_links(edges: DataFrame) -> DataFrame:
    """Project edges to links: pairs of ``source`` and ``target`` ids."""
    return edges.select(
        F.col("object_id").alias("source"), F.col("referenced_id").alias("target")
    )


def non_terminal_links(edges: DataFrame) -> DataFrame:
    """Return the links (see :func:`to_links`) a path can continue from, excluding links to tables and self-loops."""
    return to_links(edges.filter(F.col("referenced_type") != TABLE)).filter(
        F.col("source") != F.col("target")
    )


def reverse_links(graph: DataFrame) -> DataFrame:
    """Swap the ``source`` and ``target`` of each link."""
    return graph.select(
        F.col("target").alias("source"), F.col("source").alias("target")
    )


def compose_links(
    left: DataFrame,
    right: DataFrame,
    value_col: str,
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Join links on ``left.target == right.source`` and merge their ``value_col`` values with ``combine``."""
    head = left.select(
        "source", F.col("target").alias("via"), F.col(value_col).alias("head")
    )
    tail = right.select(
        F.col("source").alias("via"), "target", F.col(value_col).alias("tail")
    )
    return head.join(tail, "via").select(
        "source", "target", combine(F.col("head"), F.col("tail")).alias(value_col)
    )


def _node_degrees(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each node's in-degree in ``left`` (``arriving``) and out-degree in ``right`` (``leaving``)."""
    endpoints = left.select("target", F.lit(1), F.lit(0)).union(
        right.select("source", F.lit(0), F.lit(1))
    )
    counts = [F.sum(name).alias(name) for name in ("arriving", "leaving")]
    return (
        endpoints.toDF("source", "arriving", "leaving").groupBy("source").agg(*counts)
    )


def count_composed_links(left: DataFrame, right: DataFrame) -> int:
    """Compute the row count of :func:`compose_links` from node degrees, without running the join."""
    return (
        _node_degrees(left, right)
        .agg(F.sum(F.col("arriving") * F.col("leaving")))
        .first()[0]
        or 0
    )


def find_hubs(graph: DataFrame) -> DataFrame:
    """Find nodes (as ``source``) whose in- and out-degree are both so high that shortcuts would cause row explosion."""
    return (
        _node_degrees(graph, graph)
        .filter(F.least("arriving", "leaving") > _SHORTCUTS_PER_EDGE)
        .select("source")
    )


def shortcut_budget(edge_count: int) -> int:
    """Return the maximum row count (see :func:`count_composed_links`) worth generating to halve the iterations."""
    return max(edge_count * _SHORTCUTS_PER_EDGE, _MIN_SHORTCUT_BUDGET)
