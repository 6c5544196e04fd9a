"""Enumeration of all dependency paths from a procedure.

Paths are traversed by unqualified name, which is how users query them, so objects with the same name in different
schemas are merged. A diamond dependency produces one row per path.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.operators.catalog import get_procedures
from loadlens.settings import TABLE, VIEW
from loadlens.storage.scratch import materialize

MAX_DEPTH = 100

# Number of levels traversed per job before the paths are materialized and checked for any that are still open.
_LEVELS_PER_JOB = 8


def procedure_roots(
    objects: DataFrame, names: str | Sequence[str] | None = None
) -> DataFrame:
    """Return the distinct procedure names as ``root_name``, optionally filtered to ``names``."""
    roots = (
        get_procedures(objects)
        .select(F.col("procedure_name").alias("root_name"))
        .distinct()
    )
    if names is None:
        return roots
    return roots.filter(
        F.col("root_name").isin([names] if isinstance(names, str) else list(names))
    )


def _extend_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend each path along every outgoing edge of its last node, skipping names already in the path."""
    return (
        paths.select("path", F.element_at("path", -1).alias("object_name"))
        .join(edges, "object_name")
        .filter(~F.array_contains("path", F.col("referenced_name")))
        .withColumn("path", F.array_append("path", F.col("referenced_name")))
    )


def _expand_open_paths(paths: DataFrame, choices: DataFrame) -> DataFrame:
    """Expand open paths by one level. A null name in ``choices`` yields a closed copy; other names extend the path."""
    next_name = F.col("referenced_name")
    return (
        paths.join(
            choices,
            F.col("is_open") & (F.element_at("path", -1) == F.col("object_name")),
            "left",
        )
        .filter(F.isnull(next_name) | ~F.array_contains("path", next_name))
        .select(
            F.when(F.isnull(next_name), F.col("path")).otherwise(
                F.array_append("path", next_name)
            ),
            F.isnotnull(next_name),
        )
        .toDF("path", "is_open")
    )


def dependency_closure(
    edges: DataFrame, roots: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return one row per ``path`` of names from a root. Paths never revisit a name, so cycles terminate.

    Most edges end at a table, which has no outgoing edges. The traversal therefore follows only non-terminal edges,
    and one final join appends the last edge to each path prefix. This keeps a heavily referenced table from becoming
    a skewed join key.
    """
    if max_depth < 1:
        raise ValueError(f"max_depth must be at least 1, not {max_depth}")
    name_edges = materialize(edges.drop("object_id", "object_type"))
    non_sinks = name_edges.select(
        F.col("object_name").alias("referenced_name")
    ).distinct()
    non_terminal_edges = name_edges.join(non_sinks, "referenced_name").select(
        "object_name", "referenced_name"
    )
    choices = materialize(
        non_terminal_edges.union(non_sinks.select("referenced_name", F.lit(None)))
    )

    frontier = roots.select(
        F.array("root_name").alias("path"), F.lit(True).alias("is_open")
    )
    depth = 0
    prefixes = []
    while depth < max_depth - 1 and (depth == 0 or not frontier.isEmpty()):
        levels = min(_LEVELS_PER_JOB, max_depth - 1 - depth)
        expanded = materialize(reduce(_expand_open_paths, [choices] * levels, frontier))
        depth = depth + levels
        prefixes.append(expanded.filter(~F.col("is_open")))
        frontier = expanded.filter("is_open")
    prefixes.append(frontier)
    return _extend_paths(reduce(DataFrame.union, prefixes), name_edges).select(
        F.element_at("path", 1).alias("root_name"),
        (F.size("path") - 1).alias("nesting_level"),
        "referenced_id",
        "referenced_name",
        "referenced_type",
        "path",
    )


def with_name_path(closure: DataFrame) -> DataFrame:
    """Replace the ``path`` array with the delimited string ``name_path``."""
    return closure.withColumn("name_path", F.array_join("path", " > ")).drop("path")


def deeply_nested_objects(closure: DataFrame, min_level: int = 3) -> DataFrame:
    """Return the tables and views at ``min_level`` or deeper, one row per path, sorted by root, level and name."""
    nested = closure.filter(
        (F.col("nesting_level") >= min_level)
        & F.col("referenced_type").isin(VIEW, TABLE)
    )
    nested = materialize(
        nested.select(
            "root_name", F.col("referenced_name").alias("object_name"), "nesting_level"
        )
    )
    return nested.orderBy("root_name", "nesting_level", "object_name")
