"""Personalized PageRank that propagates each procedure's load to its dependencies.

Given the damped transition matrix ``M`` and the load vector ``w``, the ranks are proportional to the Neumann series
``w + Mw + M^2 w + ...``. Teleportation is proportional to ``w``, so it only rescales the sum. Substituting ``w + Mw``
for ``w`` and ``M^2`` for ``M`` gives the same sum, so each squaring halves the remaining terms. If squaring would make
the matrix too dense, paths through hubs are deferred until the hubs' predecessors have been eliminated. If that still
exceeds the budget, the remaining terms are added one at a time.

Matrices are stored as links with a ``weight``. A vector is a matrix row with a null source, so one join updates both.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.numbers import or_zero, sum_or_zero
from loadlens.graph.edges import (
    compose_links,
    count_composed_links,
    graph_nodes,
    find_hubs,
    to_links,
    shortcut_budget,
)
from loadlens.storage.scratch import IterationState, keeps_only_result, materialize


def _sparse_matmul(left: DataFrame, right: DataFrame) -> DataFrame:
    return compose_links(left, right, "weight", operator.mul)


def _sparse_sum(*terms: DataFrame) -> DataFrame:
    return (
        reduce(DataFrame.union, terms)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )


def _split(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    return entries.filter(F.isnull("source")), entries.filter(F.isnotnull("source"))


def _sum_series_iteratively(
    vector: DataFrame, matrix: DataFrame, tolerance: float
) -> DataFrame:
    """Add terms until the next term's share is within ``tolerance``. The state holds the partial sum and that term."""
    state = IterationState()
    terms = vector.withColumn("is_next", F.lit(True))
    share = 1.0
    next_share = or_zero(
        F.try_divide(F.sum(F.when(F.col("is_next"), F.col("weight"))), F.sum("weight"))
    )
    while share > tolerance:
        partial_sum = _sparse_sum(terms).withColumn("is_next", F.lit(False))
        next_term = _sparse_sum(
            _sparse_matmul(terms.filter("is_next"), matrix)
        ).withColumn("is_next", F.lit(True))
        share = state.update(partial_sum.union(next_term), next_share)
        terms = state.rows
    return _sparse_sum(terms)


def _sum_neumann_series(
    entries: DataFrame, tolerance: float, budget: int | None
) -> DataFrame:
    """Compute ``w + Mw + M^2 w + ...`` for the vector and the matrix in ``entries``."""
    state = IterationState()
    matrix_stats = F.struct(
        F.count("source"), sum_or_zero(F.when(F.isnotnull("source"), F.col("weight")))
    )
    entry_count, total_weight = state.update(entries, matrix_stats)
    budget = shortcut_budget(entry_count) if budget is None else budget
    while total_weight > tolerance:
        vector, matrix = _split(state.rows)
        multiplier, carried_over = matrix, vector
        if entry_count**2 > budget and count_composed_links(matrix, matrix) > budget:
            hubs = materialize(find_hubs(matrix))
            multiplier = matrix.join(hubs, "source", "left_anti")
            carried_over = vector.union(matrix.join(hubs, "source"))
            if (
                multiplier.isEmpty()
                or count_composed_links(matrix, multiplier) > budget
            ):
                return _sum_series_iteratively(vector, matrix, tolerance)
        squared = _sparse_sum(carried_over, _sparse_matmul(state.rows, multiplier))
        entry_count, total_weight = state.update(
            squared.filter(F.isnull("source") | (F.col("weight") > tolerance**2)),
            matrix_stats,
        )
    return _split(state.rows)[0]


@keeps_only_result
def load_rank(
    edges: DataFrame,
    objects: DataFrame,
    load: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-14,
    budget: int | None = None,
) -> DataFrame:
    """Compute each node's ``load_share`` from procedure ``worker_time``, using uniform weights if there is no load.

    ``budget`` caps the rows generated by one matrix squaring. It affects the number of iterations, not the result.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    nodes = graph_nodes(objects)
    graph = to_links(edges)
    node_load = nodes.join(load, "object_id", "left")
    has_load = node_load.agg(sum_or_zero("worker_time") > 0).scalar()
    entries = materialize(
        graph.join(graph.groupBy("source").count(), "source")
        .select("source", "target", (damping / F.col("count")).alias("weight"))
        .union(
            node_load.select(
                F.lit(None),
                "object_id",
                F.when(has_load, F.col("worker_time")).otherwise(1.0),
            )
        )
        .filter(F.col("weight") > 0)
    )

    # Sink nodes propagate no load, so exclude them from the iteration and compute their share in one final step.
    initial_vector, matrix = _split(entries)
    non_sinks = matrix.select(F.col("source").alias("target")).distinct()
    non_sink_entries = entries.join(non_sinks, "target", "left_semi").select(
        entries.columns
    )
    ranks = _sparse_sum(
        initial_vector,
        _sparse_matmul(
            _sum_neumann_series(non_sink_entries, tolerance, budget), matrix
        ),
    )

    share = F.col("weight") / ranks.agg(F.sum("weight")).scalar()
    shares = ranks.select(F.col("target").alias("object_id"), share.alias("load_share"))
    return nodes.join(shares, "object_id", "left").fillna(0.0, ["load_share"])
