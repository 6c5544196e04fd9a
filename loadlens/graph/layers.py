"""Maximum dependency depth of each object."""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.graph.edges import (
    compose_links,
    graph_nodes,
    non_terminal_links,
    to_links,
)
from loadlens.settings import TABLE
from loadlens.storage.scratch import IterationState


def _longest_routes(routes: DataFrame) -> DataFrame:
    return routes.groupBy("source", "target").agg(F.max("length").alias("length"))


def extend_routes_to_sinks(routes: DataFrame) -> DataFrame:
    """Extend routes (``source``, ``target``, ``length``) until only those that lead into a cycle still have a target.

    A route with a null target is complete; all others are open. In each iteration, a route into a node with at most
    one open route is composed with that node's routes. This resolves the predecessors of completed nodes and halves
    every chain. Once an iteration resolves no nodes, no later one will, so the loop stops.
    """
    is_open = F.isnotnull("target")
    state = IterationState()
    open_count_expr = F.count_distinct(F.when(is_open, F.col("source")))
    prev_open_count = None
    open_count = state.update(_longest_routes(routes), open_count_expr)
    while open_count not in (0, prev_open_count):
        routes = state.rows
        branch_nodes = (
            routes.filter(is_open).groupBy("source").count().filter(F.col("count") > 1)
        )
        next_routes = routes.join(branch_nodes, "source", "left_anti").union(
            branch_nodes.select("source", "source", F.lit(0))
        )
        extended = routes.filter(~is_open).union(
            compose_links(routes, next_routes, "length", operator.add)
        )
        prev_open_count = open_count
        open_count = state.update(_longest_routes(extended), open_count_expr)
    return state.rows


def dependency_layers(edges: DataFrame, objects: DataFrame) -> DataFrame:
    """Compute each node's ``layer``: the length of its longest outgoing path, or null if ``reaches_cycle`` is true.

    Self-references are ignored.
    """
    nodes = graph_nodes(objects)
    null_target = F.lit(None).cast("long")
    routes = extend_routes_to_sinks(
        non_terminal_links(edges)
        .withColumn("length", F.lit(1))
        .union(
            to_links(edges.filter(F.col("referenced_type") == TABLE)).select(
                "source", null_target, F.lit(1)
            )
        )
        .union(nodes.select("object_id", null_target, F.lit(0)))
    )
    reaches_cycle = F.count("target") > 0
    layers = routes.groupBy(F.col("source").alias("object_id")).agg(
        F.when(~reaches_cycle, F.max("length")).alias("layer"),
        reaches_cycle.alias("reaches_cycle"),
    )
    return nodes.join(layers, "object_id")
