"""Circular dependency detection using strongly connected components.

The algorithm propagates the minimum label through the graph. A label is itself a node, so a node can also adopt its
label's label (pointer jumping), which traverses a long chain in a logarithmic number of iterations. This requires
randomly ordered labels, so node ids are hashed. XXH64 is a bijection on 64-bit integers, so there are no collisions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.distributed.parallelism import map_concurrently
from loadlens.graph.edges import non_terminal_links, to_links, reverse_links
from loadlens.graph.layers import extend_routes_to_sinks
from loadlens.storage.scratch import IterationState, keeps_only_result, materialize

# Keep trimming while each pass retains less than this fraction of the edges.
_TRIM_RATIO_THRESHOLD = 0.75


def _min_reachable_labels(*graphs: DataFrame) -> DataFrame:
    """Return the minimum ``label`` reachable from each ``node``, including its own, for each ``graph`` at once."""
    hashed = [
        g.select(F.lit(index), F.xxhash64("source"), F.xxhash64("target"))
        for index, g in enumerate(graphs)
    ]
    links = materialize(reduce(DataFrame.union, hashed).toDF("graph", "node", "next"))
    endpoints = links.select("graph", "node", F.least("node", "next")).union(
        links.select("graph", "next", "next")
    )
    state = IterationState()
    labels = (
        endpoints.toDF("graph", "node", "label")
        .groupBy("graph", "node")
        .agg(F.min("label").alias("label"))
    )
    while True:
        messages = (
            links.union(labels)
            .join(labels.withColumnRenamed("node", "next"), ["graph", "next"])
            .drop("next")
        )
        updated_labels = (
            messages.unionByName(
                labels.withColumn("previous", F.col("label")), allowMissingColumns=True
            )
            .groupBy("graph", "node")
            .agg(F.min("label").alias("label"), F.min("previous").alias("previous"))
        )
        changed_count = state.update(
            updated_labels, F.count_if(F.col("label") < F.col("previous"))
        )
        labels = state.rows.drop("previous")
        if changed_count == 0:
            return labels


def _trim_dangling_edges(graph: DataFrame) -> DataFrame:
    """Drop edges whose source has no incoming edge or whose target has no outgoing edge; they cannot be in a cycle."""
    transposed = reverse_links(graph)
    with_incoming = transposed.select("source").distinct()
    with_outgoing = transposed.select("target").distinct()
    return (
        graph.join(with_incoming, "source", "left_semi")
        .join(with_outgoing, "target", "left_semi")
        .select("source", "target")
    )


def _trim_to_fixpoint(graph: DataFrame) -> DataFrame:
    """Trim dangling edges to a fixpoint. Costs more than one pass, but needs few iterations for any chain length."""

    def find_nodes_reaching_cycle(links: DataFrame) -> DataFrame:
        routes = extend_routes_to_sinks(links.withColumn("length", F.lit(1)))
        return routes.select("source").distinct()

    upstream, downstream = map_concurrently(
        graph.sparkSession, find_nodes_reaching_cycle, [graph, reverse_links(graph)]
    )
    trimmed = graph.join(downstream, "source", "left_semi").join(
        upstream.toDF("target"), "target", "left_semi"
    )
    return materialize(trimmed.select("source", "target"))


@keeps_only_result
def strong_components(edges: DataFrame) -> DataFrame:
    """Return each object in a cycle, with the minimum object id and the size of its strongly connected component.

    A node whose minimum downstream and upstream labels match is in the same component as that label. All members of a
    component share both labels, so edges between nodes with different labels are removed, and the search repeats on
    the remaining graph.
    """
    self_loops = to_links(edges).filter(F.col("source") == F.col("target"))
    assignments = [self_loops.select("source", F.xxhash64("source"))]
    state = IterationState()
    graph = non_terminal_links(edges)
    edge_count = float("inf")
    while True:
        prev_edge_count = edge_count
        edge_count = state.update(_trim_dangling_edges(graph), F.count("*"))
        graph = state.rows
        if edge_count == 0:
            break
        if edge_count < prev_edge_count * _TRIM_RATIO_THRESHOLD:
            continue
        # A round of label propagation breaks up short dangling chains, so any that remain are long.
        if len(assignments) > 1 and edge_count < prev_edge_count:
            graph = _trim_to_fixpoint(graph)
        label_pair = F.struct(
            F.min_by("label", "graph").alias("down"),
            F.max_by("label", "graph").alias("up"),
        )
        labels = (
            _min_reachable_labels(graph, reverse_links(graph))
            .groupBy("node")
            .agg(label_pair.alias("labels"))
        )
        same_label_links = materialize(
            graph.withColumn("node", F.xxhash64("source"))
            .join(labels, "node")
            .withColumn("node", F.xxhash64("target"))
            .join(labels, ["node", "labels"], "left_semi")
        )
        is_resolved = F.col("labels.down") == F.col("labels.up")
        assignments.append(
            same_label_links.filter(is_resolved).select("source", "labels.down")
        )
        graph = same_label_links.filter(~is_resolved).select("source", "target")

    labelled = reduce(DataFrame.union, assignments).toDF("object_id", "label")
    members = labelled.groupBy("object_id").agg(F.min("label").alias("label"))
    components = members.groupBy("label").agg(
        F.min("object_id").alias("cycle_id"), F.count("*").alias("cycle_size")
    )
    return members.join(materialize(components), "label").drop("label")
