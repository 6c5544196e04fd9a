"""Distributed connected components for graphs of any size.

Each iteration merges every node into the smallest node within two hops and continues on the much smaller contracted
graph; a high-degree node and all its neighbours are contracted in one iteration. See Łącki, Mirrokni and Włodarczyk,
"Connected Components at Scale via Local Contractions" (2018).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.storage.scratch import materialize


def _min_hash_labels(graph: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum hash within two hops as its ``label``.

    Hashing gives each iteration a new random order. XXH64 is a bijection on 64-bit integers, so labels never collide.
    """
    symmetric_edges = graph.union(graph.select("target", "source")).toDF(
        "node", "neighbour"
    )
    one_hop_labels = symmetric_edges.groupBy("node").agg(
        F.min(F.least(F.xxhash64("node"), F.xxhash64("neighbour")))
    )
    one_hop_labels = materialize(one_hop_labels.toDF("neighbour", "label"))
    return (
        symmetric_edges.join(one_hop_labels, "neighbour")
        .groupBy("node")
        .agg(F.min("label").alias("label"))
    )


def _contract_graph(graph: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        graph.join(labels.toDF("source", "a"), "source")
        .join(labels.toDF("target", "b"), "target")
        .filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("source"), F.greatest("a", "b").alias("target"))
        .distinct()
    )


def label_connected_components(
    nodes: DataFrame, id_col: str, edges: DataFrame
) -> DataFrame:
    """Add a numeric ``component`` id that two nodes share if and only if a path in ``edges`` connects them.

    ``edges`` has two columns, both referencing the 64-bit column ``id_col``. Edges are treated as undirected.
    """
    graph = materialize(edges.toDF("source", "target"))
    nodes = nodes.withColumn("component", F.col(id_col))
    while not graph.isEmpty():
        labels = materialize(_min_hash_labels(graph))
        graph = materialize(_contract_graph(graph, labels))
        nodes = nodes.join(
            labels.toDF("component", "_merged_into"), "component", "left"
        )
        nodes = nodes.withColumn(
            "component", F.coalesce("_merged_into", F.xxhash64("component"))
        ).drop("_merged_into")
    return nodes
