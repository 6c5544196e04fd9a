"""Weakly connected components of the dependency graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.distributed.components import label_connected_components
from loadlens.graph.edges import graph_nodes, to_links
from loadlens.settings import TABLE
from loadlens.storage.scratch import keeps_only_result, materialize


@keeps_only_result
def connected_components(edges: DataFrame, objects: DataFrame) -> DataFrame:
    """Return each node with its component's id (the minimum object id), size and table count."""
    members = materialize(
        label_connected_components(graph_nodes(objects), "object_id", to_links(edges))
    )
    components = members.groupBy("component").agg(
        F.min("object_id").alias("component_id"),
        F.count("*").alias("component_size"),
        F.count_if(F.col("object_type") == TABLE).alias("table_count"),
    )
    return members.join(materialize(components), "component").drop(
        "component", "object_type"
    )
