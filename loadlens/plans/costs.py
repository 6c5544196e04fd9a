"""Estimated cost breakdowns of saved execution plans, and changes between consecutive plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.distributed.timeline import Timeline, nearest_non_null
from loadlens.functions.numbers import or_zero, sum_or_zero
from loadlens.functions.text import fingerprint, strip_brackets
from loadlens.plans.trees import parse_plans
from loadlens.storage.scratch import materialize


def _explode_operators(documents: DataFrame) -> DataFrame:
    return parse_plans(documents.select("file_name", "xml_text")).select(
        "file_name", F.inline("operators")
    )


def extract_leaf_operators(documents: DataFrame) -> DataFrame:
    """Return each plan's leaf operators with ``cost_rank`` in ascending cost order. Requires no shuffle."""
    leaves = F.filter("operators", lambda operator: operator["is_leaf"])
    cost_leaf_pairs = F.transform(
        leaves, lambda leaf: F.struct(or_zero(leaf["subtree_cost"]), leaf.alias("leaf"))
    )
    fields = ["operator_no", "node_id", "physical_op", "estimate_rows", "subtree_cost"]
    return (
        parse_plans(documents.select("file_name", "xml_text"))
        .select(
            "file_name",
            F.posexplode(F.sort_array(cost_leaf_pairs)["leaf"]).alias("index", "leaf"),
        )
        .select(
            "file_name",
            *[f"leaf.{field}" for field in fields],
            (F.col("index") + 1).alias("cost_rank"),
        )
    )


def compute_operator_own_costs(documents: DataFrame) -> DataFrame:
    """Return each operator's tree position and ``own_cost``: its subtree cost minus its children's subtree costs."""
    columns = [
        "file_name",
        "operator_no",
        "parent_no",
        "tree_depth",
        "physical_op",
        "subtree_cost",
    ]
    operators = materialize(_explode_operators(documents).select(columns))
    child_costs = (
        operators.filter(F.isnotnull("parent_no"))
        .groupBy("file_name", F.col("parent_no").alias("operator_no"))
        .agg(F.sum("subtree_cost").alias("children_cost"))
    )
    return operators.join(child_costs, ["file_name", "operator_no"], "left").select(
        *columns, (F.col("subtree_cost") - or_zero("children_cost")).alias("own_cost")
    )


def aggregate_cost_by_table(documents: DataFrame, table_sizes: DataFrame) -> DataFrame:
    """Aggregate leaf costs across all plans by table and physical operator, and join the table sizes."""
    table_keys = ["schema_name", "table_name"]
    return (
        _explode_operators(documents)
        .filter("is_leaf")
        .dropna(subset=[*table_keys, "physical_op"])
        .groupBy(
            *(strip_brackets(name).alias(name) for name in table_keys), "physical_op"
        )
        .agg(
            F.count("*").alias("leaf_count"),
            F.count_distinct("file_name").alias("plan_count"),
            sum_or_zero("subtree_cost").alias("total_cost"),
        )
        .join(
            table_sizes.withColumnRenamed("total_rows", "table_rows"),
            table_keys,
            "left",
        )
    )


def detect_shape_changes(documents: DataFrame) -> DataFrame:
    """Return plans whose operator tree shape differs from the procedure's previous plan, flagging recurring shapes."""
    tree_shape = F.transform(
        "operators",
        lambda op: F.array(op["tree_depth"].cast("string"), op["physical_op"]),
    )
    root_costs = F.filter("operators", lambda op: op["tree_depth"] == 1)["subtree_cost"]
    procedure_docs = documents.filter(F.isnotnull("object_id")).select(
        "file_name", "object_id", "saved_ts", "xml_text"
    )
    plans = materialize(
        parse_plans(procedure_docs)
        .withColumn("shape", fingerprint(F.to_json(tree_shape)))
        .withColumn(
            "plan_cost",
            F.aggregate(
                root_costs, F.lit(0.0), lambda total, cost: total + or_zero(cost)
            ),
        )
        .drop("operators")
    )
    first_files = plans.groupBy("object_id", "shape").agg(
        F.min_by("file_name", F.struct("saved_ts", "file_name")).alias("first_file")
    )
    return (
        Timeline.by_time(["object_id"], "saved_ts", "file_name")
        .before(
            plans,
            previous=nearest_non_null(F.struct("file_name", "shape", "plan_cost")),
        )
        .filter(F.col("shape") != F.col("previous.shape"))
        .join(first_files, ["object_id", "shape"])
        .select(
            "file_name",
            "object_id",
            "saved_ts",
            F.col("previous.file_name").alias("previous_file"),
            "plan_cost",
            F.col("previous.plan_cost").alias("previous_cost"),
            (F.col("file_name") != F.col("first_file")).alias("seen_before"),
        )
    )
