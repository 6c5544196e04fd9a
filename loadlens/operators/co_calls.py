"""Mine association rules between procedures called in the same session.

Frequent procedures, pairs and triples are counted Apriori-style, each level built from the previous level's frequent
itemsets. MLlib's FP-growth cannot cap the itemset size at three, and would enumerate every subset of a large basket
shared by ten sessions.

A *wide* session, such as a pooled connection that calls every procedure, would generate a quadratic number of pairs.
However, if a procedure appears in fewer wide sessions than the minimum support, those sessions alone cannot make any of
its pairs frequent. Its wide-session rows are therefore excluded from candidate generation, and are only used to count
support for candidate pairs generated by other sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.distributed.joins import salted_join
from loadlens.operators.calls import filter_completion_events
from loadlens.storage.scratch import keeps_only_result, materialize

WIDE_SESSION_THRESHOLD = 128


def _generate_item_pairs(
    baskets: DataFrame, group_cols: list[str], block_rows: int
) -> DataFrame:
    """Self-join on ``group_cols`` to generate all item pairs with ``low < high`` within each group."""
    left = baskets.withColumnRenamed("item", "low")
    right = baskets.withColumnRenamed("item", "high")
    return salted_join(left, right, group_cols, block_rows).filter(
        F.col("low") < F.col("high")
    )


def _count_frequent_itemsets(
    occurrences: DataFrame, item_cols: list[str], min_sessions: int
) -> DataFrame:
    return (
        occurrences.groupBy(*item_cols)
        .agg(F.count("*").alias("sessions"))
        .filter(F.col("sessions") >= min_sessions)
    )


def _find_pair_occurrences(
    baskets: DataFrame, min_sessions: int, wide_session: int
) -> DataFrame:
    """Return ``session_id``, ``low`` and ``high`` for every occurrence of a potentially frequent pair."""
    wide_sessions = (
        baskets.groupBy("session_id").count().filter(F.col("count") > wide_session)
    )
    wide_baskets = baskets.join(wide_sessions, "session_id", "left_semi")
    deferred_items = materialize(
        wide_baskets.join(
            _count_frequent_itemsets(wide_baskets, ["item"], min_sessions),
            "item",
            "left_anti",
        )
    )
    if deferred_items.isEmpty():
        return _generate_item_pairs(baskets, ["session_id"], wide_session)

    candidate_pairs = _generate_item_pairs(
        baskets.join(deferred_items, ["session_id", "item"], "left_anti"),
        ["session_id"],
        wide_session,
    )
    other_item = F.when(F.col("item") == F.col("low"), F.col("high")).otherwise(
        F.col("low")
    )
    deferred_pairs = (
        candidate_pairs.select("low", "high")
        .distinct()
        .withColumn("item", F.explode(F.array("low", "high")))
        .join(deferred_items, "item")
        .withColumn("item", other_item)
        .join(baskets, ["session_id", "item"], "left_semi")
        .select("session_id", "low", "high")
        .distinct()
    )
    return candidate_pairs.unionByName(deferred_pairs)


def _find_frequent_triples(
    occurrences: DataFrame, pairs: DataFrame, min_sessions: int, block_rows: int
) -> DataFrame:
    """Return the sorted ``items`` and ``sessions`` count of each frequent triple.

    Each triple is generated from the two frequent pairs that contain its least frequent procedure.
    """
    low_is_rarer = F.col("low_sessions") <= F.col("high_sessions")
    anchored_pairs = occurrences.join(pairs, ["low", "high"]).select(
        "session_id",
        F.when(low_is_rarer, F.col("low")).otherwise(F.col("high")).alias("anchor"),
        F.when(low_is_rarer, F.col("high")).otherwise(F.col("low")).alias("item"),
    )
    triples = _generate_item_pairs(
        materialize(anchored_pairs), ["session_id", "anchor"], block_rows
    )
    return _count_frequent_itemsets(
        triples.join(pairs, ["low", "high"], "left_semi"),
        ["anchor", "low", "high"],
        min_sessions,
    ).select(F.sort_array(F.array("anchor", "low", "high")).alias("items"), "sessions")


@keeps_only_result
def co_call_rules(
    events: DataFrame,
    min_sessions: int = 10,
    min_confidence: float = 0.5,
    wide_session: int = WIDE_SESSION_THRESHOLD,
) -> DataFrame:
    """Return the rules ``{first_id, second_id} -> then_id`` that meet the minimum session support and confidence.

    Rules with a single antecedent have ``first_id == second_id``. ``wide_session`` affects performance, not results.
    """
    baskets = materialize(
        filter_completion_events(events, ["object_id"])
        .select("session_id", F.col("object_id").alias("item"))
        .distinct()
    )
    frequent_items = materialize(
        _count_frequent_itemsets(baskets, ["item"], min_sessions)
    )
    occurrences = materialize(
        _find_pair_occurrences(
            baskets.join(frequent_items, "item", "left_semi"),
            min_sessions,
            wide_session,
        )
    )
    frequent_pairs = materialize(
        _count_frequent_itemsets(occurrences, ["low", "high"], min_sessions)
        .join(frequent_items.toDF("low", "low_sessions"), "low")
        .join(frequent_items.toDF("high", "high_sessions"), "high")
    )
    itemsets = _find_frequent_triples(
        occurrences, frequent_pairs, min_sessions, wide_session
    ).union(frequent_pairs.select(F.array("low", "high"), "sessions"))
    antecedent_support = (
        frequent_pairs.select("low", "high", "sessions")
        .union(frequent_items.select("item", "item", "sessions"))
        .toDF("first_id", "second_id", "leading_sessions")
    )

    antecedent = F.array_remove("items", F.col("then_id"))
    confidence = F.col("sessions") / F.col("leading_sessions")
    lift = confidence / (
        F.col("then_sessions") / baskets.agg(F.count_distinct("session_id")).scalar()
    )
    return (
        itemsets.withColumn("then_id", F.explode("items"))
        .withColumns(
            {"first_id": F.array_min(antecedent), "second_id": F.array_max(antecedent)}
        )
        .join(antecedent_support, ["first_id", "second_id"])
        .filter(confidence >= min_confidence)
        .join(frequent_items.toDF("then_id", "then_sessions"), "then_id")
        .select(
            "first_id",
            "second_id",
            "then_id",
            "sessions",
            confidence.alias("confidence"),
            lift.alias("lift"),
        )
    )
