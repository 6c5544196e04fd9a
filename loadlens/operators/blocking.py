"""Find open transactions that may have blocked slow calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.distributed.intervals import overlap_join
from loadlens.functions.clock import to_micros
from loadlens.graph.reach import tables_below
from loadlens.operators.calls import get_completed_calls, slow_outliers
from loadlens.operators.catalog import get_procedures
from loadlens.operators.traces import summarize_transactions
from loadlens.storage.scratch import keeps_only_result, materialize

_TRANSACTION_KEY = ["session_id", "transaction_id"]


def _get_transaction_spans(events: DataFrame) -> DataFrame:
    """Return each started transaction's time span and ``objects``. An unfinished one ends at its last event."""
    activity = events.filter(F.isnotnull("transaction_id")).groupBy(_TRANSACTION_KEY)
    activity = activity.agg(
        F.max("event_ts").alias("last_ts"), F.collect_set("object_id").alias("objects")
    )
    span_cols = to_micros("begin_ts").alias("begun"), to_micros(
        F.coalesce("end_ts", "last_ts")
    ).alias("ended")
    transactions = summarize_transactions(events).filter(F.isnotnull("begin_ts"))
    return (
        transactions.join(activity, _TRANSACTION_KEY)
        .filter(F.size("objects") > 0)
        .select(*_TRANSACTION_KEY, *span_cols, "objects")
    )


@keeps_only_result
def blocking_suspects(
    events: DataFrame, edges: DataFrame, objects: DataFrame
) -> DataFrame:
    """For each slow outlier call, return the number of ``suspects`` and the suspect with the longest overlap.

    A suspect is a transaction from another session that was open during the call and whose procedures depend, directly
    or transitively, on one of the call's tables. Nearly all procedures share some table, so calls and transactions are
    joined on time overlap first and then filtered on shared tables.
    """
    call_details = get_completed_calls(
        events, ["duration_us"], also=["event_ts", "session_id"]
    ).drop("duration_us")
    end_us = to_micros("event_ts")
    calls = slow_outliers(events).join(call_details, "event_id")
    calls = calls.select(
        "event_id",
        "object_id",
        F.col("session_id"),
        end_us - F.col("duration_us"),
        end_us,
    )
    calls = materialize(
        calls.toDF("event_id", "object_id", "own_session", "started", "finished")
    )
    spans = materialize(_get_transaction_spans(events))

    transaction_objects = spans.select(
        *_TRANSACTION_KEY, F.explode("objects").alias("other_id")
    )
    object_ids = calls.select("object_id").union(transaction_objects.select("other_id"))
    reachable_tables = tables_below(
        edges, get_procedures(objects).join(object_ids, "object_id", "left_semi")
    )
    procedure_tables = materialize(
        reachable_tables.groupBy("source").agg(F.collect_list("target").alias("tables"))
    )

    top_suspect = F.min(
        F.struct(-F.col("overlap"), "begun", *_TRANSACTION_KEY, "overlap")
    ).alias("worst")
    suspects = (
        overlap_join(
            calls, ("started", "finished"), spans.drop("objects"), ("begun", "ended")
        )
        .filter(F.col("session_id") != F.col("own_session"))
        .join(transaction_objects, _TRANSACTION_KEY)
        .join(procedure_tables.toDF("object_id", "own_tables"), "object_id")
        .join(procedure_tables.toDF("other_id", "other_tables"), "other_id")
        .filter(F.arrays_overlap("own_tables", "other_tables"))
        .groupBy("event_id")
        .agg(F.count_distinct(*_TRANSACTION_KEY).alias("suspects"), top_suspect)
    )
    return calls.join(suspects, "event_id", "left").select(
        "event_id",
        "object_id",
        F.coalesce("suspects", F.lit(0)).alias("suspects"),
        *(F.col("worst")[name].alias(f"suspect_{name}") for name in _TRANSACTION_KEY),
        F.col("worst.overlap").alias("overlap_us"),
    )
