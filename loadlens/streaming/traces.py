"""Streaming jobs for live traces and rotated request logs.

A duplicate event can arrive arbitrarily late, but it has the same event time as the original. The trace jobs therefore
keep no ids in state: they deduplicate each batch against stored rows, reading only the hours that the batch spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadlens.distributed.substrings import SubstringMatcher
from loadlens.functions.clock import period_start
from loadlens.functions.markup import describe_documents
from loadlens.operators.calls import (
    CALL_WINDOW_S,
    call_windows,
    filter_completion_events,
)
from loadlens.operators.repetition import fill_missing_counts, match_requests
from loadlens.operators.request_logs import extract_requests
from loadlens.operators.traces import (
    filter_trace_events,
    build_finalist_finder,
    filter_replayable_events,
)
from loadlens.sources.folders import REQUEST_LOG_PATTERN
from loadlens.sources.landed import filter_by_database
from loadlens.storage.scratch import materialize, materialize_in_session
from loadlens.storage.tracking import TrackingStore
from loadlens.streaming.runner import start_stream

TRIGGER_INTERVAL_S = 60


def stream_finalist_trace(
    store: TrackingStore,
    events: DataFrame,
    finalists: DataFrame,
    *,
    database: str,
    interval_s: float = TRIGGER_INTERVAL_S,
    drain: bool = False,
) -> StreamingQuery:
    """Append the finalists' deduplicated events to ``finalist_trace``."""
    events = filter_replayable_events(filter_by_database(events, database))
    finalist_finder = build_finalist_finder(finalists)
    append = store["finalist_trace"].stream_appender()

    def write_batch(batch: DataFrame) -> None:
        append(filter_trace_events(batch, finalist_finder))

    return start_stream(
        events, store, "finalist_trace", write_batch, interval_s=interval_s, drain=drain
    )


def stream_call_windows(
    store: TrackingStore,
    events: DataFrame,
    *,
    database: str,
    interval_s: float = TRIGGER_INTERVAL_S,
    drain: bool = False,
) -> StreamingQuery:
    """Upsert one row per procedure and five-minute window into ``call_windows``.

    Windows affected by a batch are recomputed from ``counted_calls``, which accounts for late events and makes batch
    retries idempotent. Only the hours that contain those windows are rewritten.
    """
    calls_table = store["counted_calls"]
    window_start = period_start("event_ts", CALL_WINDOW_S).alias("window_start")

    def write_batch(batch: DataFrame) -> None:
        calls = materialize(batch.distinct())
        existing_calls = calls_table.read_around(calls)
        new_calls = (
            calls
            if calls_table.is_empty()
            else materialize(calls.join(existing_calls, "event_id", "left_anti"))
        )
        calls_table.append(new_calls)
        windows = calls.select(window_start).distinct()
        affected_calls = (
            existing_calls.unionByName(new_calls)
            .select("*", window_start)
            .join(windows, "window_start", "left_semi")
        )
        store["call_windows"].upsert(call_windows(affected_calls))

    calls = filter_completion_events(
        filter_by_database(events, database), ["object_id"]
    ).select(calls_table.layout.schema.names)
    return start_stream(
        calls, store, "call_windows", write_batch, interval_s=interval_s, drain=drain
    )


def stream_request_repetition(
    store: TrackingStore,
    logs: DataFrame,
    names: DataFrame,
    *,
    interval_s: float = TRIGGER_INTERVAL_S,
    drain: bool = False,
) -> StreamingQuery:
    """Maintain ``request_counts`` for the distinct ``names``, and record malformed logs in ``malformed_files``.

    A request can duplicate an arbitrarily old one. Its identity and its position in its file are therefore looked up in
    Spark's state store, at a cost that does not grow with the history; a redelivered file does not change the counts.
    The running counts are also kept in state, so batch retries are idempotent.
    """
    counts_table = store["request_counts"]
    matches = match_requests(
        extract_requests(logs), SubstringMatcher(names), "file_name", "request_no"
    )
    position_key = F.concat_ws(
        " ", F.col("request_no").cast("string"), "file_name"
    ).cast("binary")
    dedup_keys = matches.select(
        "procedure_name",
        F.stack(F.lit(2), F.lit("total"), position_key, F.lit("unique"), "identity"),
    )
    deduplicated = (
        dedup_keys.toDF("procedure_name", "adds_to", "key").dropDuplicates().drop("key")
    )
    validated_logs = describe_documents(
        logs.filter(F.col("file_name").rlike(REQUEST_LOG_PATTERN))
    )
    updates = (
        deduplicated.unionByName(
            validated_logs.filter(~F.col("well_formed")).select(
                "file_name", "xml_error"
            ),
            allowMissingColumns=True,
        )
        .groupBy("procedure_name", "file_name", "xml_error")
        .agg(
            *(
                F.count_if(F.col("adds_to") == kind).alias(f"{kind}_requests")
                for kind in ("total", "unique")
            )
        )
    )

    def write_batch(batch: DataFrame) -> None:
        # AQE is disabled in a stateful query's session, so even a few rows would use every shuffle partition.
        batch_updates = materialize_in_session(store.spark, batch)
        malformed = batch_updates.filter(F.isnotnull("xml_error")).select(
            "file_name", "xml_error"
        )
        if not malformed.isEmpty():
            store["malformed_files"].append_new(malformed.dropDuplicates(["file_name"]))
        counts_table.upsert(
            batch_updates.filter(F.isnull("xml_error"))
            .select(counts_table.layout.schema.names)
            .hint("rebalance")
        )

    counts_table.append_new(fill_missing_counts(names, counts_table.read()))
    trigger_options = {"interval_s": interval_s, "drain": drain}
    return start_stream(
        updates,
        store,
        "request_repetition",
        write_batch,
        output_mode="update",
        **trigger_options,
    )
