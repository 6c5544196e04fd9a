"""Persist the finalists' trace, export it as request logs, and maintain daily call summaries."""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.numbers import sum_or_zero
from loadlens.operators.request_logs import (
    build_request_log_chunks,
    format_traced_requests,
)
from loadlens.operators.sketches import build_daily_call_sketches
from loadlens.operators.traces import filter_trace_events, build_finalist_finder
from loadlens.settings import require_parameters
from loadlens.sources.folders import assign_output_files, write_files
from loadlens.sources.landed import filter_by_database
from loadlens.storage.file_sizes import estimate_max_row_bytes
from loadlens.storage.location import HadoopPath
from loadlens.storage.scratch import materialize, scratch_scope
from loadlens.storage.tracking import TRACE_FILE_BYTES, TrackingStore, append_history

# Target file size, since each request log is parsed by a single task. Sessions are never split, so a log may exceed it.
REQUEST_LOG_BYTES = 4 * 1024 * 1024


def capture_finalist_trace(
    store: TrackingStore, events: DataFrame, finalists: DataFrame, *, database: str
) -> DataFrame:
    """Append the finalists' deduplicated calls and transaction events to ``finalist_trace`` and return that table."""
    finalist_events = filter_trace_events(
        filter_by_database(events, database), build_finalist_finder(finalists)
    )
    return append_history(store, "finalist_trace", finalist_events)


def export_request_logs(
    trace: DataFrame, output_path: str, log_bytes: int = REQUEST_LOG_BYTES
) -> None:
    """Write a captured trace's calls to a folder as ``requests-NNNNNNNN.rml``, keeping each session in one file.

    Request logs from a previous export are overwritten. Other files in the folder are not modified.
    """
    require_parameters(output_path=output_path)
    with scratch_scope():
        requests = materialize(format_traced_requests(trace))
        folder = HadoopPath(trace.sparkSession, output_path)
        num_files = math.ceil(
            requests.agg(sum_or_zero(F.octet_length("request"))).first()[0] / log_bytes
        )
        files = assign_output_files(
            folder, "requests", "rml", num_files, F.col("session_id")
        )
        write_files(
            build_request_log_chunks(requests, *files), output_path, replace=True
        )


def export_trace(trace: DataFrame, output_path: str) -> None:
    """Write a captured trace to a folder as ``trace-NNNNNNNN.parquet``, overwriting any previous export.

    Events are distributed randomly across files that target a quarter of the size limit before compression.
    """

    def serialize_to_parquet(file_row: pa.Table, events: pa.Table) -> pa.Table:
        pq.write_table(
            events.drop_columns("file_name"), sink := pa.BufferOutputStream()
        )
        return pa.table(
            {
                "file_name": file_row["file_name"],
                "position": [0],
                "content": [sink.getvalue().to_pybytes()],
            }
        )

    num_files = math.ceil(
        4
        * trace.agg(sum_or_zero(estimate_max_row_bytes(trace))).first()[0]
        / TRACE_FILE_BYTES
    )
    folder = HadoopPath(trace.sparkSession, output_path)
    files, file_name = assign_output_files(
        folder, "trace", "parquet", num_files, F.col("event_id")
    )
    cogrouped = files.groupBy("file_name").cogroup(
        trace.select("*", file_name).groupBy("file_name")
    )
    chunks = cogrouped.applyInArrow(
        serialize_to_parquet, "file_name string, position long, content binary"
    )
    write_files(chunks, output_path, replace=True)


def summarize_daily_calls(
    store: TrackingStore, events: DataFrame, *, database: str
) -> DataFrame:
    """Upsert one sketch per procedure and day, and return all sketches. ``events`` must contain complete days."""
    store["daily_call_sketches"].upsert(
        build_daily_call_sketches(filter_by_database(events, database))
    )
    return store["daily_call_sketches"].read()
