"""Tracking tables that persist all job state for one database under a single root directory."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadlens.schemas import (
    BINARY,
    BOOLEAN,
    DATE,
    EPOCH_KEY,
    INPUTS,
    INT,
    LONG,
    PLAN_COUNTERS,
    PROCEDURE_KEY,
    SCORE,
    STRING,
    TELEMETRY_KEYS,
    TIME,
    build_schema,
)
from loadlens.settings import require_parameters
from loadlens.storage.location import HadoopPath
from loadlens.storage.scratch import allocate_scratch_folder
from loadlens.storage.table import AppendOnlyTable, TableLayout, Table

# The size at which a saved trace rolls over to a new file.
TRACE_FILE_BYTES = 250_000_000

FUNNEL_TABLES = (
    "candidates",
    "procedure_stats",
    "dependent_tables",
    "table_usage_stats",
)

_PROCEDURE_SCHEMA = build_schema(schema_name=STRING, procedure_name=STRING)
_DELTA_SCHEMA = build_schema(
    poll_ts=TIME,
    last_action_time=TIME,
    total_rows_affected=LONG,
    delta_rows_affected=LONG,
)
_WRITE_TOTAL_SCHEMA = build_schema(
    table_name=STRING, poll_ts=TIME, last_action_time=TIME, total_rows_affected=LONG
)
_EPOCH_SUM_COLUMNS = (
    "epochs",
    "executions",
    "total_minutes",
    "physical_reads",
    "worker_time",
    "elapsed_time",
)


def _build_poll_history_layout(
    schema: StructType, *key_cols: str, append_only: bool = True
) -> TableLayout:
    return TableLayout(
        schema,
        key_cols,
        partition="poll_date",
        date_of="poll_ts",
        append_only=append_only,
    )


_TELEMETRY_LAYOUTS = {
    kind: _build_poll_history_layout(INPUTS[f"{kind}_snapshots"], *key)
    for kind, key in TELEMETRY_KEYS.items()
}

LAYOUTS = {
    "candidates": TableLayout(
        build_schema(
            _PROCEDURE_SCHEMA, objective_weight=INT, stage=INT, objective_value=SCORE
        ),
        key=(*PROCEDURE_KEY, "stage"),
        partition="stage",
    ),
    "procedure_stats": TableLayout(
        build_schema(
            _PROCEDURE_SCHEMA,
            cache_creation_date=TIME,
            ran_on_peak=BOOLEAN,
            **dict.fromkeys(PLAN_COUNTERS, LONG),
            last_execution_date=TIME,
            poll_ts=TIME,
        ),
        key=tuple(EPOCH_KEY),
        partition="cache_date",
        date_of="cache_creation_date",
    ),
    "daily_epoch_totals": TableLayout(
        build_schema(
            _PROCEDURE_SCHEMA,
            cache_date=DATE,
            **dict.fromkeys(_EPOCH_SUM_COLUMNS, LONG),
        ),
        key=(*PROCEDURE_KEY, "cache_date"),
        partition="cache_date",
    ),
    "funnel_progress": TableLayout(
        build_schema(last_polled_day=DATE, is_selected=BOOLEAN), key=()
    ),
    "pending_shortlists": TableLayout(
        build_schema(_PROCEDURE_SCHEMA, watched_from=TIME),
        key=(*PROCEDURE_KEY, "watched_from"),
    ),
    "watch_starts": TableLayout(
        build_schema(table_name=STRING, watched_from=TIME),
        key=("table_name",),
        append_only=True,
    ),
    "dependent_tables": TableLayout(
        build_schema(_PROCEDURE_SCHEMA, table_name=STRING, total_writes=LONG),
        key=(*PROCEDURE_KEY, "table_name"),
    ),
    "table_usage_stats": _build_poll_history_layout(
        build_schema(_WRITE_TOTAL_SCHEMA, delta_rows_affected=LONG),
        "table_name",
        "poll_ts",
        "delta_rows_affected",
        append_only=False,
    ),
    "dependent_write_totals": _build_poll_history_layout(
        _WRITE_TOTAL_SCHEMA, "table_name", "poll_ts", "total_rows_affected"
    ),
    "dependent_write_baselines": TableLayout(
        _WRITE_TOTAL_SCHEMA, key=("table_name", "poll_ts")
    ),
    "usage_stats": _build_poll_history_layout(
        build_schema(build_schema(table_name=STRING, action_type=INT), _DELTA_SCHEMA),
        "table_name",
        "action_type",
        "poll_ts",
        append_only=False,
    ),
    "usage_marks": TableLayout(
        build_schema(table_name=STRING, action_type=INT, total_rows_affected=LONG),
        key=("table_name", "action_type"),
    ),
    "index_polls": _build_poll_history_layout(
        build_schema(poll_ts=TIME, arrived_ts=TIME), "poll_ts"
    ),
    "late_index_snapshots": _TELEMETRY_LAYOUTS["index"],
    "delivery_lag": TableLayout(
        build_schema(
            hour_start=TIME,
            rows_landed=LONG,
            delayed_rows=LONG,
            max_lag_us=LONG,
            oldest_poll_ts=TIME,
        ),
        key=("hour_start",),
        partition="landed_date",
        date_of="hour_start",
    ),
    "ple_tracking": _build_poll_history_layout(
        build_schema(
            server_name=STRING,
            poll_ts=TIME,
            cntr_value=LONG,
            object_name=STRING,
            counter_name=STRING,
            instance_name=STRING,
        ),
        *TELEMETRY_KEYS["counter"],
    ),
    "last_page_life": TableLayout(
        build_schema(server_name=STRING, poll_ts=TIME, cntr_value=LONG),
        key=("server_name",),
    ),
    "page_life_alerts": _build_poll_history_layout(
        build_schema(
            server_name=STRING,
            poll_ts=TIME,
            cntr_value=LONG,
            previous_ts=TIME,
            previous_value=LONG,
        ),
        "server_name",
        "poll_ts",
    ),
    "finalist_trace": TableLayout(
        build_schema(
            event_id=LONG,
            event_ts=TIME,
            session_id=LONG,
            event_class=INT,
            database_name=STRING,
            object_name=STRING,
            text_data=STRING,
        ),
        key=("event_id",),
        partition="event_date",
        date_of="event_ts",
        max_file_bytes=TRACE_FILE_BYTES,
        append_only=True,
    ),
    "counted_calls": TableLayout(
        build_schema(event_id=LONG, event_ts=TIME, object_id=LONG, duration_us=LONG),
        key=("event_id",),
        partition="event_date",
        date_of="event_ts",
        append_only=True,
    ),
    "call_windows": TableLayout(
        build_schema(
            object_id=LONG,
            window_start=TIME,
            calls=LONG,
            total_duration_us=LONG,
            max_duration_us=LONG,
        ),
        key=("object_id", "window_start"),
        partition="window_hour",
        date_of="window_start",
        hourly=True,
    ),
    "daily_call_sketches": TableLayout(
        build_schema(object_id=LONG, call_date=DATE, calls=LONG, sketch=BINARY),
        key=("object_id", "call_date"),
        partition="call_date",
    ),
    "request_counts": TableLayout(
        build_schema(procedure_name=STRING, total_requests=LONG, unique_requests=LONG),
        key=("procedure_name",),
    ),
    "malformed_files": TableLayout(
        build_schema(file_name=STRING, xml_error=STRING),
        key=("file_name",),
        append_only=True,
    ),
    **{f"{kind}_history": layout for kind, layout in _TELEMETRY_LAYOUTS.items()},
    **{
        f"{kind}_quarantine": replace(
            layout, schema=build_schema(layout.schema, reason=STRING)
        )
        for kind, layout in _TELEMETRY_LAYOUTS.items()
    },
}


class TrackingStore:
    """Provides the tables in :data:`LAYOUTS` under ``root`` by name, e.g. ``store["candidates"].read()``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        require_parameters(root=root)
        self.spark = spark
        self.root = HadoopPath(spark, root)
        self._tables = {
            name: (AppendOnlyTable if layout.append_only else Table)(
                self.root / name, layout
            )
            for name, layout in LAYOUTS.items()
        }

    @classmethod
    def temporary(cls, spark: SparkSession) -> TrackingStore:
        """Create an empty store in the shared scratch directory for ad hoc analysis."""
        return cls(spark, allocate_scratch_folder(spark, "tracking").path)

    def __getitem__(self, name: str) -> AppendOnlyTable | Table:
        return self._tables[name]

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which is stored alongside the tables it writes to."""
        return (self.root / "checkpoints" / stream_name).path

    def stage(self, stage: int) -> DataFrame:
        """Read the candidates for the given stage."""
        return self["candidates"].read([stage])


def ensure_tracking_tables(store: TrackingStore) -> None:
    """Create any missing funnel tables, preserving existing data."""
    for name in FUNNEL_TABLES:
        store[name].create()


def append_history(store: TrackingStore, name: str, df: DataFrame) -> DataFrame:
    """Append rows with new keys to a history table and return the full table."""
    store[name].append_new(df)
    return store[name].read()


def replace_stage(store: TrackingStore, candidates: DataFrame, stage: int) -> None:
    """Overwrite one stage's partition with ``candidates``. Empty input clears it; other stages are unaffected."""
    require_parameters(stage=stage)
    store["candidates"].replace(candidates.withColumn("stage", F.lit(stage)), [stage])
