"""Explicit schemas for the landed inputs. All timestamps are in server local time, without a time zone."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
SCORE = DecimalType(10, 6)
STRING = StringType()
TIME = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Cumulative counters for cached plans and indexes.
PLAN_COUNTERS = (
    "total_physical_reads",
    "total_worker_time",
    "total_elapsed_time",
    "execution_count",
)
INDEX_READ_COUNTERS = ("user_seeks", "user_scans", "user_lookups")
INDEX_COUNTERS = (*INDEX_READ_COUNTERS, "user_updates")

INPUTS = {
    "catalog_objects": build_schema(
        object_id=LONG, schema_name=STRING, object_name=STRING, object_type=STRING
    ),
    "catalog_partitions": build_schema(
        partition_id=LONG,
        object_id=LONG,
        index_id=INT,
        partition_number=INT,
        row_count=LONG,
    ),
    "catalog_dependencies": build_schema(object_id=LONG, referenced_id=LONG),
    "tracked_tables": build_schema(table_name=STRING),
    "candidate_lines": build_schema(stage=INT, line_text=STRING),
    "procedure_snapshots": build_schema(
        plan_id=LONG,
        poll_ts=TIME,
        landed_ts=TIME,
        database_name=STRING,
        object_id=LONG,
        object_type=STRING,
        cached_time=TIME,
        last_execution_time=TIME,
        **dict.fromkeys(PLAN_COUNTERS, LONG),
    ),
    "index_snapshots": build_schema(
        object_id=LONG,
        index_id=INT,
        poll_ts=TIME,
        landed_ts=TIME,
        database_name=STRING,
        **dict.fromkeys(INDEX_COUNTERS, LONG),
        last_user_seek=TIME,
        last_user_update=TIME,
    ),
    "counter_snapshots": build_schema(
        server_name=STRING,
        poll_ts=TIME,
        landed_ts=TIME,
        object_name=STRING,
        counter_name=STRING,
        instance_name=STRING,
        cntr_value=LONG,
    ),
    "trace_events": build_schema(
        event_id=LONG,
        event_ts=TIME,
        landed_ts=TIME,
        session_id=LONG,
        event_class=INT,
        database_name=STRING,
        object_id=LONG,
        object_name=STRING,
        text_data=STRING,
        transaction_id=LONG,
        duration_us=LONG,
        cpu_ms=LONG,
        logical_reads=LONG,
        row_count=LONG,
    ),
    "procedure_files": build_schema(file_path=STRING, body=STRING),
    "request_files": build_schema(file_name=STRING, xml_text=STRING),
    "plan_files": build_schema(
        file_name=STRING, object_id=LONG, saved_ts=TIME, xml_text=STRING
    ),
}

# Deduplication keys for each telemetry type. Rows with the same key are duplicates caused by redelivery.
TELEMETRY_KEYS = {
    "procedure": ("plan_id", "poll_ts"),
    "index": ("database_name", "object_id", "index_id", "poll_ts"),
    "counter": (
        "server_name",
        "object_name",
        "counter_name",
        "instance_name",
        "poll_ts",
    ),
}

PROCEDURE_KEY = ["schema_name", "procedure_name"]
EPOCH_KEY = [*PROCEDURE_KEY, "cache_creation_date"]
