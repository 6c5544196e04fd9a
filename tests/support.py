"""Helpers for building test data and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from loadlens.schemas import INPUTS
from loadlens.settings import PeakHours

OFFICE_HOURS = PeakHours(7, 18)
MONDAY = datetime(2025, 2, 3)


def make_timestamp(
    hour: float = 0, minute: float = 0, second: float = 0, day: int = 0
) -> datetime:
    return MONDAY + timedelta(days=day, hours=hour, minutes=minute, seconds=second)


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[dict | tuple] = ()
) -> DataFrame:
    """Build a DataFrame. ``schema`` is an input table name, a DDL string or a ``StructType``."""
    if isinstance(schema, str):
        schema = INPUTS[schema] if schema in INPUTS else StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_table(path: Path, table_name: str, rows: Iterable[dict | tuple]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(INPUTS[table_name], rows), path)
    return str(path)


def write_export(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every input table to an export folder. Omitted tables are written empty."""
    for name in INPUTS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def make_procedure_snapshot(
    object_id: int,
    plan_id: int,
    polled_at: datetime,
    cached_at: datetime,
    count: int | None,
    **other,
) -> dict:
    """Build a snapshot of a plan last executed at poll time, with all four counters set to ``count``."""
    counters = (
        "total_physical_reads",
        "total_worker_time",
        "total_elapsed_time",
        "execution_count",
    )
    timestamps = {
        "poll_ts": polled_at,
        "landed_ts": polled_at,
        "last_execution_time": polled_at,
        "cached_time": cached_at,
    }
    identifiers = {
        "plan_id": plan_id,
        "object_id": object_id,
        "database_name": "app",
        "object_type": "P",
    }
    return identifiers | timestamps | dict.fromkeys(counters, count) | other


def make_index_snapshot(
    object_id: int, polled_at: datetime, count: int | None, **other
) -> dict:
    """Build a clustered index snapshot with ``count`` cumulative seeks and updates, the last of each at poll time."""
    timestamps = dict.fromkeys(
        ("poll_ts", "landed_ts", "last_user_seek", "last_user_update"), polled_at
    )
    identifiers = {"object_id": object_id, "index_id": 1, "database_name": "app"}
    return (
        identifiers | timestamps | {"user_seeks": count, "user_updates": count} | other
    )


def make_page_life_snapshot(polled_at: datetime, value: int | None, **other) -> dict:
    identifiers = {
        "object_name": "Buffer Manager",
        "counter_name": "Page life expectancy",
        "instance_name": "",
    }
    return (
        identifiers
        | {
            "server_name": "srv-app",
            "poll_ts": polled_at,
            "landed_ts": polled_at,
            "cntr_value": value,
        }
        | other
    )


def event(event_id: int, moment: datetime = MONDAY, **other) -> dict:
    """Build a trace event, by default a completed call (RPC:Completed)."""
    defaults = {
        "session_id": 1,
        "event_class": 10,
        "database_name": "app",
        "object_id": 1,
    }
    return (
        defaults
        | {"event_id": event_id, "event_ts": moment, "landed_ts": moment}
        | other
    )


def _row_sort_key(row: tuple) -> tuple:
    return tuple(
        (0, 0) if v is None else (1, float(f"{v:.6g}") if isinstance(v, float) else v)
        for v in row
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted row tuples, nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*(table[name].to_pylist() for name in columns or table.column_names)),
        key=_row_sort_key,
    )


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a relative tolerance of 1e-9."""
    actual = collect_sorted_rows(result)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            is_close = (
                isinstance(a, float)
                and b is not None
                and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            )
            assert a == b or is_close, f"{actual_row} differs from {expected_row}"


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in an export folder."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()
