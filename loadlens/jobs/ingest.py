"""Ingest landed counters into validated history tables, partitioned by poll date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.operators.audit import reconcile_row_counts, classify_telemetry
from loadlens.operators.memory import SAMPLE_COLUMNS, sample_page_life
from loadlens.settings import require_parameters
from loadlens.sources.landed import scan_telemetry
from loadlens.storage.scratch import materialize
from loadlens.storage.tracking import TrackingStore, append_history


def ingest_telemetry(
    store: TrackingStore, path: str, kind: str, *, database: str
) -> DataFrame:
    """Append valid rows to ``<kind>_history`` and rejected rows, with the reason, to ``<kind>_quarantine``.

    Returns a row count reconciliation of all input rows, per poll date.
    """
    require_parameters(path=path, database=database)
    classified = materialize(
        classify_telemetry(scan_telemetry(store.spark, path, kind), kind, database)
    )
    database_rows = classified.filter(~F.col("is_foreign"))
    store[f"{kind}_history"].append_new(database_rows.filter(F.isnull("reason")))
    store[f"{kind}_quarantine"].append_new(database_rows.filter(F.isnotnull("reason")))
    return reconcile_row_counts(classified, kind)


def track_page_life(store: TrackingStore, counters: DataFrame) -> DataFrame:
    """Append new page life expectancy samples to ``ple_tracking`` and return all stored samples."""
    return append_history(store, "ple_tracking", sample_page_life(counters)).select(
        SAMPLE_COLUMNS
    )
