"""Intermediate results, written as Parquet under ``spark.checkpoint.dir``.

A written table outlives any executor and cuts the lineage. It also has a true size, so that Spark broadcasts it only
when it is small, whereas the size estimate of a checkpoint is squared by every self-join of an iteration.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from loadlens.storage.location import HadoopPath, OwnedPath

# Output directories are complete by the time a library call returns, so _SUCCESS markers are unnecessary.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# Small row groups limit writer memory and let downstream stages split files with wide rows across tasks.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "8",
    **NO_SUCCESS_MARKER_OPTIONS,
}

_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[list[OwnedPath] | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def allocate_scratch_folder(spark: SparkSession, prefix: str) -> OwnedPath:
    """Return a unique path in the shared scratch directory. Its contents are deleted when the application exits."""
    scratch_root = _get_scratch_root(spark)
    app_key = spark.sparkContext.applicationId, scratch_root
    if app_key not in _application_folders:
        folder = HadoopPath(spark, scratch_root).new_folder("loadlens-")
        folder.make_folder()
        folder.remove_on_exit()
        _application_folders[app_key] = folder.path
    return HadoopPath(spark, _application_folders[app_key]).new_folder(f"{prefix}-")


def _round_trip_parquet(df: DataFrame, folder: OwnedPath) -> DataFrame:
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    df.write.options(**_PARQUET_OPTIONS).parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df``. The result is valid until the enclosing :func:`scratch_scope` or the application ends."""
    return _round_trip_parquet(df, allocate_scratch_folder(df.sparkSession, "rows"))


def materialize_in_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but bind the result to ``spark`` so it uses that session's configuration."""
    folder = allocate_scratch_folder(spark, "rows")
    _round_trip_parquet(df, folder)
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the data this thread materialized in the block, so micro-batches do not leak scratch files."""
    folders: list[OwnedPath] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def keeps_only_result[**P](compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and clean up its intermediate tables."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_scope = _scope.get()
        with scratch_scope():
            result_df = compute(*args, **kwargs)
            _scope.set(outer_scope)
            return materialize(result_df)

    return wrapper


class IterationState:
    """The state of an iterative algorithm, materialized as ``rows``. Each update deletes the previous state's files."""

    rows: DataFrame

    def __init__(self) -> None:
        self._folder: OwnedPath | None = None

    def store(self, df: DataFrame) -> None:
        """Materialize ``df`` as the current state."""
        folder = allocate_scratch_folder(df.sparkSession, "state")
        self.rows = _round_trip_parquet(df, folder)
        if self._folder:
            self._folder.remove()
        self._folder = folder

    def update(self, df: DataFrame, convergence_metric: Column) -> Any:
        """Store ``df`` as the next state and return the aggregate ``convergence_metric`` computed over it."""
        self.store(df)
        return self.rows.agg(convergence_metric).first()[0]
