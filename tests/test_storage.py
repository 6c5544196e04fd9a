import random
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from loadlens.schemas import LONG, STRING, TIME, build_schema
from loadlens.storage import versions
from loadlens.storage.location import HadoopPath
from loadlens.storage.scratch import (
    IterationState,
    keeps_only_result,
    materialize,
    allocate_scratch_folder,
    scratch_scope,
)
from loadlens.storage.table import AppendOnlyTable, TableLayout, Table
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    make_df,
    collect_sorted_rows,
)

LAYOUT = TableLayout(
    build_schema(id=LONG, ts=TIME, note=STRING),
    key=("id",),
    partition="day",
    date_of="ts",
)
FIRST = (1, make_timestamp(day=0), "a")
SECOND = (2, make_timestamp(day=1), "b")
THIRD = (3, make_timestamp(day=1), None)


@pytest.fixture(
    params=[LAYOUT, replace(LAYOUT, partition=None, date_of=None)],
    ids=["dated", "whole"],
)
def any_table(request, spark, tmp_path):
    return Table(HadoopPath(spark, str(tmp_path / "a table")), request.param)


@pytest.fixture
def table(spark, tmp_path):
    return Table(HadoopPath(spark, str(tmp_path)), LAYOUT)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, LAYOUT.schema, values)


def test_new_table_is_empty_and_create_is_idempotent(any_table, rows):
    assert not any_table.exists()
    any_table.create()
    assert any_table.exists()
    assert any_table.read().dtypes == rows().dtypes
    any_table.append(rows())
    any_table.append(rows(FIRST))
    any_table.create()
    assert_rows_equal(any_table.read(), [FIRST])


def test_append_new_skips_existing_keys(any_table, rows):
    any_table.append_new(rows(FIRST, SECOND))
    any_table.append_new(rows((2, make_timestamp(day=1), "changed"), THIRD))
    assert_rows_equal(any_table.read(), [FIRST, SECOND, THIRD])


def test_upsert_overwrites_existing_keys_with_snapshot_isolation(any_table, rows):
    any_table.upsert(rows(FIRST, SECOND))
    snapshot_df = any_table.read()
    any_table.upsert(rows((2, make_timestamp(day=1), "changed"), THIRD))
    assert_rows_equal(
        any_table.read(), [FIRST, (2, make_timestamp(day=1), "changed"), THIRD]
    )
    assert_rows_equal(snapshot_df, [FIRST, SECOND])


def test_upsert_rewrites_only_affected_partitions(table, rows):
    table.append(rows(FIRST, SECOND))
    original_files = table.read(["2025-02-03"]).inputFiles()
    table.upsert(rows(THIRD))
    assert table.partitions() == ["2025-02-03", "2025-02-04"]
    assert table.read(["2025-02-03"]).inputFiles() == original_files


def test_replace_with_empty_dataframe_clears_partition(table, rows):
    table.append(rows(FIRST, SECOND))
    table.replace(rows(), ["2025-02-04"])
    assert_rows_equal(table.read(), [FIRST])


def test_failed_write_preserves_existing_rows(table, rows):
    table.append(rows(FIRST))
    failing_df = (
        rows(SECOND).repartition(2).withColumn("note", F.raise_error("stopped"))
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df)
    assert_rows_equal(table.read(), [FIRST])


def test_conflicting_commit_from_same_base_version_fails(spark, tmp_path):
    folder = versions.VersionedFolder(HadoopPath(spark, str(tmp_path)))
    base_version = folder.current()
    folder.commit(base_version, {})
    with pytest.raises(FileExistsError):
        folder.commit(base_version, {})


def test_append_reuses_existing_partition_without_duplicating_data(
    spark, table, rows, tmp_path
):
    for row in (FIRST, SECOND, THIRD):
        table.append(rows(row))
    assert (
        len(list(tmp_path.glob("write=*")))
        == len(list(tmp_path.glob("_versions/*.json")))
        == 2
    )
    assert_rows_equal(table.read(), [FIRST, SECOND, THIRD])
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_append_only_table_is_readable_as_plain_parquet_after_restarts(
    spark, rows, tmp_path
):
    records = [(n, make_timestamp(2 * n), None) for n in range(20)]
    for n in range(20):
        AppendOnlyTable(HadoopPath(spark, str(tmp_path)), LAYOUT).append_new(
            rows(*records[max(n - 1, 0) : n + 1])
        )
    assert_rows_equal(spark.read.parquet(str(tmp_path)).drop("day"), records)


def test_stream_appender_reads_history_only_for_out_of_order_batches(
    spark, rows, tmp_path, monkeypatch
):
    history_table = AppendOnlyTable(HadoopPath(spark, str(tmp_path)), LAYOUT)
    history_table.append(rows(FIRST))
    append_batch = history_table.stream_appender()
    with monkeypatch.context() as patch:
        patch.setattr(history_table, "read", None)
        append_batch(rows(SECOND))
    append_batch(rows(FIRST, SECOND, THIRD))
    assert_rows_equal(history_table.read(), [FIRST, SECOND, THIRD])


def test_read_around_returns_only_hours_spanned_by_batch(table, rows):
    table.append(
        rows(
            (1, make_timestamp(7, 59, 59)),
            (2, make_timestamp(8)),
            (3, make_timestamp(9, 59, 59)),
            (4, make_timestamp(10)),
            (5, make_timestamp(9, day=1)),
        )
    )
    assert collect_sorted_rows(
        table.read_around(rows((6, make_timestamp(8, 30)), (7, make_timestamp(9)))),
        "id",
    ) == [(2,), (3,)]
    assert collect_sorted_rows(table.read_around(rows())) == []


def test_cleanup_removes_only_files_replaced_within_same_run(
    table, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "GRACE_SECONDS", 0)
    Table(table.location, LAYOUT).append(rows(FIRST))
    previous_run_folders = set(tmp_path.glob("write=*"))
    for _ in range(4):
        table.replace(rows(SECOND))
    assert previous_run_folders < set(tmp_path.glob("write=*"))
    assert (
        len(list(tmp_path.glob("write=*")))
        == len(list(tmp_path.glob("_versions/*.json")))
        == 3
    )
    assert_rows_equal(table.read(), [SECOND])


def test_write_respects_max_file_bytes_and_avoids_small_files(spark, rows, tmp_path):
    rng = random.Random(1)
    records = [
        (n, make_timestamp(), rng.randbytes(20_000 if n < 12 else 40).hex())
        for n in range(3_000)
    ]
    table = Table(
        HadoopPath(spark, str(tmp_path)), replace(LAYOUT, max_file_bytes=100_000)
    )
    table.append_new(rows(*records))
    file_sizes = [file.stat().st_size for file in tmp_path.rglob("part-*.parquet")]
    assert max(file_sizes) <= 100_000
    assert len(file_sizes) < 15
    assert_rows_equal(table.read(), records)


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark, rows):
    with scratch_scope():
        materialized_df = materialize(rows(FIRST))
        assert collect_sorted_rows(materialized_df) == [FIRST]
        scratch_file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert spark.conf.get("spark.checkpoint.dir", "") in str(scratch_file)
        assert scratch_file.exists()
    assert not scratch_file.exists()


def test_keeps_only_result_deletes_intermediate_scratch_files(rows):
    intermediate_dfs = []

    @keeps_only_result
    def compute():
        intermediate_dfs.append(materialize(rows(FIRST, SECOND)))
        return intermediate_dfs[0].filter("id = 1")

    assert_rows_equal(compute(), [FIRST])
    assert not Path(
        intermediate_dfs[0].inputFiles()[0].removeprefix("file://")
    ).exists()


def test_iteration_state_update_deletes_previous_state(rows):
    state = IterationState()
    assert state.update(rows(FIRST, SECOND), F.count("*")) == 2
    first_file = Path(state.rows.inputFiles()[0].removeprefix("file://"))
    assert state.update(state.rows.filter("id > 1"), F.min("id")) == 2
    assert not first_file.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        allocate_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "rows"
        )


def test_call_windows_upsert_rewrites_only_affected_hourly_partition(spark, store):
    windows_table = store["call_windows"]
    first_window = (1, make_timestamp(1, 55), 1, 1, 1)
    second_window = (1, make_timestamp(2), 1, 1, 1)
    windows_table.upsert(
        spark.createDataFrame(
            [first_window, second_window], windows_table.layout.schema
        )
    )
    first_partition = windows_table.partitions()[:1]
    original_files = windows_table.read(first_partition).inputFiles()
    updated_window = (1, make_timestamp(2), 2, 5, 4)
    windows_table.upsert(
        spark.createDataFrame([updated_window], windows_table.layout.schema)
    )
    assert windows_table.read(first_partition).inputFiles() == original_files
    assert_rows_equal(windows_table.read(), [first_window, updated_window])
