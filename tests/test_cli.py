"""End-to-end tests that run CLI commands in sequence against a shared store."""

import pyarrow.parquet as pq
import pytest

from loadlens.cli import main
from tests.support import (
    make_timestamp,
    event,
    make_index_snapshot,
    make_page_life_snapshot,
    make_procedure_snapshot,
    collect_sorted_rows,
    write_export,
    write_table,
)

PROCEDURE_CALL = {"object_name": "usp_Get", "text_data": "exec usp_Get 1"}
INPUT_ROWS = {
    "procedure_snapshots": [
        make_procedure_snapshot(
            1, 1, make_timestamp(9), make_timestamp(8), 900, execution_count=1
        ),
        make_procedure_snapshot(2, 2, make_timestamp(9), make_timestamp(8), 1),
    ],
    "index_snapshots": [
        make_index_snapshot(3, make_timestamp(9), 4),
        make_index_snapshot(3, make_timestamp(10), 6),
    ],
    "counter_snapshots": [
        make_page_life_snapshot(make_timestamp(9), 900),
        make_page_life_snapshot(make_timestamp(10), 100),
    ],
    "trace_events": [
        event(1, event_class=11, **PROCEDURE_CALL),
        event(2, **PROCEDURE_CALL),
        event(3, event_class=11, **PROCEDURE_CALL),
    ],
}


@pytest.fixture
def run(spark, store, tmp_path):
    """Return a CLI runner that expands ``STORE``, ``EXPORT`` and ``APP`` to options, and ``~`` to ``tmp_path``."""
    export_dir = write_export(
        tmp_path / "export",
        catalog_objects=[
            (1, "dbo", "usp_Get", "P"),
            (2, "dbo", "usp_List", "P"),
            (3, "dbo", "Orders", "U"),
        ],
        catalog_dependencies=[(1, 3)],
        catalog_partitions=[(1, 3, 1, 1, 50)],
        tracked_tables=[("Orders",)],
        procedure_files=[("usp_Get.sql", ""), ("usp_List.sql", "")],
        **INPUT_ROWS,
    )
    options = {
        "STORE": ["--store", store.root.path],
        "EXPORT": ["--export", export_dir],
        "APP": ["--database", "app"],
    }
    return lambda command: main(
        [
            arg
            for token in command.split()
            for arg in options.get(token, [token.replace("~", str(tmp_path))])
        ],
        spark,
    )


def test_batch_workflow_from_source_files_to_request_counts(run, store, tmp_path):
    (tmp_path / "sources").mkdir()
    for name in ("usp_Get.sql", "usp_List.sql"):
        (tmp_path / "sources" / name).write_text("SELECT 1")
    run("screen --folder ~/sources --name-list ~/names")
    run("load-candidates STORE --name-list ~/names --stage 1")
    run("collect STORE EXPORT APP --peak-hours 7-18")
    run("select STORE EXPORT --weights 1,2,0.5 --percent 50")
    run("track-dependent-writes STORE EXPORT APP --interval 5")
    run("choose-finalists STORE EXPORT APP")
    run("capture-trace STORE EXPORT APP")
    run("export-requests STORE --folder ~/logs")
    run(
        "count-requests --folder ~/logs --procedures usp_Get usp_List --output ~/counts"
    )
    assert collect_sorted_rows(
        store.stage(2), "procedure_name", "objective_weight"
    ) == [("usp_Get", 3)]
    assert collect_sorted_rows(
        store["table_usage_stats"].read(), "delta_rows_affected"
    ) == [(2,), (4,)]
    assert collect_sorted_rows(pq.read_table(tmp_path / "counts")) == [
        ("usp_Get", 2, 1),
        ("usp_List", 0, 0),
    ]


def test_choose_finalists_uses_selection_weights(run, store, tmp_path):
    cost_columns = {1: "total_worker_time", 2: "total_physical_reads"}
    snapshots = [
        make_procedure_snapshot(
            n, n, make_timestamp(9), make_timestamp(8), 1_000, **{column: 900_000}
        )
        for n, column in cost_columns.items()
    ]
    write_table(
        tmp_path / "export" / "procedure_snapshots.parquet",
        "procedure_snapshots",
        snapshots,
    )
    run("run-funnel STORE EXPORT APP --peak-hours 7-18")
    for weights, expected_finalist in {"3,1,1": "usp_Get", "1,3,1": "usp_List"}.items():
        run(f"select STORE EXPORT --weights {weights} --percent 100")
        run("choose-finalists STORE EXPORT APP")
        assert collect_sorted_rows(
            store.stage(3), "procedure_name", "objective_weight"
        ) == [(expected_finalist, 3)]


def test_auxiliary_commands_print_expected_output(run, store, tmp_path, capsys):
    (tmp_path / "plans").mkdir()
    (tmp_path / "plans" / "p.sqlplan").write_text(
        "<ShowPlanXML><RelOp PhysicalOp='Seek'/></ShowPlanXML>", "utf-16"
    )
    for command, expected_output in {
        "ingest STORE EXPORT APP --kind counter": "rows_read",
        "track-usage STORE EXPORT APP": "Orders",
        "backfill-usage STORE EXPORT APP --since 2025-02-03": "repair",
        "track-memory STORE EXPORT APP": "srv-app",
        "show STORE --table procedure_stats": "usp_List",
        "plan-leaves --folder ~/plans": "Seek",
        "plan-attributes --folder ~/plans": "PhysicalOp",
        "tuning-effect EXPORT APP --release 2025-02-03T12:00": "z_score",
        "nested-objects EXPORT --procedures usp_Get": "nesting_level",
        "query EXPORT --name tracked_table_row_counts": "50",
    }.items():
        run(command)
        assert expected_output in capsys.readouterr().out


def test_streaming_commands_populate_store_tables(run, store, tmp_path):
    for table, rows in INPUT_ROWS.items():
        write_table(tmp_path / "landing" / table / "first.parquet", table, rows)
    run("run-funnel STORE EXPORT APP --peak-hours 7-18")
    run(
        f"load-candidates STORE --name-list {store.root.path}/stage_1_names.txt --stage 3"
    )
    for command, (table, expected_count) in {
        "stream-stats STORE EXPORT APP --peak-hours 7-18": ("procedure_stats", 2),
        "stream-shortlist STORE EXPORT APP --peak-hours 7-18": ("candidates", 5),
        "stream-usage STORE EXPORT APP": ("usage_stats", 4),
        "stream-dependent-writes STORE EXPORT APP --interval 5": (
            "table_usage_stats",
            2,
        ),
        "stream-memory STORE EXPORT APP": ("page_life_alerts", 1),
        "stream-trace STORE APP": ("finalist_trace", 3),
    }.items():
        run(f"{command} --landing ~/landing --drain")
        assert store[table].read().count() == expected_count

    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "first.RML").write_text("<CMD>exec usp_Get</CMD>", "utf-16")
    run("stream-requests STORE --folder ~/logs --drain")
    assert collect_sorted_rows(store["request_counts"].read()) == [
        ("usp_Get", 1, 1),
        ("usp_List", 0, 0),
    ]


@pytest.mark.parametrize(
    "line", ["collect STORE EXPORT APP", "collect STORE EXPORT APP --peak-hours 7-24"]
)
def test_missing_or_invalid_options_exit_before_writing(run, store, line):
    with pytest.raises(SystemExit):
        run(line)
    assert not store.root.exists()
