"""Streaming recovery tests: each batch is processed, then replayed to simulate a crash before its checkpoint commit."""

import time
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from loadlens.jobs.usage import UsageLog
from loadlens.operators.candidates import parse_candidates
from loadlens.operators.repetition import compute_request_repetition
from loadlens.operators.request_logs import extract_requests
from loadlens.queries import documents, streams
from loadlens.sources.export import Export
from loadlens.sources.files import stream_file_listing, list_files
from loadlens.sources.landed import stream_table
from loadlens.storage.tracking import LAYOUTS, TrackingStore, replace_stage
from loadlens.streaming import funnel, lag, memory, procedures, traces, usage
from loadlens.streaming.runner import await_streams
from tests.support import (
    OFFICE_HOURS,
    assert_rows_equal,
    make_timestamp,
    event,
    make_df,
    make_index_snapshot,
    make_page_life_snapshot,
    make_procedure_snapshot,
    collect_sorted_rows,
    write_export,
    write_table,
)


class LandingFolder:
    """A landing folder that serves as the streaming file source for one table."""

    def __init__(self, store, table):
        self.store, self.table = store, table
        self.folder = Path(store.root.path).parent / table
        self.folder.mkdir()
        self.stream = stream_table(store.spark, str(self.folder), table)

    def land(self, rows):
        file_name = f"{self.table}-{len(list(self.folder.iterdir()))}.parquet"
        Path(write_table(self.folder.parent / file_name, self.table, rows)).rename(
            self.folder / file_name
        )

    def run(self, job, batches, *job_args, **job_kwargs):
        def run_to_completion():
            reopened_store = TrackingStore(self.store.spark, self.store.root.path)
            await_streams(
                job(reopened_store, self.stream, *job_args, drain=True, **job_kwargs)
            )

        for batch_id, rows in enumerate(batches):
            self.land(rows)
            run_to_completion()
            commit_files = list(
                Path(self.store.root.path).glob(f"checkpoints/*/commits/*{batch_id}*")
            )
            assert commit_files
            for commit_file in commit_files:
                commit_file.unlink()
            run_to_completion()


@pytest.fixture
def objects(spark):
    return make_df(
        spark, "catalog_objects", [(1, "dbo", "p", "P"), (2, "dbo", "q", "P")]
    )


@pytest.fixture
def candidates(spark):
    return make_df(
        spark, "schema_name string, procedure_name string", [("dbo", "p"), ("dbo", "q")]
    )


@pytest.fixture
def indexes(spark):
    return make_df(
        spark,
        "object_id long, index_id int, table_name string",
        [(1, 1, "t"), (2, 1, "u")],
    )


def test_late_snapshot_sets_peak_flag_without_reverting_counters(
    store, objects, candidates
):
    newer = make_procedure_snapshot(1, 1, make_timestamp(20), make_timestamp(8), 9)
    older = make_procedure_snapshot(1, 1, make_timestamp(18), make_timestamp(8), 5)
    landing = LandingFolder(store, "procedure_snapshots")
    job = procedures.stream_procedure_stats
    landing.run(
        job,
        [[newer, newer], [older]],
        objects,
        candidates,
        database="app",
        peak_hours=OFFICE_HOURS,
    )
    assert_rows_equal(
        store["procedure_stats"].read(),
        [
            (
                "dbo",
                "p",
                make_timestamp(8),
                True,
                9,
                9,
                9,
                9,
                make_timestamp(20),
                make_timestamp(20),
            )
        ],
    )


def test_outranked_procedure_is_removed_from_shortlist(store, objects, candidates):
    batches = [
        [make_procedure_snapshot(1, 1, make_timestamp(9), make_timestamp(8), 9)],
        [
            make_procedure_snapshot(
                2, 2, make_timestamp(10), make_timestamp(8), 900, execution_count=1
            )
        ],
    ]
    landing = LandingFolder(store, "procedure_snapshots")
    landing.run(
        procedures.stream_shortlist,
        batches,
        objects,
        candidates,
        database="app",
        peak_hours=OFFICE_HOURS,
    )
    assert collect_sorted_rows(
        store["candidates"].read(), "procedure_name", "stage"
    ) == [("q", 2)]


def test_usage_baselines_persist_across_idle_days(store, indexes):
    first_batch = [
        make_index_snapshot(1, make_timestamp(1), 100),
        make_index_snapshot(2, make_timestamp(day=3), 7),
    ]
    second_batch = [
        *first_batch,
        make_index_snapshot(1, make_timestamp(day=9), 20),
        make_index_snapshot(1, make_timestamp(1, day=9), 130),
        make_index_snapshot(2, make_timestamp(day=9), 8),
    ]
    LandingFolder(store, "index_snapshots").run(
        usage.stream_table_usage, [first_batch, second_batch], indexes, database="app"
    )
    deltas = collect_sorted_rows(
        store["usage_stats"].read(), "action_type", "table_name", "delta_rows_affected"
    )
    assert deltas == [
        (action, *row)
        for action in (0, 1)
        for row in [("t", 30), ("t", 100), ("u", 1), ("u", 7)]
    ]


def test_snapshot_is_routed_to_late_table_when_other_database_advances_watermark(
    store, indexes
):
    first_batch = [
        make_index_snapshot(1, make_timestamp(1), 10),
        make_index_snapshot(9, make_timestamp(30), 1, database_name="other"),
    ]
    second_batch = [
        make_index_snapshot(1, make_timestamp(2), 50, landed_ts=make_timestamp(31)),
        make_index_snapshot(1, make_timestamp(32), 20),
    ]
    LandingFolder(store, "index_snapshots").run(
        usage.stream_usage_with_late_polls,
        [first_batch, second_batch],
        indexes,
        database="app",
    )
    reads_df = store["usage_stats"].read().filter("action_type = 0")
    assert collect_sorted_rows(reads_df, "poll_ts", "delta_rows_affected") == [
        (make_timestamp(1), 10),
        (make_timestamp(32), 10),
    ]
    assert collect_sorted_rows(
        store["late_index_snapshots"].read(), "poll_ts", "user_seeks"
    ) == [(make_timestamp(2), 50)]


def test_hourly_delivery_lag_accumulates_across_restarts_regardless_of_lateness(store):
    first_batch = [
        make_index_snapshot(1, make_timestamp(9), 1, landed_ts=make_timestamp(9, 1)),
        make_index_snapshot(1, make_timestamp(day=4), 1),
    ]
    batches = [
        first_batch,
        [make_index_snapshot(1, make_timestamp(8), 1, landed_ts=make_timestamp(9, 30))],
    ]
    LandingFolder(store, "index_snapshots").run(
        lag.stream_delivery_lag, batches, database="app"
    )
    assert_rows_equal(
        store["delivery_lag"].read(),
        [
            (make_timestamp(9), 2, 1, 5_400_000_000, make_timestamp(8)),
            (make_timestamp(day=4), 1, 0, 0, make_timestamp(day=4)),
        ],
    )


def test_usage_batch_reads_high_water_marks_instead_of_history(
    spark, store, indexes, monkeypatch
):
    usage_log = UsageLog(store, 5, streaming=True)
    usage_log.add(
        make_df(
            spark, "index_snapshots", [make_index_snapshot(1, make_timestamp(1), 10)]
        ),
        indexes,
    )
    with monkeypatch.context() as patch:
        patch.setattr(store["usage_stats"], "read", None)
        usage_log.add(
            make_df(
                spark,
                "index_snapshots",
                [make_index_snapshot(1, make_timestamp(day=2), 25)],
            ),
            indexes,
        )
    assert collect_sorted_rows(
        store["usage_stats"].read().filter("action_type = 0"), "delta_rows_affected"
    ) == [(10,), (15,)]


def test_live_funnel_monitors_table_from_midnight_selection_or_manual_insert(
    spark, store, tmp_path
):
    export_path = write_export(
        tmp_path / "export",
        catalog_objects=[
            (1, "dbo", "p", "P"),
            (2, "dbo", "t", "U"),
            (3, "dbo", "by_hand", "U"),
        ],
        catalog_dependencies=[(1, 2)],
        catalog_partitions=[(1, 2, 1), (2, 3, 1)],
    )
    replace_stage(
        store, parse_candidates(make_df(spark, "line_text string", [("p",)]), 1), 1
    )
    procedure_landing = LandingFolder(store, "procedure_snapshots")
    index_landing = LandingFolder(store, "index_snapshots")
    index_landing.land(
        [
            make_index_snapshot(table_id, make_timestamp(hour), hour)
            for table_id in (2, 3)
            for hour in (10, 24, 30)
        ]
    )
    job_args = (index_landing.stream, Export(spark, export_path))
    job_kwargs = {"database": "app", "peak_hours": OFFICE_HOURS}
    procedure_landing.run(
        funnel.stream_live_funnel,
        [[make_procedure_snapshot(1, 1, make_timestamp(9), make_timestamp(8), 9)]],
        *job_args,
        **job_kwargs,
    )

    store["dependent_tables"].append(
        make_df(spark, LAYOUTS["dependent_tables"].schema, [("dbo", "p", "by_hand", 0)])
    )
    index_landing.land([make_index_snapshot(3, make_timestamp(31), 31)])
    await_streams(
        funnel.stream_live_funnel(
            store, procedure_landing.stream, *job_args, drain=True, **job_kwargs
        )
    )
    deltas = collect_sorted_rows(
        store["table_usage_stats"].read(),
        "table_name",
        "poll_ts",
        "delta_rows_affected",
    )
    assert deltas == [
        ("by_hand", make_timestamp(31), 31),
        ("t", make_timestamp(24), 24),
        ("t", make_timestamp(30), 6),
    ]
    assert_rows_equal(store["watch_starts"].read(), [("t", make_timestamp(24))])


def test_multi_day_backlog_resolves_dependencies_once_and_recovers_selections_after_failure(
    spark, store, tmp_path, monkeypatch
):
    """``p`` is selected at the first midnight and ``q`` at the second; only another database's snapshot advances event time past the second."""
    export_path = write_export(
        tmp_path / "export",
        catalog_objects=[
            (1, "dbo", "p", "P"),
            (2, "dbo", "q", "P"),
            (3, "dbo", "t", "U"),
            (4, "dbo", "u", "U"),
        ]
        * 2,
        catalog_dependencies=[(1, 3), (1, 3), (1, None), (2, 3), (2, 4)],
        catalog_partitions=[(1, 3, 1), (2, 4, 1)],
    )
    replace_stage(
        store,
        parse_candidates(
            make_df(spark, "line_text string", [("p",), ("q",), (None,)]), 1
        ),
        1,
    )
    procedure_landing = LandingFolder(store, "procedure_snapshots")
    index_landing = LandingFolder(store, "index_snapshots")
    low_cost = make_procedure_snapshot(1, 1, make_timestamp(9), make_timestamp(8), 9)
    high_cost = make_procedure_snapshot(
        2, 2, make_timestamp(33), make_timestamp(32), 900, execution_count=1
    )
    procedure_landing.land(
        [
            low_cost,
            low_cost,
            high_cost,
            make_procedure_snapshot(
                None, 3, make_timestamp(33), make_timestamp(32), None
            ),
        ]
    )
    index_landing.land(
        [
            make_index_snapshot(table_id, make_timestamp(hour), hour)
            for table_id in (3, 4, None)
            for hour in (10, 30, 30)
        ]
    )
    index_landing.land(
        [make_index_snapshot(3, make_timestamp(49), 49, database_name="other")]
    )
    job_args = (
        procedure_landing.stream,
        index_landing.stream,
        Export(spark, export_path),
    )

    def run_to_completion():
        await_streams(
            funnel.stream_live_funnel(
                store, *job_args, database="app", peak_hours=OFFICE_HOURS, drain=True
            )
        )

    mock_dependent_tables = Mock(
        wraps=funnel.dependent_tables, side_effect=OSError("stopped")
    )
    monkeypatch.setattr(funnel, "dependent_tables", mock_dependent_tables)
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_to_completion()
    mock_dependent_tables.reset_mock(side_effect=True)
    run_to_completion()
    assert_rows_equal(
        store["watch_starts"].read(),
        [("t", make_timestamp(24)), ("u", make_timestamp(48))],
    )
    index_landing.land(
        [
            make_index_snapshot(3, make_timestamp(50), None),
            make_index_snapshot(4, make_timestamp(50), 50),
        ]
    )
    run_to_completion()

    monitored_tables = collect_sorted_rows(
        store["dependent_tables"].read(), "procedure_name", "table_name"
    )
    assert monitored_tables == [("p", "t"), ("q", "t"), ("q", "u")]
    deltas = collect_sorted_rows(
        store["table_usage_stats"].read(),
        "table_name",
        "poll_ts",
        "delta_rows_affected",
    )
    assert deltas == [("t", make_timestamp(30), 30), ("u", make_timestamp(50), 50)]
    assert mock_dependent_tables.call_count == 1


def test_tied_baselines_persist_across_restart(store, indexes):
    readings = [
        (11, make_timestamp(second=5), 10),
        (22, make_timestamp(second=5), 25),
        (33, None, 40),
    ]
    snapshots = [
        make_index_snapshot(
            1,
            make_timestamp(second=poll_second),
            total,
            last_user_update=last_update_ts,
        )
        for poll_second, last_update_ts, total in readings
    ]
    landing = LandingFolder(store, "index_snapshots")
    landing.run(
        usage.stream_dependent_writes,
        [snapshots[:2] * 2, snapshots],
        indexes,
        database="app",
        interval_s=10,
    )
    usage_df = store["table_usage_stats"].read()
    history = collect_sorted_rows(
        usage_df, "total_rows_affected", "delta_rows_affected", "last_action_time"
    )
    assert history == [
        (10, 10, make_timestamp(second=5)),
        (25, 15, make_timestamp(second=5)),
        (40, 15, None),
        (40, 30, None),
    ]


def test_page_life_stream_writes_ple_tracking_and_procedure_stats(store, objects):
    procedure_landing = LandingFolder(store, "procedure_snapshots")
    procedure_landing.land(
        [make_procedure_snapshot(2, 1, make_timestamp(3), make_timestamp(2), 4)]
    )
    batches = [
        [make_page_life_snapshot(make_timestamp(2), 9)],
        [
            make_page_life_snapshot(make_timestamp(2), 9),
            make_page_life_snapshot(make_timestamp(1), None),
        ],
    ]
    LandingFolder(store, "counter_snapshots").run(
        memory.stream_page_life,
        batches,
        procedure_landing.stream,
        objects,
        database="app",
    )
    assert collect_sorted_rows(
        store["ple_tracking"].read(), "poll_ts", "cntr_value"
    ) == [(make_timestamp(1), None), (make_timestamp(2), 9)]
    assert collect_sorted_rows(
        store["procedure_stats"].read(), "procedure_name", "ran_on_peak"
    ) == [("q", True)]


def test_page_life_alert_uses_baseline_from_before_restart(store):
    first_batch = [
        make_page_life_snapshot(make_timestamp(1), 1_000),
        make_page_life_snapshot(make_timestamp(2), 500),
    ]
    second_batch = [
        *first_batch,
        make_page_life_snapshot(make_timestamp(3), None),
        make_page_life_snapshot(make_timestamp(day=5), 249),
        make_page_life_snapshot(make_timestamp(day=5), 1, server_name="new"),
    ]
    LandingFolder(store, "counter_snapshots").run(
        memory.stream_page_life_alerts, [first_batch, second_batch]
    )
    assert_rows_equal(
        store["page_life_alerts"].read(),
        [("srv-app", make_timestamp(day=5), 249, make_timestamp(2), 500)],
    )


def test_trace_events_are_deduplicated_across_batches(store, candidates):
    recent_event = event(2, make_timestamp(day=30), object_name="p")
    late_event = event(1, object_name="Q")
    landing = LandingFolder(store, "trace_events")
    landing.run(
        traces.stream_finalist_trace,
        [[recent_event], [recent_event, late_event, late_event]],
        candidates,
        database="app",
    )
    assert collect_sorted_rows(store["finalist_trace"].read(), "event_id") == [
        (1,),
        (2,),
    ]


def test_late_call_updates_its_event_time_window(store):
    first_batch = [
        event(1, make_timestamp(1), duration_us=4),
        event(2, make_timestamp(1, 5)),
        event(3, make_timestamp(day=30), duration_us=1),
    ]
    second_batch = [first_batch[0], event(4, make_timestamp(1, 4, 59), duration_us=6)]
    LandingFolder(store, "trace_events").run(
        traces.stream_call_windows, [first_batch, second_batch], database="app"
    )
    expected = [
        (1, make_timestamp(1), 2, 10, 6),
        (1, make_timestamp(1, 5), 1, 0, None),
        (1, make_timestamp(day=30), 1, 1, 1),
    ]
    assert_rows_equal(store["call_windows"].read(), expected)


def test_request_seen_in_earlier_log_is_not_counted_as_distinct(store, candidates):
    # The truncated log is synthetic test data.
    first_batch = [("a.rml", "<CMD>p x</CMD>")]
    second_batch = [
        *first_batch,
        ("b.rml", "<CMD>p X</CMD>"),
        ("c.rml", "<CMD>p y</CMD>"),
        ("cut.rml", "<CMD>p"),
    ]
    landing = LandingFolder(store, "request_files")
    landing.run(
        traces.stream_request_repetition,
        [first_batch, second_batch],
        candidates.select("procedure_name"),
    )
    assert_rows_equal(store["request_counts"].read(), [("p", 3, 2), ("q", 0, 0)])
    assert collect_sorted_rows(store["malformed_files"].read(), "file_name") == [
        ("cut.rml",)
    ]


def test_requests_in_irregular_logs_are_deduplicated_by_file_and_position(
    store, candidates
):
    # The malformed logs are synthetic test data.
    initial_log = "<R><CMD>p 1</CMD></R>"
    extended_log = (
        "<L><R><CMD>p 1</CMD></R><R><CMD/><CMD> <?x y?>p<!---->q</CMD></R></L>"
    )
    first_batch = [
        ("a.rml", initial_log),
        ("a.rml", initial_log),
        (None, initial_log),
        ("null.rml", None),
        ("cut.rml", "<"),
        ("cut.rml", ""),
    ]
    second_batch = [
        ("a.rml", extended_log),
        ("cut.rml", "<R>"),
        ("idle.rml", "<R/>"),
        ("b.txt", initial_log),
    ]
    landing = LandingFolder(store, "request_files")
    landing.run(
        traces.stream_request_repetition,
        [first_batch, second_batch],
        candidates.select("procedure_name"),
    )
    assert_rows_equal(store["request_counts"].read(), [("p", 2, 2), ("q", 0, 0)])
    assert collect_sorted_rows(store["malformed_files"].read(), "file_name") == [
        ("cut.rml",),
        ("null.rml",),
    ]


def test_small_count_update_does_not_write_one_file_per_shuffle_partition(spark, store):
    # The truncated logs are synthetic test data.
    procedure_names = [f"p{n}_" for n in range(20)]
    landing = LandingFolder(store, "request_files")
    landing.land(
        [
            log
            for name in procedure_names
            for log in [(f"{name}.rml", f"<CMD>{name}</CMD>"), (f"{name}.bece", "<")]
        ]
    )
    finalists_df = make_df(spark, "procedure_name string", zip(procedure_names))
    await_streams(
        traces.stream_request_repetition(
            store, landing.stream, finalists_df, drain=True
        )
    )
    assert_rows_equal(
        store["request_counts"].read(), [(name, 1, 1) for name in procedure_names]
    )
    assert len(store["request_counts"].read().inputFiles()) <= 2
    assert len(store["malformed_files"].read().inputFiles()) == 1


def test_streaming_and_batch_listings_discover_same_files(
    spark, store, candidates, tmp_path
):
    folder = tmp_path / "logs"
    procedure_names_df = candidates.select("procedure_name")
    folder.mkdir()
    for files in [
        {"a.rml": "<CMD>p 1</CMD>", "e.rml": ""},
        {"_b.rml": "<CMD>p 1</CMD>", ".c.bece": "<CMD>q</CMD>"},
    ]:
        for name, text in files.items():
            (folder / name).write_text(text)
        await_streams(
            traces.stream_request_repetition(
                store,
                stream_file_listing(spark, str(folder)),
                procedure_names_df,
                drain=True,
            )
        )
    assert_rows_equal(store["request_counts"].read(), [("p", 2, 1), ("q", 1, 1)])
    assert_rows_equal(
        compute_request_repetition(
            extract_requests(list_files(spark, str(folder))), procedure_names_df
        ),
        [("p", 2, 1), ("q", 1, 1)],
    )
    assert collect_sorted_rows(store["malformed_files"].read(), "file_name") == [
        ("e.rml",)
    ]


def test_streaming_request_counts_match_batch(spark, sample_export):
    expected = collect_sorted_rows(
        documents.catalog_request_repetition(spark, sample_export)
    )
    assert_rows_equal(streams.stream_request_repetition(spark, sample_export), expected)


def test_running_stream_processes_newly_landed_files(store):
    landing = LandingFolder(store, "counter_snapshots")
    query = memory.stream_page_life_alerts(store, landing.stream)
    try:
        for hour, value in enumerate([900, 100]):
            landing.land([make_page_life_snapshot(make_timestamp(hour), value)])
            deadline = time.monotonic() + 60
            while (
                sum(progress["numInputRows"] for progress in query.recentProgress)
                <= hour
            ):
                assert time.monotonic() < deadline
                query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(store["page_life_alerts"].read(), "cntr_value") == [
        (100,)
    ]
