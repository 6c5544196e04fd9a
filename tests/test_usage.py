import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadlens.jobs import usage as jobs
from loadlens.jobs.funnel import update_write_exposure
from loadlens.operators import usage
from loadlens.operators.catalog import build_row_count_report
from loadlens.operators.dependent_writes import (
    NEVER,
    WriteBaselines,
    compute_dependent_write_deltas,
)
from loadlens.queries import usage_sql
from loadlens.queries.workload import Workload
from loadlens.settings import READ, WRITE
from loadlens.storage.tracking import LAYOUTS
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    make_df,
    make_index_snapshot,
    collect_sorted_rows,
    run_sql,
)

PARAMETERS = {"database": "app", "interval_s": 5}


@pytest.fixture
def indexes(spark):
    return make_df(
        spark,
        "object_id long, index_id int, table_name string",
        [(1, 1, "t"), (1, 2, "t")],
    )


def make_hourly_snapshots(spark, totals_by_hour):
    return make_df(
        spark,
        "index_snapshots",
        [
            make_index_snapshot(1, make_timestamp(hour), total)
            for hour, total in totals_by_hour.items()
        ],
    )


def test_read_totals_include_only_indexes_with_seeks_since_cutoff(spark, indexes):
    polls = [
        make_index_snapshot(
            1, make_timestamp(1), 10, last_user_seek=make_timestamp(1, 0, -5)
        ),
        make_index_snapshot(
            1, make_timestamp(1), 0, index_id=2, user_scans=50, last_user_seek=None
        ),
    ]
    totals = usage.compute_table_read_totals(
        usage.resolve_index_usage(make_df(spark, "index_snapshots", polls), indexes), 5
    )
    assert_rows_equal(
        totals, [("t", READ, make_timestamp(1), make_timestamp(1, 0, -5), 10)]
    )


def test_deltas_are_measured_from_high_water_mark(spark, indexes):
    polls = make_hourly_snapshots(spark, {1: 100, 2: 130, 3: 130, 4: 20, 5: 90, 6: 150})
    deltas = usage.compute_write_deltas(usage.resolve_index_usage(polls, indexes), 5)
    assert collect_sorted_rows(deltas, "poll_ts", "delta_rows_affected") == [
        (make_timestamp(1), 100),
        (make_timestamp(2), 30),
        (make_timestamp(6), 20),
    ]


def test_reads_and_writes_are_captured_independently_without_duplicates(
    spark, store, indexes
):
    for actions, totals in [
        ([READ], {1: 5}),
        ([WRITE], {1: 5}),
        ([READ, WRITE], {1: 5}),
        ([READ], {30: 4, 31: 7}),
    ]:
        history = jobs.capture_table_usage(
            store,
            make_hourly_snapshots(spark, totals),
            indexes,
            actions=actions,
            **PARAMETERS,
        )
    expected = [
        (READ, make_timestamp(1), 5),
        (READ, make_timestamp(31), 2),
        (WRITE, make_timestamp(1), 5),
    ]
    assert (
        collect_sorted_rows(history, "action_type", "poll_ts", "delta_rows_affected")
        == expected
    )


def test_late_poll_corrects_subsequent_rows(spark, store, indexes):
    for totals in ({1: 10, 3: 20}, {1: 10, 2: 25, 3: 20}):
        history = jobs.capture_table_usage(
            store,
            make_hourly_snapshots(spark, totals),
            indexes,
            actions=[READ],
            **PARAMETERS,
        )
    assert collect_sorted_rows(history, "poll_ts", "delta_rows_affected") == [
        (make_timestamp(1), 10),
        (make_timestamp(2), 15),
    ]


@pytest.mark.parametrize(
    "job, watched, sql",
    [
        (jobs.capture_table_usage, "tracked_indexes", usage_sql.USAGE_HISTORY),
        (
            jobs.track_dependent_writes,
            "dependent_indexes",
            usage_sql.TRACK_DEPENDENT_WRITES,
        ),
    ],
    ids=["tracked", "dependent"],
)
def test_out_of_order_batches_match_single_run(
    spark, store, awkward_export, job, watched, sql
):
    workload = Workload(spark, awkward_export)
    is_late = F.pmod(F.xxhash64("poll_ts"), F.lit(3)) == 0
    for batch_filter in (~is_late, is_late):
        history = job(
            store,
            workload.index_snapshots.filter(batch_filter),
            getattr(workload, watched),
            **PARAMETERS,
        )
    assert_rows_equal(history, collect_sorted_rows(run_sql(awkward_export, sql)))


def test_backfill_rewrites_only_changed_partitions(spark, store, indexes):
    on_time_totals = {1: 10, 30: 20, 50: 30, 80: 40}
    late_totals = {25: 25}
    jobs.capture_table_usage(
        store, make_hourly_snapshots(spark, on_time_totals), indexes, **PARAMETERS
    )
    unchanged_files = (
        store["usage_stats"].read(["2025-02-03", "2025-02-06"]).inputFiles()
    )
    backfill_polls = make_hourly_snapshots(
        spark,
        {
            hour: total
            for hour, total in (on_time_totals | late_totals).items()
            if hour >= 24
        },
    )

    changes = jobs.backfill_usage(
        store, backfill_polls, indexes, since=make_timestamp(day=1).date(), **PARAMETERS
    )
    expected_changes = [
        (make_timestamp(25), "inserted", None, 15),
        (make_timestamp(30), "deleted", 10, None),
        (make_timestamp(50), "updated", 10, 5),
    ]
    assert_rows_equal(
        changes,
        [
            ("t", action, *change)
            for action in (READ, WRITE)
            for change in expected_changes
        ],
    )
    full_history = usage.usage_history(
        usage.resolve_index_usage(
            make_hourly_snapshots(spark, on_time_totals | late_totals), indexes
        ),
        5,
    )
    assert_rows_equal(store["usage_stats"].read(), collect_sorted_rows(full_history))
    assert set(unchanged_files) < set(store["usage_stats"].read().inputFiles())
    assert_rows_equal(
        jobs.backfill_usage(
            store,
            make_hourly_snapshots(spark, on_time_totals | late_totals),
            indexes,
            **PARAMETERS,
        ),
        [],
    )


def test_backfill_from_late_polls_only_matches_full_backfill(spark, store, indexes):
    """Cover decreasing, tied and null counters, duplicate rows, and a final late poll that only appends to its day."""
    on_time_totals = {1: 10, 2: None, 26: 8, 30: 20, 31: 20, 50: 30, 80: 40}
    late_totals = {0: 0, 25: 20, 27: None, 49: 26, 81: 45}
    edge_case_rows = [
        make_index_snapshot(None, make_timestamp(25), 99),
        make_index_snapshot(1, None, 99),
    ]
    edge_case_rows.append(
        make_index_snapshot(1, make_timestamp(49), 3, index_id=2, last_user_seek=None)
    )
    polls = make_hourly_snapshots(spark, on_time_totals | late_totals).union(
        make_df(spark, "index_snapshots", edge_case_rows)
    )
    polls = polls.union(polls)
    late_timestamps = make_hourly_snapshots(spark, late_totals).select("poll_ts")
    jobs.capture_table_usage(
        store,
        polls.join(late_timestamps, "poll_ts", "left_anti"),
        indexes,
        **PARAMETERS,
    )

    late_polls = polls.join(late_timestamps, "poll_ts", "left_semi")
    changes = jobs.backfill_usage(
        store,
        late_polls,
        indexes,
        late=late_timestamps.union(late_timestamps),
        **PARAMETERS,
    )
    common_changes = [
        (make_timestamp(25), "inserted", None, 10),
        (make_timestamp(30), "deleted", 10, None),
        (make_timestamp(81), "inserted", None, 5),
    ]
    read_changes = [
        *common_changes,
        (make_timestamp(49), "inserted", None, 6),
        (make_timestamp(50), "updated", 10, 4),
    ]
    write_changes = [
        *common_changes,
        (make_timestamp(49), "inserted", None, 9),
        (make_timestamp(50), "updated", 10, 1),
    ]
    assert_rows_equal(
        changes,
        [("t", READ, *row) for row in read_changes]
        + [("t", WRITE, *row) for row in write_changes],
    )
    assert_rows_equal(
        store["usage_stats"].read(),
        collect_sorted_rows(
            usage.usage_history(usage.resolve_index_usage(polls, indexes), 5)
        ),
    )
    for known_late_timestamps in (late_timestamps, None):
        assert_rows_equal(
            jobs.backfill_usage(
                store, polls, indexes, late=known_late_timestamps, **PARAMETERS
            ),
            [],
        )


def test_tied_action_times_produce_one_row_per_baseline(spark, store, indexes):
    readings = [(11, 5, 10), (22, 5, 25), (33, 30, 40)]
    polls = [
        make_index_snapshot(
            1,
            make_timestamp(second=poll_s),
            total,
            last_user_update=make_timestamp(second=action_s),
        )
        for poll_s, action_s, total in readings
    ]
    snapshots = make_df(spark, "index_snapshots", polls)
    history = jobs.track_dependent_writes(
        store, snapshots, indexes, database="app", interval_s=10
    )
    assert collect_sorted_rows(
        history, "total_rows_affected", "delta_rows_affected"
    ) == [(10, 10), (25, 15), (40, 15), (40, 30)]


def compute_expected_deltas(polls):
    history = []
    for poll_s, (action_s, total) in sorted(polls.items()):
        times_before_cutoff = [
            time for time, _ in history if time is not None and time < poll_s - 5
        ]
        baselines = (
            {
                stored_total
                for time, stored_total in history
                if time == max(times_before_cutoff)
            }
            if times_before_cutoff
            else {0}
        )
        deltas = sorted(total - baseline for baseline in baselines if baseline < total)
        history += [(action_s, total)] * len(deltas)
        yield poll_s, action_s, total, deltas


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.dictionaries(
        st.integers(0, 40),
        st.tuples(st.none() | st.integers(0, 40), st.integers(1, 12)),
    )
)
def test_incremental_deltas_match_full_history_computation(polls):
    us_per_second = 1_000_000
    baselines = WriteBaselines()
    for poll_s, action_s, total, expected in compute_expected_deltas(polls):
        assert (
            sorted(
                baselines.deltas(
                    poll_s * us_per_second,
                    NEVER if action_s is None else action_s * us_per_second,
                    total,
                    5,
                )
            )
            == expected
        )


def test_sliced_deltas_match_sequential_computation(spark):
    """Cover tied, decreasing and future action times across slice boundaries, with early polls as stored history."""
    rng, totals, expected = random.Random(4), [], []
    for table in map(str, range(40)):
        action_times = [
            None if rng.random() < 0.1 else 10 * (poll_s // 10 + rng.randint(-2, 1))
            for poll_s in range(80)
        ]
        polls = {
            poll_s: (action_times[poll_s], rng.randint(1, 6) + poll_s % 50 // 4)
            for poll_s in range(0, 80, 2)
        }
        for poll_s, action_s, total, deltas in compute_expected_deltas(polls):
            totals.append(
                (
                    table,
                    make_timestamp(second=poll_s),
                    None if action_s is None else make_timestamp(second=action_s),
                    total,
                )
            )
            expected += [(*totals[-1], delta) for delta in deltas]
    cutoff = make_timestamp(second=16)
    stored_history = make_df(
        spark,
        LAYOUTS["table_usage_stats"].schema,
        [row for row in expected if row[1] < cutoff],
    )
    new_totals = make_df(
        spark,
        LAYOUTS["dependent_write_totals"].schema,
        [row for row in totals if row[1] >= cutoff],
    )
    assert_rows_equal(
        compute_dependent_write_deltas(new_totals, 5, stored_history, slice_polls=8),
        [row for row in expected if row[1] >= cutoff],
    )


def test_dependent_writes_resume_from_stored_history(spark, store, awkward_export):
    workload = Workload(spark, awkward_export)
    is_early = F.col("poll_ts") < F.lit("2025-03-09 07:00:01").cast("timestamp_ntz")
    for polls in (
        workload.index_snapshots.filter(is_early),
        workload.index_snapshots.filter(~is_early),
        workload.index_snapshots,
    ):
        history = jobs.track_dependent_writes(
            store, polls, workload.dependent_indexes, **PARAMETERS
        )
    assert_rows_equal(
        history,
        collect_sorted_rows(run_sql(awkward_export, usage_sql.TRACK_DEPENDENT_WRITES)),
    )


def test_write_exposure_is_overwritten_on_rerun(spark, store):
    dependent_tables = [
        ("dbo", "p", "t", 99),
        ("dbo", "p", "idle", 99),
        ("dbo", "q", "t", 0),
    ]
    store["dependent_tables"].append(
        make_df(spark, LAYOUTS["dependent_tables"].schema, dependent_tables)
    )
    catalog = make_df(spark, "catalog_objects", [(1, "dbo", "t", "U")]), make_df(
        spark, "catalog_partitions", [(1, 1, 1)]
    )
    for _ in range(2):
        exposure = update_write_exposure(
            store,
            make_hourly_snapshots(spark, {1: 4, 2: 9, 3: 2}),
            *catalog,
            **PARAMETERS,
        )
    assert_rows_equal(
        exposure,
        [("dbo", "p", "t", 9, 9), ("dbo", "p", "idle", 0, 9), ("dbo", "q", "t", 9, 9)],
    )


def test_row_count_report_sorts_ascending_and_excludes_secondary_indexes(spark):
    objects = make_df(
        spark,
        "catalog_objects",
        [(1, "a", "t", "U"), (2, "b", "t", "U"), (3, "c", "t", "U")],
    )
    partitions = [
        (1, 1, 1, 1, 10),
        (2, 1, 1, 2, 5),
        (3, 1, 2, 1, 15),
        (4, 2, 0, 1, 3),
        (5, 3, 0, 1, None),
    ]
    tracked_tables = make_df(spark, "tracked_tables", [("t",), ("t",)])
    report = build_row_count_report(
        objects, make_df(spark, "catalog_partitions", partitions), tracked_tables
    )
    assert [tuple(row) for row in report.collect()] == [
        ("c", "t", None),
        ("b", "t", 3),
        ("a", "t", 15),
    ]
