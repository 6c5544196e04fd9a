import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loadlens.jobs import funnel as jobs
from loadlens.operators import epochs, scoring
from loadlens.operators.candidates import parse_candidates
from loadlens.operators.finalists import build_cache_report, choose_finalists
from loadlens.operators.pareto import compute_pareto_front
from loadlens.settings import PeakHours, Weights
from loadlens.sources.export import Export
from loadlens.storage.tracking import (
    FUNNEL_TABLES,
    LAYOUTS,
    TrackingStore,
    replace_stage,
)
from tests.support import (
    OFFICE_HOURS,
    assert_rows_equal,
    make_timestamp,
    make_df,
    make_procedure_snapshot,
    collect_sorted_rows,
)

PROCEDURE_NAME_SCHEMA = "schema_name string, procedure_name string"


@pytest.fixture
def objects(spark):
    return make_df(
        spark,
        "catalog_objects",
        [(1, "dbo", "p", "P"), (2, "ops", "p", "P"), (3, "dbo", "t", "U")],
    )


def make_procedure_stats(spark, *rows):
    """Build peak-hour cache epochs from (name, reads, CPU, elapsed time, executions, minutes) tuples."""
    epoch_rows = [
        (
            "dbo",
            name,
            make_timestamp(8),
            True,
            *counters,
            make_timestamp(8, minutes),
            make_timestamp(9),
        )
        for name, *counters, minutes in rows
    ]
    return make_df(spark, LAYOUTS["procedure_stats"].schema, epoch_rows)


def collect(spark, objects, *polls):
    snapshots = make_df(spark, "procedure_snapshots", polls)
    candidates = make_df(spark, PROCEDURE_NAME_SCHEMA, [("dbo", "p")])
    return epochs.collect_procedure_stats(snapshots, objects, candidates, OFFICE_HOURS)


def test_peak_hour_bounds_are_inclusive(spark):
    timestamps = make_df(
        spark,
        "last_execution_date timestamp_ntz",
        [
            (make_timestamp(6, 59),),
            (make_timestamp(7),),
            (make_timestamp(18, 59, 59),),
            (make_timestamp(19),),
        ],
    )
    assert [
        flag
        for _, flag in collect_sorted_rows(
            epochs.flag_peak_hours(timestamps, OFFICE_HOURS)
        )
    ] == [False, True, True, False]
    with pytest.raises(ValueError):
        PeakHours(7, None)


def test_later_poll_overwrites_counters_and_preserves_peak_flag(spark, objects):
    result = collect(
        spark,
        objects,
        make_procedure_snapshot(1, 1, make_timestamp(20), make_timestamp(8), 3),
        make_procedure_snapshot(1, 1, make_timestamp(18), make_timestamp(8), 5),
    )
    assert_rows_equal(
        result,
        [
            (
                "dbo",
                "p",
                make_timestamp(8),
                True,
                3,
                3,
                3,
                3,
                make_timestamp(20),
                make_timestamp(20),
            )
        ],
    )


def test_aggregates_plans_into_one_epoch_and_excludes_other_schemas(spark, objects):
    plans = [
        (1, 1, make_timestamp(8), 2),
        (1, 2, make_timestamp(9), 3),
        (1, 2, make_timestamp(9), 3),
        (1, 3, make_timestamp(7), None),
        (2, 4, make_timestamp(9), 50),
    ]
    polls = [
        make_procedure_snapshot(object_id, plan, poll_ts, cached_ts, n)
        for poll_ts in (make_timestamp(10), make_timestamp(11))
        for object_id, plan, cached_ts, n in plans
    ]
    assert collect_sorted_rows(
        collect(spark, objects, *polls), "cache_creation_date", "execution_count"
    ) == [(make_timestamp(9), 5)]


def test_out_of_order_incremental_upserts_match_batch_result(spark, store, objects):
    polls = [
        make_procedure_snapshot(1, 1, make_timestamp(20), make_timestamp(8), 9),
        make_procedure_snapshot(1, 2, make_timestamp(24), make_timestamp(23), 1),
        make_procedure_snapshot(1, 1, make_timestamp(18), make_timestamp(8), 5),
    ]
    for poll in [*polls, polls[0]]:
        jobs.upsert_epochs(store, collect(spark, objects, poll))
    assert_rows_equal(
        store["procedure_stats"].read(),
        collect_sorted_rows(collect(spark, objects, *polls)),
    )


def test_totals_count_minute_boundaries_for_peak_epochs_only(spark):
    rows = [
        (
            "dbo",
            "crosses",
            make_timestamp(10, 0, 59),
            True,
            1,
            1,
            1,
            1,
            make_timestamp(10, 1),
            make_timestamp(11),
        ),
        (
            "dbo",
            "crosses",
            make_timestamp(2),
            False,
            1,
            1,
            1,
            1,
            make_timestamp(3),
            make_timestamp(3),
        ),
        (
            "dbo",
            "within",
            make_timestamp(10),
            True,
            1,
            1,
            1,
            1,
            make_timestamp(10, 0, 59),
            make_timestamp(11),
        ),
        (
            "dbo",
            "no_reads",
            make_timestamp(10),
            True,
            0,
            1,
            1,
            1,
            make_timestamp(11),
            make_timestamp(11),
        ),
    ]
    totals = scoring.compute_procedure_totals(
        scoring.filter_eligible_epochs(
            make_df(spark, LAYOUTS["procedure_stats"].schema, rows)
        )
    )
    assert collect_sorted_rows(totals, "procedure_name", "epochs", "total_minutes") == [
        ("crosses", 1, 1)
    ]


def test_scores_match_worked_example(spark):
    stats = make_procedure_stats(
        spark,
        ("a", 1000, 50000, 80000, 100, 10),
        ("b", 499, 20000, 60000, 200, 100),
        ("c", 400, 9000, 50000, 10, 60),
    )
    scored = scoring.score_procedures(stats)
    assert collect_sorted_rows(
        scored,
        "procedure_name",
        "reads_per_call",
        "calls_per_minute",
        "wait_cost",
        "objective_value",
    ) == [
        ("a", 10, 10, 8000, Decimal("1.689189")),
        ("b", 3, 2, 600, Decimal("0.075")),
        ("c", 40, 0, 0, Decimal(2)),
    ]
    assert_rows_equal(
        scoring.select_top_percent_candidates(scored),
        [("dbo", "c", 2, Decimal(2), 2, 1)],
    )
    wait_weighted_candidates = scoring.select_top_percent_candidates(
        scoring.score_procedures(stats, Weights(0.5, 0, 2.5))
    )
    assert_rows_equal(
        wait_weighted_candidates, [("dbo", "a", 2, Decimal("2.75"), 2, 1)]
    )


def test_large_counters_do_not_overflow_and_equal_costs_score_zero(spark):
    scored = scoring.score_procedures(
        make_procedure_stats(spark, ("a", 2**62, 1, 1, 1, 1), ("b", 1, 1, 1, 1, 1))
    )
    assert collect_sorted_rows(scored, "reads_per_call", "objective_value") == [
        (1, 0),
        (2**62, 1),
    ]


@pytest.mark.parametrize(
    "count, percent, chosen",
    [(0, 10, 0), (1, 10, 1), (10, 10, 1), (11, 10, 2), (100, 7, 7)],
)
def test_top_percent_rounds_count_up_and_breaks_ties_by_name(
    spark, count, percent, chosen
):
    names = [("dbo", f"p{n:03}") for n in range(count)]
    scored = make_df(spark, PROCEDURE_NAME_SCHEMA, names[::-1]).withColumn(
        "objective_value", F.lit(Decimal(1))
    )
    assert (
        collect_sorted_rows(
            scoring.select_top_percent_candidates(scored, percent),
            "schema_name",
            "procedure_name",
        )
        == names[:chosen]
    )


@pytest.mark.parametrize("shape", ["cloud", "plane", "ties"])
def test_pareto_front_matches_brute_force(spark, several_partitions, shape):
    rng = random.Random(2)
    pairs = [(rng.randrange(100), rng.randrange(100)) for _ in range(500)]
    points = {
        "cloud": [(x, y, rng.randrange(100)) for x, y in pairs],
        "plane": [(x, y, 200 - x - y + rng.choice([0] * 150 + [60])) for x, y in pairs],
        "ties": [
            (x % 6, y % 6, (10 - x % 6 - y % 6) // 2 - rng.randrange(2))
            for x, y in pairs
        ],
    }[shape]
    rows = [("dbo", str(n), *point) for n, point in enumerate(points)]
    expected = [
        row
        for row in rows
        if not any(q != row[2:] and all(map(int.__ge__, q, row[2:])) for q in points)
    ]
    rates = make_df(
        spark,
        f"{PROCEDURE_NAME_SCHEMA}, cpu_per_call long, reads_per_call long, wait_cost long",
        rows,
    )
    assert_rows_equal(compute_pareto_front(rates), expected)


def test_empty_stats_clear_stage_two_and_preserve_dependent_tables(
    spark, store, objects
):
    dependencies = make_df(spark, "catalog_dependencies", [(1, 3), (1, 3), (1, None)])
    jobs.select_costliest_procedures(
        store, make_procedure_stats(spark, ("p", 1, 1, 1, 1, 1)), objects, dependencies
    )
    assert_rows_equal(store["candidates"].read(), [("dbo", "p", 0, 2, 0)])
    jobs.select_costliest_procedures(
        store, make_procedure_stats(spark), objects, dependencies
    )
    assert_rows_equal(store["candidates"].read(), [])
    assert_rows_equal(store["dependent_tables"].read(), [("dbo", "p", "t", 0)])


def test_finalist_ranking_penalizes_write_heavy_dependencies(spark):
    objective_values = {"busy": 3, "quiet": 2, "cheap": 0, "out": 3}
    score_rows = [
        ("dbo", name, Decimal(value), 100) for name, value in objective_values.items()
    ]
    scores = make_df(
        spark,
        f"{PROCEDURE_NAME_SCHEMA}, objective_value decimal(10,6), executions long",
        score_rows,
    )
    shortlist = make_df(
        spark,
        PROCEDURE_NAME_SCHEMA,
        [("dbo", name) for name in ("busy", "quiet", "cheap", "unscored")],
    )
    writes = [
        ("dbo", "busy", "a", 400),
        ("dbo", "busy", "b", 500),
        ("dbo", "quiet", "c", 25),
    ]
    finalists = choose_finalists(
        shortlist,
        scores,
        make_df(spark, LAYOUTS["dependent_tables"].schema, writes),
        percent=50,
    )
    expected = [(1, "quiet", 0.8, 1.6, 3), (2, "busy", 0.1, 0.3, 3)]
    assert_rows_equal(
        finalists.select(
            "finalist_rank", "procedure_name", "quiet_share", "benefit", "stage"
        ),
        expected,
    )


def test_cache_report_includes_every_named_finalist(spark):
    report = build_cache_report(
        make_df(
            spark,
            PROCEDURE_NAME_SCHEMA,
            [("dbo", "p"), ("ops", "p"), ("dbo", "q"), ("dbo", "")],
        ),
        make_df(
            spark,
            f"{PROCEDURE_NAME_SCHEMA}, objective_value decimal(10,6)",
            [("dbo", "p", Decimal(1))],
        ),
        make_df(spark, LAYOUTS["request_counts"].schema, [("p", 4, 1), ("q", 0, 0)]),
        make_df(
            spark,
            LAYOUTS["dependent_tables"].schema,
            [("dbo", "p", "a", 2), ("dbo", "p", "b", 3)],
        ),
    )
    expected = [
        ("dbo", "p", 1, 4, 1, 0.75, 2, 5),
        ("ops", "p", None, 4, 1, 0.75, 0, 0),
        ("dbo", "q", None, 0, 0, None, 0, 0),
    ]
    assert_rows_equal(report, expected)


def run_funnel(store, export, database="app"):
    inputs = (
        export.sources,
        export.procedure_snapshots,
        export.objects,
        export.dependencies,
    )
    return jobs.run_tuning_funnel(
        store, *inputs, database=database, peak_hours=OFFICE_HOURS
    )


def test_funnel_raises_before_writing_when_database_is_missing(
    spark, store, awkward_export
):
    with pytest.raises(ValueError, match="database"):
        run_funnel(store, Export(spark, awkward_export), database=None)
    assert not store.root.exists()


def test_funnel_is_idempotent_and_preserves_stage_three(spark, store, awkward_export):
    replace_stage(
        store, parse_candidates(make_df(spark, "line_text string", [("kept",)]), 3), 3
    )
    run_funnel(store, Export(spark, awkward_export))
    first_run_tables = {
        name: collect_sorted_rows(store[name].read()) for name in FUNNEL_TABLES
    }
    run_funnel(TrackingStore(spark, store.root.path), Export(spark, awkward_export))
    assert {
        name: collect_sorted_rows(store[name].read()) for name in FUNNEL_TABLES
    } == first_run_tables
    assert store["candidates"].partitions() == ["1", "2", "3"]
    assert collect_sorted_rows(store.stage(3), "procedure_name") == [("kept",)]
