import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadlens.functions.text import mask_arguments
from loadlens.jobs.traces import capture_finalist_trace, summarize_daily_calls
from loadlens.operators import sketches, traces
from loadlens.operators.calls import repeats_between_writes
from loadlens.operators.co_calls import co_call_rules
from tests.support import (
    OFFICE_HOURS,
    assert_rows_equal,
    make_timestamp,
    event,
    make_df,
    make_index_snapshot,
    collect_sorted_rows,
)


def trace(spark, events):
    return make_df(spark, "trace_events", events)


def test_capture_deduplicates_finalist_events_and_is_idempotent(spark, store):
    included_events = [
        event(1, object_name="old_GRÖSSE_GET"),
        event(2, object_name="a%b", event_class=196, text_data="spxtrace"),
    ]
    excluded_events = [
        event(3, object_name="a%b", text_data="exec SP_TRACE_create"),
        event(4, object_name="a%b", event_class=12),
        event(5, object_name="a%b", database_name=None),
        event(6, object_name="axb"),
        event(7),
    ]
    finalists = make_df(
        spark, "procedure_name string", [("Grösse",), ("Get",), ("a%b",), ("",)]
    )
    for _ in range(2):
        captured = capture_finalist_trace(
            store,
            trace(spark, included_events * 2 + excluded_events),
            finalists,
            database="app",
        )
    assert collect_sorted_rows(captured, "event_id") == [(1,), (2,)]


def test_capture_without_finalists_is_empty(spark, store):
    events = trace(spark, [event(1, object_name="p")])
    empty_finalists = make_df(spark, "procedure_name string")
    assert_rows_equal(
        capture_finalist_trace(store, events, empty_finalists, database="app"), []
    )


def test_arguments_are_masked(spark):
    cases = {
        "exec p 1.5, rev12, _3, é45, (67)": "exec p ?.?, rev12, _3, é45, (?)",
        " n'it''s 1'\t\r\n'' 'open 2": "n? ? ?",
        "'a'1 x\xa0y": "?? x\xa0y",
        "p '" + "a''" * 50_000 + "' 9": "p ? ?",
    }
    texts = make_df(spark, "text string", [(text,) for text in cases])
    assert_rows_equal(
        texts.select(mask_arguments("text")), [(masked,) for masked in cases.values()]
    )


def test_session_concurrency_includes_endpoints_and_idle_hours(spark):
    timestamps_by_session = {
        1: [make_timestamp(5, 30), make_timestamp(8)],
        2: [make_timestamp(8), make_timestamp(8, 10)],
        3: [make_timestamp(8, 20)],
        4: [make_timestamp(11)],
    }
    events = [
        event(0, ts, session_id=session_id)
        for session_id, timestamps in timestamps_by_session.items()
        for ts in timestamps
    ]
    result = traces.compute_session_concurrency(trace(spark, events), OFFICE_HOURS)
    expected = [
        (make_timestamp(5), 1, 1),
        (make_timestamp(6), 1, 1),
        (make_timestamp(7), 1, 1),
        (make_timestamp(8), 3, 2),
        (make_timestamp(11), 1, 1),
    ]
    assert (
        collect_sorted_rows(result, "hour_start", "sessions", "peak_sessions")
        == expected
    )


@pytest.mark.parametrize("extra_writes", [0, 20], ids=["few_writes", "many_writes"])
def test_write_at_either_call_timestamp_invalidates_repeat(spark, extra_writes):
    calls = [
        event(
            hour, make_timestamp(hour), text_data="Pp"[hour % 2], duration_us=10**hour
        )
        for hour in range(1, 6)
    ]
    writes = [
        make_index_snapshot(7, make_timestamp(3), 1),
        make_index_snapshot(8, make_timestamp(4, 30), 1),
    ]
    writes += [
        make_index_snapshot(7, make_timestamp(9, minute), 1)
        for minute in range(extra_writes)
    ]
    dependencies = make_df(spark, "object_id long, table_id long", [(1, 7), (2, 8)])
    result = repeats_between_writes(
        trace(spark, calls), make_df(spark, "index_snapshots", writes), dependencies
    )
    assert_rows_equal(result, [(1, 5, 4, 2, 100_100)])


@pytest.mark.parametrize("wide_session", [128, 6, 2])
def test_co_call_rules_match_brute_force_itemset_counts(spark, wide_session):
    rng = random.Random(6)
    baskets = [
        set(rng.choices([0, 0, 0, 1, 1, *range(14)], k=rng.choice([1, 3, 3, 5, 5, 16])))
        for _ in range(45)
    ]
    counts = Counter(
        itemset
        for basket in baskets
        for size in (1, 2, 3)
        for itemset in itertools.combinations(sorted(basket), size)
    )
    expected = []
    for itemset, session_count in counts.items():
        for consequent in itemset:
            antecedent = tuple(item for item in itemset if item != consequent)
            if (
                antecedent
                and session_count >= 6
                and (confidence := session_count / counts[antecedent]) >= 0.5
            ):
                lift = confidence * len(baskets) / counts[(consequent,)]
                expected.append(
                    (
                        antecedent[0],
                        antecedent[-1],
                        consequent,
                        session_count,
                        confidence,
                        lift,
                    )
                )
    events = [
        event(0, session_id=session_id, object_id=item)
        for session_id, basket in enumerate(baskets)
        for item in basket
    ]
    assert_rows_equal(
        co_call_rules(
            trace(spark, events * 2), min_sessions=6, wide_session=wide_session
        ),
        expected,
    )


def test_wide_session_generates_no_candidate_pairs(spark):
    single_call_sessions = spark.range(60_000).selectExpr(
        "id AS session_id", "id % 30000 AS object_id"
    )
    pooled_session = single_call_sessions.withColumn("session_id", F.lit(-1))
    events = single_call_sessions.union(pooled_session).withColumn(
        "event_class", F.lit(10)
    )
    assert_rows_equal(co_call_rules(events, min_sessions=2), [])


def test_sampling_keeps_complete_sessions_and_is_deterministic_per_seed(spark):
    events = [event(n, session_id=n // 3) for n in range(9_000)]

    def collect_sample(rows, seed):
        return collect_sorted_rows(
            traces.sample_sessions(trace(spark, rows), 0.1, seed),
            "session_id",
            "event_id",
        )

    sampled_rows = collect_sample(events, seed=1)
    session_sizes = Counter(session_id for session_id, _ in sampled_rows)
    assert set(session_sizes.values()) == {3}
    assert abs(len(session_sizes) - 300) <= 50
    assert (
        collect_sample(events[::-1] * 2, seed=1)
        == sampled_rows
        != collect_sample(events, seed=2)
    )


def test_quantiles_are_observed_durations_within_rank_tolerance(
    spark, several_partitions
):
    rng = random.Random(7)
    durations = {1: rng.sample(range(10**7), 30_000), 2: [5], 3: [9, 1]}
    events = [
        event(duration, object_id=object_id, duration_us=duration)
        for object_id in durations
        for duration in durations[object_id]
    ]
    for object_id, call_count, *estimates, max_duration in collect_sorted_rows(
        sketches.compute_latency_quantiles(trace(spark, events + events[:500]))
    ):
        sorted_durations = sorted(durations[object_id])
        assert (call_count, max_duration) == (
            len(sorted_durations),
            sorted_durations[-1],
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            rank = sorted_durations.index(estimate) + 1
            assert (
                math.floor((quantile - 0.002) * call_count)
                <= rank
                <= math.ceil((quantile + 0.002) * call_count)
            )


def test_daily_sketches_merge_across_runs(spark, store):
    texts_by_day = {
        0: [f"call {n}" for n in range(20_000)],
        1: [f"CALL {n}" for n in range(10_000, 40_000)],
        3: ["", ""],
    }
    for day in (1, 0, 3, 1):
        events = [
            event(n, make_timestamp(day=day), text_data=text)
            for n, text in enumerate(texts_by_day[day])
        ]
        daily_sketches = summarize_daily_calls(
            store, trace(spark, events), database="app"
        )
    call_counts, daily_distinct, cumulative_distinct = zip(
        *(
            row[2:]
            for row in collect_sorted_rows(
                sketches.estimate_cumulative_distinct_calls(daily_sketches)
            )
        )
    )
    assert call_counts == (20_000, 30_000, 2)
    assert daily_distinct == pytest.approx((20_000, 30_000, 1), rel=0.03)
    assert cumulative_distinct == pytest.approx((20_000, 40_000, 40_001), rel=0.03)
    assert (
        max(len(sketch) for (sketch,) in collect_sorted_rows(daily_sketches, "sketch"))
        < 17_000
    )
