import random
import statistics

import pytest
from pyspark.sql import functions as F

from loadlens.distributed.intervals import overlap_join
from loadlens.distributed.joins import salted_join
from loadlens.distributed.ranking import exact_median, with_rank
from loadlens.distributed.substrings import MAX_BROADCAST_BYTES, SubstringMatcher
from loadlens.distributed.timeline import (
    Timeline,
    highest,
    lowest,
    nearest_non_null,
    total,
)
from tests.support import assert_rows_equal, make_df

pytestmark = pytest.mark.usefixtures("several_partitions")


def generate_skewed_rows(values):
    rng = random.Random(5)
    return [
        (rng.choice([0, 0, 0, 1, 2, 3]), step, rng.choice(values))
        for step in rng.sample(range(-200, 600), 300)
    ]


@pytest.mark.parametrize("direction", ["before", "after"])
def test_timeline_aggregates_match_per_key_scan(spark, direction):
    rows = generate_skewed_rows([None] * 6 + [-3, 0, 5, 8, 2**40])
    aggregate = getattr(
        Timeline(["key"], ["step"], F.floor(F.col("step") / 20)), direction
    )
    measures = {
        "high": highest("value"),
        "low": lowest("value"),
        "sum": total("value"),
        "near": nearest_non_null("value"),
    }

    def compute_expected_aggregates(key, step):
        sign = 1 if direction == "after" else -1
        window_rows = sorted(
            (abs(s - step), v)
            for k, s, v in rows
            if k == key and v is not None and (s - step) * sign > 0
        )
        values = [value for _, value in window_rows]
        return (
            (max(values), min(values), sum(values), values[0])
            if values
            else (None,) * 4
        )

    result = aggregate(
        make_df(spark, "key int, step int, value long", rows), **measures
    )
    assert_rows_equal(
        result, [(*row, *compute_expected_aggregates(*row[:2])) for row in rows]
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_ranks_are_consecutive_across_partitions(spark, by):
    rows = generate_skewed_rows([0, 0, 0, 0, 1, 2])

    def compute_rank_and_group_size(row):
        group_rows = sorted(
            (r for r in rows if not by or r[0] == row[0]), key=lambda r: (-r[2], r[1])
        )
        return group_rows.index(row) + 1, len(group_rows)

    result = with_rank(
        make_df(spark, "key int, step int, value long", rows),
        [F.desc("value"), "step"],
        by,
    )
    assert_rows_equal(
        result, [(*row, *compute_rank_and_group_size(row)) for row in rows]
    )


def test_ranking_empty_input_returns_no_rows(spark):
    assert_rows_equal(with_rank(make_df(spark, "value long"), ["value"]), [])


def test_medians_are_exact(spark):
    rows = [
        (key, value)
        for key, _, value in generate_skewed_rows(
            [-9, 0, 1, 7, *range(10**9, 10**9 + 9)]
        )
    ]
    rows += [(4, 5), (5, 1), (5, 1_000_000), (6, 2), (6, 2), (7, -1), (7, 0)]
    groups = {key: [value for k, value in rows if k == key] for key, _ in rows}
    result = exact_median(make_df(spark, "key int, amount long", rows), "key", "amount")
    assert_rows_equal(
        result,
        [
            (key, statistics.median(values), len(values))
            for key, values in groups.items()
        ],
    )


def test_salted_join_matches_inner_join(spark):
    left = [(n % 3, n) for n in range(12)]
    right = [(min(n % 9, 3), n) for n in range(40)] + [(1, 1), (2, None)]
    result = salted_join(
        make_df(spark, "key int, a int", left),
        make_df(spark, "key int, b int", right),
        ["key"],
        2,
    )
    assert_rows_equal(
        result,
        [
            (left_key, a, b)
            for left_key, a in left
            for right_key, b in right
            if left_key == right_key
        ],
    )


@pytest.mark.parametrize("limit", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "join"])
def test_substring_matching_is_exact_with_broadcast_and_join(spark, limit):
    names = [
        "Get",
        "GetAll",
        "Get",
        "q",
        "%_",
        "a.b",
        "a(\\E",
        "明細😀",
        "x\ny",
        "",
        None,
    ]
    names += ["usp_Orders_GetByKey", "usp_Orders_GetByKeys", "usp_Orders_Put"]
    texts = [
        "GetAll GetAll",
        "get",
        "",
        None,
        "axb",
        "50%_",
        "😀明細😀",
        "x\ny",
        "get",
        "Get",
    ]
    texts += ["exec usp_Orders_GetByKey 1"]
    texts += [
        "z" * 20_000 + "usp_Orders_GetByKeys",
        "usp_Orders_G rders_GetByKey",
        "usp_Orders_Pu",
        "a(\\E",
        "q",
    ]
    matcher = SubstringMatcher(
        make_df(spark, "name string", [(name,) for name in names]), limit
    )
    expected = [
        (n, text, sorted({x for x in names if x and x in (text or "")}))
        for n, text in enumerate(texts)
    ]
    texts_df = make_df(spark, "n int, text string", enumerate(texts))
    assert_rows_equal(
        matcher.find(texts_df, "text"), [row for row in expected if row[2]]
    )
    assert_rows_equal(
        matcher.containing(texts_df, "text"), [row[:2] for row in expected if row[2]]
    )


def test_substring_matching_supports_streams_above_broadcast_limit(spark, tmp_path):
    texts_df = make_df(
        spark, "text string", [("usp_Orders_GetByKeys usp_Orders_GetByKey",), ("none",)]
    )
    texts_df.write.parquet(f"{tmp_path}/in")
    matcher = SubstringMatcher(
        make_df(
            spark,
            "name string",
            [("Get",), ("usp_Orders_GetByKey",), ("usp_Orders_Put",)],
        ),
        0,
    )
    matches = matcher.each_match(
        spark.readStream.schema("text string").parquet(f"{tmp_path}/in"), "text"
    )
    writer = matches.writeStream.option(
        "checkpointLocation", f"{tmp_path}/progress"
    ).trigger(availableNow=True)
    writer.start(f"{tmp_path}/out").awaitTermination()
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out").select("name"),
        [("Get",), ("usp_Orders_GetByKey",)],
    )


def test_overlap_join_finds_each_overlapping_pair_once(spark):
    rng = random.Random(2)
    starts = [rng.randrange(-300, 300) for _ in range(160)]
    intervals = [
        (start, start + rng.choice([-1, 0, 1, 2, 4, 5, 16, 17, 60, 900]))
        for start in starts
    ]
    left, right = intervals[:80], intervals[80:]
    left_df = make_df(spark, "a long, b long", left)
    right_df = make_df(spark, "c long, d long", right)
    result = overlap_join(left_df, ("a", "b"), right_df, ("c", "d"))
    pairs = [(a, b, c, d, min(b, d) - max(a, c)) for a, b in left for c, d in right]
    assert_rows_equal(result, [pair for pair in pairs if pair[-1] > 0])


def test_empty_name_list_returns_no_matches(spark):
    matcher = SubstringMatcher(make_df(spark, "name string"))
    texts_df = make_df(spark, "text string", [("a",)])
    assert_rows_equal(matcher.find(texts_df, "text"), [])
    assert_rows_equal(matcher.containing(texts_df, "text"), [])
