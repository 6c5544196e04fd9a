import random
import re

import pytest
from pyspark.sql import functions as F

from loadlens.llm import queries, queries_sql
from loadlens.llm.bloom_cascade import BloomCascade
from loadlens.llm.url_filter import RULES_PER_PASS, classify_urls
from tests.llm.support import run_sql, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, collect_sorted_rows

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"
RESULT_COLUMNS = ["url", "host", "path", "rule", "verdict"]


def test_url_verdicts_match_sql_without_join_or_shuffle(spark, sample_export, capsys):
    verdicts_df = queries.url_verdicts(spark, sample_export)
    assert_rows_equal(
        verdicts_df,
        collect_sorted_rows(run_sql(sample_export, queries_sql.URL_VERDICTS)),
    )
    verdicts_df.explain()
    assert not re.search("Join|Exchange|Python", capsys.readouterr().out)


def test_multilevel_bloom_cascade_is_exact_for_known_keys(spark):
    universe = spark.range(3_000).select("id", F.col("id").cast("string").alias("key"))
    cascade = BloomCascade.build(
        universe.filter("id % 3 = 0"), universe, least_hashes=3
    )
    assert len(cascade.levels) > 3
    assert universe.filter(
        cascade.contains(F.col("key")) != (F.col("id") % 3 == 0)
    ).isEmpty()


def test_classifies_edge_case_urls(spark):
    long_host = "a." * 20_000 + "org"
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        *[
            (
                "HTTP://M.Example.ORG/es/x?y://z",
                "m.example.org",
                "/es/x",
                "example.org/es/",
                "block",
            )
        ]
        * 2,
        ("x://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        (
            "x://example.org/en/10#/",
            "example.org",
            "/en/10",
            "example.org/en/1",
            "block",
        ),
        ("x://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("x://example.org?/es/", "example.org", "", None, "allow"),
        ("x://É.com/de/😀\n", "É.com", "/de/😀\n", "com/de/", "block"),
        ("x://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        (":///de/", "", "/de/", None, "allow"),
        (f"x://{long_host}/", long_host, "/", "org/", "allow"),
    ]
    pages = with_conflicting_columns(
        make_df(spark, PAGES, [(None, row[0]) for row in expected])
    )
    assert_rows_equal(
        classify_urls(pages, spark.sql(queries.URL_RULES)).select(RESULT_COLUMNS),
        expected,
    )


def test_handles_empty_input_and_invalid_rules(spark):
    assert classify_urls(make_df(spark, PAGES), spark.sql(queries.URL_RULES)).isEmpty()
    invalid_rules = make_df(
        spark, RULES, [(None, "/", "allow"), ("a", "x", "allow"), ("a", "/", None)]
    )
    verdicts_df = classify_urls(
        make_df(spark, PAGES, [(1, "x://a/")]), invalid_rules, default="block"
    )
    assert collect_sorted_rows(verdicts_df, "rule", "verdict") == [(None, "block")]


@pytest.mark.parametrize(
    "rules_per_pass", [RULES_PER_PASS, 40], ids=["one_pass", "several_passes"]
)
def test_longest_matching_rule_takes_precedence(spark, rules_per_pass):
    rng = random.Random(1)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/yy"], k=rng.randint(0, 3)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(70)
    ]
    expected = []
    for host, path in (random_host_and_path() for _ in range(400)):
        matches = [
            (h, p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        matches = [(len(h + p), len(h), verdict, h + p) for h, p, verdict in matches]
        *_, verdict, rule = max(matches, default=("allow", None))
        expected.append((f"x://{host}{path}", host, path, rule, verdict))
    pages = make_df(spark, PAGES, [(1, row[0]) for row in expected])
    assert_rows_equal(
        classify_urls(
            pages, make_df(spark, RULES, rules), rules_per_pass=rules_per_pass
        ).select(RESULT_COLUMNS),
        expected,
    )
