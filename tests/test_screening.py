import pytest

from loadlens.jobs.funnel import load_candidate_list, screen_source_folder
from loadlens.operators.candidates import parse_candidates
from loadlens.operators.screening import (
    exclude_by_name,
    screen_read_only,
    find_write_evidence,
)
from loadlens.storage.tracking import FUNNEL_TABLES
from tests.support import assert_rows_equal, make_df, collect_sorted_rows

WRITE_BODIES = [
    "update t",
    "DELETE FROM #t",
    "MERGE [t]",
    "-- update later",
    "SELECT LastUpdate FROM t",
]
WRITE_BODIES += ["Insert Into\xa0\tt"]
READ_ONLY_BODIES = [
    "",
    "SELECT 1",
    "UPDATE #t",
    "INSERT INTO @t",
    "INSERT t",
    "INSERT  INTO t",
    "TRUNCATE TABLE t",
    "UPDATE é",
]
READ_ONLY_BODIES += ["UPDATE\nt", "UPDATE \r t", "UPDATE\r\nt", "UPDATE[t]"]


def test_screen_read_only_excludes_sources_matching_write_pattern(spark):
    sources_df = make_df(
        spark, "body string", [(body,) for body in WRITE_BODIES + READ_ONLY_BODIES]
    )
    assert_rows_equal(
        screen_read_only(sources_df), [(body,) for body in READ_ONLY_BODIES]
    )


def test_detects_write_at_end_of_long_source(spark):
    assert_rows_equal(
        screen_read_only(
            make_df(spark, "body string", [("SELECT 1\n" * 200_000 + "DELETE t",)])
        ),
        [],
    )


def test_excludes_reports_by_case_insensitive_name(spark):
    sources_df = make_df(
        spark,
        "file_name string",
        [("a.USP_RPT_b.sql",), ("usp_rp.sql",), ("uspxrpt.sql",)],
    )
    assert_rows_equal(exclude_by_name(sources_df), [("usp_rp.sql",), ("uspxrpt.sql",)])


def test_write_evidence_counts_empty_lines_and_reports_first_matching_keyword(spark):
    sources_df = make_df(
        spark,
        "file_name string, body string",
        [("f", "a\r\n\r\r\n update #t; merge x; delete y \nb")],
    )
    assert_rows_equal(
        find_write_evidence(sources_df),
        [("f", 4, "MERGE", " update #t; merge x; delete y ")],
    )


def test_parse_candidates_splits_names_without_normalizing(spark):
    lines = ["p", "dbo.p", "s.p", "s.p.x", " s.P ", "s.", ".p", "", " \t", None]
    parsed_df = parse_candidates(
        make_df(spark, "line_text string", [(line,) for line in lines]), stage=3
    )
    expected = [
        ("", "p", 3),
        (" s", "P ", 3),
        ("dbo", "p", 3),
        ("s", "", 3),
        ("s", "p", 3),
    ]
    assert (
        collect_sorted_rows(parsed_df, "schema_name", "procedure_name", "stage")
        == expected
    )


def test_screened_source_folder_loads_as_stage_one_candidates(spark, store, tmp_path):
    (tmp_path / "sources").mkdir()
    for name, body in {
        "s.read.sql": "SELECT 1",
        "empty.sql": "",
        "write.sql": "DELETE t",
        "usp_rpt.sql": "",
    }.items():
        (tmp_path / "sources" / name).write_text(body, encoding="utf-16")
    screen_source_folder(spark, str(tmp_path / "sources"), str(tmp_path / "names"))
    candidates_df = load_candidate_list(store, str(tmp_path / "names"), 1)
    assert_rows_equal(
        candidates_df, [("s", "read", None, 1, None), ("dbo", "empty", None, 1, None)]
    )
    assert all(store[name].exists() for name in FUNNEL_TABLES)


def test_load_candidate_list_overwrites_only_target_stage(store, tmp_path):
    def load_stage(text, stage):
        path = tmp_path / f"list-{len(text)}.txt"
        path.write_text(text)
        return collect_sorted_rows(
            load_candidate_list(store, str(path), stage), "stage", "procedure_name"
        )

    assert load_stage("a\r\nb\n", 1) == [(1, "a"), (1, "b")]
    assert load_stage("a", 3) == [(1, "a"), (1, "b"), (3, "a")]
    assert load_stage("c\n", 1) == [(1, "c"), (3, "a")]
    assert load_stage("", 1) == [(3, "a")]


def test_output_path_and_stage_are_required(spark, store, tmp_path):
    with pytest.raises(ValueError, match="output_path"):
        screen_source_folder(spark, str(tmp_path), "")
    with pytest.raises(ValueError, match="stage"):
        load_candidate_list(store, str(tmp_path), None)
    assert not store.root.exists()
