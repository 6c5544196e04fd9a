from collections import Counter
from xml.etree import ElementTree

import pytest

from loadlens.jobs.traces import export_request_logs, export_trace
from loadlens.operators.repetition import compute_request_repetition
from loadlens.operators.request_logs import extract_requests, parse_request_logs
from loadlens.queries import documents, funnel, funnel_sql, traces_sql, usage_sql
from loadlens.sources.files import list_files
from loadlens.sources.folders import scan_xml_documents
from tests.support import (
    assert_rows_equal,
    event,
    make_df,
    collect_sorted_rows,
    run_sql,
)
from tests.xml_models import parse_requests


@pytest.fixture(scope="module")
def requests(each_export):
    return parse_requests(each_export)


def match_requests_by_name(
    requests, export, names_sql=f"SELECT procedure_name {funnel_sql.STAGE_3}"
):
    """Map each procedure name to the (file, lowercased request text) pairs whose command contains it."""
    return {
        name: [
            (file, request_text.lower())
            for file, _, command, request_text in requests
            if name in (command or "")
        ]
        for (name,) in collect_sorted_rows(run_sql(export, names_sql))
        if name
    }


def test_extracts_command_and_request_text_from_xml_edge_cases(spark):
    expected_by_log = {
        "<R>\n <CMD> a<![CDATA[<b]]>&amp;&#67; </CMD>\n <P x='no'>1</P><!--no--></R>": [
            (" a<b&C ", " a<b&C 1")
        ],
        "<R><CMD> <!--x-->a<!--y-->b<I>c</I></CMD>d</R>": [("a", "abcd")],
        "<R><CMD/><CMD><I>x</I></CMD><S><CMD>\xa0</CMD></S></R>": [
            (None, "x\xa0"),
            (None, "x\xa0"),
            ("\xa0", "\xa0"),
        ],
        "<CMD><CMD>in</CMD>out</CMD>": [("out", "inout"), ("in", "inout")],
        "<R xmlns:n='u'><n:CMD>a</n:CMD><cmd>b</cmd><CMD xmlns='u'>c</CMD></R>": [],
        "<!DOCTYPE R [<!ENTITY e 'own'>]><R><CMD>&e;</CMD></R>": [("own", "own")],
        "<R>" * 5_000 + "<CMD>deep</CMD>" + "</R>" * 5_000: [("deep", "deep")],
    }
    files = make_df(
        spark,
        "request_files",
        [(f"{n}.Rml", text) for n, text in enumerate(expected_by_log)],
    )
    expected = [
        (f"{n}.Rml", request_no, *texts)
        for n, log_requests in enumerate(expected_by_log.values())
        for request_no, texts in enumerate(log_requests, 1)
    ]
    assert_rows_equal(extract_requests(files).drop("identity"), expected)


def test_truncated_log_yields_no_requests_and_reports_parse_error(spark):
    # The malformed logs are synthetic test data.
    logs = [
        ("cut.rml", "<R><CMD>a</CMD><CM"),
        ("empty.bece", ""),
        ("other.xml", "<"),
        ("good.rml", "<CMD>b</CMD>"),
    ]
    files = make_df(spark, "request_files", logs)
    assert_rows_equal(
        extract_requests(files).drop("identity"), [("good.rml", 1, "b", "b")]
    )
    malformed = parse_request_logs(files).filter("xml_error IS NOT NULL")
    assert collect_sorted_rows(malformed, "file_name") == [
        ("cut.rml",),
        ("empty.bece",),
    ]


def test_external_entities_are_not_fetched(spark, tmp_path):
    (tmp_path / "outside.txt").write_text("outside")
    log = f"<!DOCTYPE R [<!ENTITY e SYSTEM '{(tmp_path / 'outside.txt').as_uri()}'>]><R><CMD>a&e;b</CMD></R>"
    requests = extract_requests(make_df(spark, "request_files", [("a.rml", log)]))
    assert_rows_equal(requests.drop("identity"), [("a.rml", 1, "ab", "ab")])


def test_counts_requests_in_large_flat_log(spark):
    log = (
        "<LOG>"
        + "".join(f"<CMD>exec usp_Get @id = {n}</CMD>" for n in range(20_000))
        + "</LOG>"
    )
    requests = extract_requests(make_df(spark, "request_files", [("flat.rml", log)]))
    assert_rows_equal(
        compute_request_repetition(
            requests, make_df(spark, "procedure_name string", [("Get",)])
        ),
        [("Get", 20_000, 1)],
    )


def test_large_log_is_streamed_and_yields_no_requests_if_truncated(spark, tmp_path):
    texts = [f"exec usp_Get '{'é' * 500}{n}'" for n in range(3_000)]
    events = [event(n, event_class=11, text_data=text) for n, text in enumerate(texts)]
    export_request_logs(make_df(spark, "trace_events", events), str(tmp_path))
    # The truncated copy is synthetic test data.
    (tmp_path / "cut.rml").write_bytes(
        (tmp_path / "requests-00000000.rml").read_bytes()[:-5]
    )
    parsed = parse_request_logs(list_files(spark, str(tmp_path))).toArrow()
    expected = [
        (None, None, None),
        *((n, text, text) for n, text in enumerate(texts, 1)),
    ]
    assert (
        collect_sorted_rows(parsed, "request_no", "command_text", "request_text")
        == expected
    )


def test_name_matching_is_case_sensitive_and_deduplication_ignores_case(spark):
    commands = ["Get a", "Get A", "GetAll Get", "get b"]
    files = make_df(
        spark,
        "request_files",
        [(f"{n}.rml", f"<CMD>{text}</CMD>") for n, text in enumerate(commands)],
    )
    names = make_df(spark, "procedure_name string", [("Get",), ("GetAll",), ("Put",)])
    assert_rows_equal(
        compute_request_repetition(extract_requests(files), names),
        [("Get", 3, 2), ("GetAll", 1, 1), ("Put", 0, 0)],
    )


def test_extracted_requests_match_reference(spark, each_export, requests):
    assert_rows_equal(documents.extract_requests(spark, each_export), requests)


def test_request_repetition_matches_reference(spark, each_export, requests):
    requests_by_name = match_requests_by_name(requests, each_export)
    counts = [
        (name, len(matches), len({text for _, text in matches}))
        for name, matches in requests_by_name.items()
    ]
    assert_rows_equal(documents.catalog_request_repetition(spark, each_export), counts)
    report = funnel.finalist_cache_report(spark, each_export).toArrow()
    assert set(
        collect_sorted_rows(
            report, "procedure_name", "total_requests", "unique_requests"
        )
    ) == set(counts)
    costs = run_sql(each_export, usage_sql.FINALIST_COSTS_AND_WRITES)
    assert collect_sorted_rows(report, *costs.column_names) == collect_sorted_rows(
        costs
    )


def test_top_repeated_requests_match_reference(spark, each_export, requests):
    expected = []
    for name, matches in match_requests_by_name(requests, each_export).items():
        request_counts, file_counts = Counter(text for _, text in matches), Counter(
            text for _, text in set(matches)
        )
        top_texts = sorted(
            (text for text in request_counts if request_counts[text] > 1),
            key=lambda text: (-request_counts[text], text),
        )[:10]
        expected += [
            (name, rank, text, request_counts[text], file_counts[text])
            for rank, text in enumerate(top_texts, 1)
        ]
    assert_rows_equal(documents.top_repeated_requests(spark, each_export), expected)


def test_estimated_repetition_is_within_tolerance(spark, each_export, requests):
    requests_by_name = match_requests_by_name(
        requests,
        each_export,
        "SELECT object_name FROM catalog_objects WHERE object_type = 'P'",
    )
    estimates = collect_sorted_rows(
        documents.approx_request_repetition(spark, each_export)
    )
    assert [row[:2] for row in estimates] == sorted(
        (name, len(matches)) for name, matches in requests_by_name.items()
    )
    for name, _, estimate in estimates:
        assert estimate == pytest.approx(
            len({text for _, text in requests_by_name[name]}), rel=0.03
        )


def test_traced_calls_round_trip_through_exported_logs(spark, each_export):
    calls_sql = f"FROM ({traces_sql.CAPTURE_FINALIST_TRACE}) WHERE event_class = 11 AND text_data <> ''"
    expected = collect_sorted_rows(
        run_sql(each_export, calls_sql), "event_id", "session_id", "text_data"
    )
    assert_rows_equal(
        documents.export_trace_requests(spark, each_export).drop("file_name"), expected
    )


def test_log_export_handles_special_chars_keeps_sessions_together_and_overwrites(
    spark, tmp_path
):
    def export_and_parse(texts, **options):
        events = [
            event(-n, event_class=11, session_id=n % 7, text_data=text)
            for n, text in enumerate(texts)
        ]
        export_request_logs(
            make_df(spark, "trace_events", events), str(tmp_path), **options
        )
        return [ElementTree.parse(file).getroot() for file in tmp_path.glob("*.rml")]

    (tmp_path / "notes.md").write_text("mine")
    logs = export_and_parse(["call"] * 40, log_bytes=500)
    assert len(logs) > 1
    for session_id in map(str, range(7)):
        event_ids_per_log = [
            [int(r.get("event_id")) for r in log if r.get("session_id") == session_id]
            for log in logs
        ]
        assert [event_ids for event_ids in event_ids_per_log if event_ids] == [
            sorted(-n for n in range(int(session_id), 40, 7))
        ]

    special_chars = " <a> & 'b' \"c\" ]]> %s é😀\r\n\t\x85 "
    export_and_parse([special_chars, "x\x00\x0by\U0000ffff", "\x01 \n", "", None])
    assert collect_sorted_rows(
        extract_requests(scan_xml_documents(spark, str(tmp_path))), "command_text"
    ) == [(special_chars,), ("xy",)]
    assert not any(map(len, export_and_parse([])))
    assert [path.name for path in tmp_path.iterdir() if path.suffix != ".rml"] == [
        "notes.md"
    ]


def test_trace_export_writes_plain_parquet_and_overwrites_previous_run(spark, tmp_path):
    for event_ids in ([1, 2], [3], []):
        trace = make_df(spark, "trace_events", map(event, event_ids))
        export_trace(trace, str(tmp_path))
        assert_rows_equal(spark.read.parquet(str(tmp_path)), collect_sorted_rows(trace))
