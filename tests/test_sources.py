import codecs

import pytest
from pyspark.sql import functions as F

from loadlens.jobs.ingest import ingest_telemetry, track_page_life
from loadlens.queries import documents, funnel, streams
from loadlens.sources import files as raw_files
from loadlens.sources.folders import (
    validate_xml_folders,
    scan_folder,
    scan_name_list,
    scan_procedure_sources,
    scan_stage_lists,
    write_files,
    write_name_list,
)
from loadlens.sources.landed import scan_catalog, scan_telemetry
from loadlens.storage.location import HadoopPath
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    make_df,
    make_index_snapshot,
    make_page_life_snapshot,
    collect_sorted_rows,
    write_table,
)

TEXT = "SELECT 'é明😀'\r\nFROM t\rWHERE 1 = 1\n"
FILE_CHUNK_SCHEMA = "file_name string, position int, content binary"


def test_scan_procedure_sources_handles_special_file_names_and_encodings(
    spark, tmp_path
):
    folder = tmp_path / "my [sources é"
    files = {
        "plain.sql": TEXT.encode(),
        "_marked.v2.sql": TEXT.encode("utf-8-sig"),
        ".little": codecs.BOM_UTF16_LE + TEXT.encode("utf-16-le"),
        "big [1]: 100%.gz": codecs.BOM_UTF16_BE + TEXT.encode("utf-16-be"),
        "empty": b"",
        "broken.sql": b"a\xffb",
        "retired/old.sql": b"x",
    }
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    expected = [
        ("plain.sql", "plain", TEXT),
        ("_marked.v2.sql", "_marked.v2", TEXT),
        (".little", "", TEXT),
        ("big [1]: 100%.gz", "big [1]: 100%", TEXT),
        ("empty", "empty", ""),
        ("broken.sql", "broken", "a\N{REPLACEMENT CHARACTER}b"),
    ]
    assert_rows_equal(scan_procedure_sources(spark, str(folder)), expected)


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    assert_rows_equal(scan_folder(spark, str(tmp_path)), [])
    with pytest.raises(FileNotFoundError):
        scan_folder(spark, str(tmp_path / "absent"))


def test_validate_xml_folders_reports_result_per_file(spark, tmp_path):
    plan_xml = '<?xml version="1.0" encoding="utf-16"?><p:Plan xmlns:p="u">😀</p:Plan>'
    files = {
        "logs/a.RML": "<A/>",
        "logs/b.bece": "<A>",
        "logs/c.rml": "",
        "logs/d.rml.tmp": "<A/>",
        "plans/e": plan_xml,
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode("utf-16"))
    expected = [
        ("request", "a.RML", 4, True, "A"),
        ("request", "b.bece", 3, False, None),
        ("request", "c.rml", 0, False, None),
        ("plan", "e", len(plan_xml), True, "Plan"),
    ]
    assert_rows_equal(
        validate_xml_folders(
            spark, str(tmp_path / "logs"), str(tmp_path / "plans")
        ).drop("xml_error"),
        expected,
    )


def test_export_supports_raw_files_instead_of_tables(spark, tmp_path):
    files = {
        "procedure_files/usp_Get.sql": "SELECT 1".encode("utf-16"),
        "candidate_lines/stage=3/finalists.txt": b"dbo.usp_Get\r\n",
        "request_files/a.bece": "<CMD>exec usp_Get</CMD>".encode("utf-16"),
        "plan_files/a.sqlplan": "<ShowPlanXML><RelOp NodeId='7'/></ShowPlanXML>".encode(
            "utf-8-sig"
        ),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_bytes(content)
    assert_rows_equal(
        funnel.screen_read_only_procedures(spark, str(tmp_path)),
        [("usp_Get.sql", "usp_Get")],
    )
    assert_rows_equal(
        documents.catalog_request_repetition(spark, str(tmp_path)), [("usp_Get", 1, 1)]
    )
    assert_rows_equal(
        streams.stream_request_repetition(spark, str(tmp_path)), [("usp_Get", 1, 1)]
    )
    assert collect_sorted_rows(
        documents.plan_leaf_operators(spark, str(tmp_path)), "node_id"
    ) == [(7,)]


def test_write_files_concatenates_chunks_in_order(spark, tmp_path):
    write_files(
        make_df(
            spark,
            FILE_CHUNK_SCHEMA,
            [("a", 2, b"2"), ("sub/b", 0, b""), ("a", 1, b"1")],
        ),
        str(tmp_path),
    )
    assert sorted(str(path.relative_to(tmp_path)) for path in tmp_path.rglob("*")) == [
        "a",
        "sub",
        "sub/b",
    ]
    assert (tmp_path / "a").read_bytes() == b"12"
    with pytest.raises(FileExistsError):
        write_files(make_df(spark, FILE_CHUNK_SCHEMA, [("a", 0, b"")]), str(tmp_path))


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="outside the output folder"):
        write_files(
            make_df(spark, FILE_CHUNK_SCHEMA, [("../a", 0, b"")]), str(tmp_path / "out")
        )


@pytest.mark.parametrize(
    "given, written", [("_stage1.txt", "_stage1.txt"), ("", "names.txt")]
)
def test_write_name_list_overwrites_single_file_even_with_empty_input(
    spark, tmp_path, given, written
):
    (tmp_path / "notes.md").write_text("mine")
    for names in (["a", "a", "é.b "], ["c"], []):
        write_name_list(
            make_df(spark, "base_name string", zip(names)), str(tmp_path / given)
        )
        assert (tmp_path / written).read_text().splitlines() == names
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        written: "",
        "notes.md": "mine",
    }


def test_name_list_scans_handle_special_file_names_and_encodings(spark, tmp_path):
    text = "a\r\né\r\rc\r"
    folder = tmp_path / "stage=1"
    files = {
        "_x.txt": text.encode(),
        ".x": text.encode("utf-16"),
        "x": codecs.BOM_UTF16_BE + text.encode("utf-16-be"),
    }
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(content)
        assert_rows_equal(
            scan_name_list(spark, str(folder / name)), [("a",), ("é",), ("",), ("c",)]
        )
    (tmp_path / "stage=2").mkdir()
    assert_rows_equal(
        scan_stage_lists(spark, str(tmp_path))
        .groupBy("stage")
        .agg(F.count("line_text")),
        [(1, 12), (2, 0)],
    )


def test_scan_name_list_reads_spark_output_folder(spark, tmp_path):
    make_df(spark, "name string", [("a",)]).write.text(str(tmp_path / "list"))
    assert_rows_equal(scan_name_list(spark, str(tmp_path / "list")), [("a",)])


def test_file_listing_is_paginated_materialized_and_balanced_by_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(raw_files, "PAGE_FILES", 7)
    file_sizes = {f"file-{n}": 2_000_000 if n % 5 == 0 else n for n in range(20)}
    for name, size in file_sizes.items():
        (tmp_path / name).write_bytes(bytes(size))
    assert_rows_equal(
        raw_files.list_remote_folder(HadoopPath(spark, str(tmp_path))).drop(
            "folder_uri"
        ),
        file_sizes.items(),
    )
    listing_df = raw_files.list_files(spark, str(tmp_path))
    (tmp_path / "later").touch()
    assert_rows_equal(listing_df.drop("folder_uri"), file_sizes.items())
    partition_counts_df = listing_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("size") > 100).alias("large")
    )
    assert collect_sorted_rows(partition_counts_df, "large") == [(1,)] * 4


def test_unknown_telemetry_kind_and_missing_columns_raise_descriptive_errors(
    spark, tmp_path
):
    path = write_table(tmp_path / "t.parquet", "index_snapshots", [])
    with pytest.raises(ValueError, match="unknown kind of telemetry 'disk'"):
        scan_telemetry(spark, path, "disk")
    with pytest.raises(ValueError, match="lacks .* referenced_id"):
        scan_catalog(spark, path, "dependencies")


def test_scan_telemetry_discovers_partition_columns(spark, tmp_path):
    path = str(tmp_path / "_landed" / "polls")
    make_df(
        spark, "index_snapshots", [make_index_snapshot(1, make_timestamp(), 1)]
    ).write.parquet(path, partitionBy="database_name")
    assert collect_sorted_rows(
        scan_telemetry(spark, path, "index"), "object_id", "database_name"
    ) == [(1, "app")]


def test_scan_telemetry_filters_by_database(spark, tmp_path):
    snapshots = [
        make_index_snapshot(1, make_timestamp(), 1),
        make_index_snapshot(2, make_timestamp(), 1, database_name="App"),
    ]
    path = write_table(tmp_path / "t.parquet", "index_snapshots", snapshots)
    assert collect_sorted_rows(
        scan_telemetry(spark, path, "index", "app"), "object_id"
    ) == [(1,)]


def test_ingest_stores_and_quarantines_each_row_once(store, tmp_path):
    valid = make_index_snapshot(1, make_timestamp(), None)
    negative_counter = make_index_snapshot(2, make_timestamp(), 1, user_scans=-1)
    future_seek = make_index_snapshot(
        3, make_timestamp(), 1, last_user_seek=make_timestamp(1)
    )
    other_database = make_index_snapshot(4, make_timestamp(), -1, database_name="other")
    snapshots = [
        valid,
        valid,
        negative_counter,
        negative_counter,
        future_seek,
        other_database,
        other_database,
        make_index_snapshot(1, make_timestamp(day=1), 2),
    ]
    path = write_table(tmp_path / "t.parquet", "index_snapshots", snapshots)
    for _ in range(2):
        summary_df = ingest_telemetry(store, path, "index", database="app")
    assert_rows_equal(
        summary_df,
        [
            ("index", make_timestamp().date(), 7, 2, 2, 2, 1),
            ("index", make_timestamp(day=1).date(), 1, 0, 0, 0, 1),
        ],
    )
    assert collect_sorted_rows(
        store["index_history"].read(), "object_id", "poll_ts"
    ) == [(1, make_timestamp()), (1, make_timestamp(day=1))]
    assert store["index_history"].partitions() == ["2025-02-03", "2025-02-04"]
    reasons = collect_sorted_rows(
        store["index_quarantine"].read(), "object_id", "reason"
    )
    assert reasons == [
        (2, "user_scans is negative"),
        (3, "last_user_seek is after poll_ts"),
    ]


def test_track_page_life_keeps_one_sample_per_counter_and_poll_and_is_idempotent(
    spark, store
):
    samples = [
        *[make_page_life_snapshot(make_timestamp(), 7)] * 2,
        make_page_life_snapshot(make_timestamp(), 7, object_name="MANAGER"),
        make_page_life_snapshot(make_timestamp(1), None),
    ]
    for _ in range(2):
        history_df = track_page_life(
            store, make_df(spark, "counter_snapshots", samples)
        )
    assert_rows_equal(
        history_df,
        [
            ("srv-app", make_timestamp(), 7),
            ("srv-app", make_timestamp(), 7),
            ("srv-app", make_timestamp(1), None),
        ],
    )
