from collections import Counter

import pytest

import corpus_pipeline
from loadlens.llm.queries import read_table
from loadlens.storage.scratch import materialize
from tests.llm.support import make_edge_case_documents, split_words
from tests.support import make_df, collect_sorted_rows


def test_each_stage_processes_previous_stage_output(spark, large_export):
    stage_dfs = [read_table(spark, large_export, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], large_export)))
    *document_dfs, pieces_df = stage_dfs
    assert all(df.dtypes == document_dfs[0].dtypes for df in document_dfs)
    raw, filtered, deduplicated, mixed = (
        collect_sorted_rows(df, "doc_id", "text") for df in document_dfs
    )
    assert set(raw) > set(filtered) > set(deduplicated) >= set(mixed)

    labels = dict(
        collect_sorted_rows(
            read_table(spark, large_export, "labels"), "doc_id", "toxic"
        )
    )
    dropped_by_label = Counter(
        labels.get(doc_id) for doc_id, _ in set(raw) - set(filtered)
    )
    assert dropped_by_label[1] > 0.9 * sum(labels.values())
    assert dropped_by_label[0] < 0.001 * (len(labels) - sum(labels.values()))
    assert len({text for _, text in deduplicated}) == len(deduplicated)
    word_counts = [
        sum(len(split_words(text)) for _, text in rows)
        for rows in (deduplicated, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.01)
    assert collect_sorted_rows(pieces_df.filter("start = 0"), "doc_id") == [
        row[:1] for row in mixed
    ]


@pytest.mark.parametrize("condition", ["true", "false"], ids=["odd", "empty"])
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, condition):
    make_edge_case_documents(spark).filter(condition).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(spark, "doc_id long, toxic int", [(4, 0), (None, None)]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    packed_doc_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id"
        )
    }
    assert packed_doc_ids == ({None, -7, 4, 5, 8, 9} if condition == "true" else set())
