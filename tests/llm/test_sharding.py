import zlib
from collections import Counter, defaultdict

import pytest

from loadlens.llm import queries
from loadlens.llm.sharding import (
    SlotMapStore,
    rebalance,
    assign_shards,
    shard_documents,
    write_shards,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    make_edge_case_documents,
)
from tests.support import assert_rows_equal, make_df, collect_sorted_rows


@pytest.fixture
def maps(spark, tmp_path):
    return SlotMapStore(spark, str(tmp_path / "maps"))


def assert_contiguous_positions(shard_positions):
    by_shard = defaultdict(list)
    for shard, position in sorted(shard_positions):
        by_shard[shard].append(position)
    assert all(
        positions == list(range(len(positions))) for positions in by_shard.values()
    )


def compute_shard_bytes(slot_map, slot_bytes):
    assignments = list(zip(slot_bytes, slot_map.owners))
    return [
        sum(size for size, owner in assignments if owner == shard)
        for shard in range(slot_map.shards)
    ]


def test_document_shards_are_balanced_without_python_udfs(spark, sample_export, capsys):
    sharded_df = queries.document_shards(spark, sample_export)
    rows = collect_sorted_rows(sharded_df, "shard", "slot", "size")
    shard_sizes = Counter()
    for shard, _, size in rows:
        shard_sizes[shard] += size
    assert sorted(shard_sizes) == list(range(24))
    assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())
    assert_contiguous_positions(row[:2] for row in rows)
    sharded_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_edge_case_documents_are_sharded_and_written(spark, maps, tmp_path):
    sharded_df = shard_documents(
        make_edge_case_documents(spark), maps, shards=3, slots=64
    )
    contents = [
        (doc_id, (text or "").encode()) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal(
        sharded_df.select("doc_id", "size", "text_crc32"),
        [(i, len(c) + 8, zlib.crc32(c)) for i, c in contents],
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_contiguous_positions(collect_sorted_rows(written_df, "shard", "position"))
    assert collect_sorted_rows(written_df, "doc_id", "shard") == collect_sorted_rows(
        assign_shards(make_edge_case_documents(spark), maps.latest()), "doc_id", "shard"
    )


def test_empty_input_returns_no_rows(spark, maps):
    assert shard_documents(make_df(spark, DOCUMENT_SCHEMA), maps, shards=3).isEmpty()


def test_slot_map_is_versioned_only_on_change_and_duplicates_do_not_skew(spark, maps):
    docs = make_df(spark, DOCUMENT_SCHEMA, [(n, "one text") for n in range(3_000)])
    for num_shards in (4, 4, 5):
        counts = Counter(
            collect_sorted_rows(
                shard_documents(docs, maps, num_shards, slots=512), "shard"
            )
        ).values()
        assert max(counts) - min(counts) <= 10
    latest_map = maps.latest()
    assert latest_map.version == 2
    assert {
        latest_map.owners[slot] for slot in latest_map.moved_slots(maps.read(1))
    } == {4}


def test_rebalancing_moves_few_slots():
    initial_bytes = [100 + slot % 13 for slot in range(1_000)]
    initial_map = rebalance(None, initial_bytes, 10)
    skewed_bytes = [
        size * (2 if initial_map.owners[slot] == 3 else 1)
        for slot, size in enumerate(initial_bytes)
    ]
    rebalanced_map = rebalance(initial_map, skewed_bytes, 10)
    assert max(compute_shard_bytes(rebalanced_map, skewed_bytes)) < 1.02 * min(
        compute_shard_bytes(rebalanced_map, skewed_bytes)
    )
    assert len(rebalanced_map.moved_slots(initial_map)) < 60
    scaled_down_map = rebalance(initial_map, initial_bytes, 9)
    assert {
        initial_map.owners[slot] for slot in scaled_down_map.moved_slots(initial_map)
    } == {9}
