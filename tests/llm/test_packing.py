import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from loadlens.llm import queries
from loadlens.llm.hilbert import hilbert_keys
from loadlens.llm.packing import pack_documents
from loadlens.llm.tokenizer import tokenizer_path
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    make_edge_case_documents,
)
from tests.support import make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_path(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer):
    reference_tokenizer = Tokenizer.from_file(tokenizer)
    return lambda text: (
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        1,
    )


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packed_pieces_cover_documents_and_sequences_contiguously(
    spark, sample_export, ids_of, several_partitions
):
    texts = collect_sorted_rows(
        queries.read_table(spark, sample_export, "documents"), "doc_id", "text"
    )
    tokens_by_doc = {doc_id: ids_of(text) for doc_id, text in texts}
    packed_counts = Counter()
    position = 0
    for piece in sorted(
        queries.packed_pieces(spark, sample_export).collect(),
        key=lambda p: (p.sequence_id, p.offset),
    ):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(position, 2048)
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert 0 < piece.length <= 2048 - piece.offset
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], "<u4")
        )
        packed_counts[piece.doc_id] += piece.length
        position += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer, ids_of):
    packing = pack_documents(
        make_edge_case_documents(spark), tokenizer, sequence_length=1_000, end_id=1
    )
    sequences = {row.sequence_id: row for row in packing.sequences(pad_id=-1).collect()}
    documents = []
    for piece in sorted(
        packing.pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    ):
        sequence = sequences[piece.sequence_id]
        assert piece.offset in sequence.starts
        prefix_ids = documents.pop()[1] if piece.start else ()
        documents.append(
            (
                piece.doc_id,
                (
                    *prefix_ids,
                    *sequence.input_ids[piece.offset : piece.offset + piece.length],
                ),
            )
        )
    assert Counter(documents) == Counter(
        (doc_id, ids_of(text)) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    )
    assert (piece.doc_id, piece.copy) == (4, 1)
    assert sequence.input_ids[piece.offset + piece.length :] == [-1] * (
        1_000 - piece.offset - piece.length
    )


def test_empty_input_returns_no_sequences(spark, tokenizer):
    assert (
        pack_documents(make_df(spark, DOCUMENT_SCHEMA), tokenizer, 8, 1)
        .sequences(0)
        .isEmpty()
    )


def test_packing_clusters_documents_by_topic(spark, tokenizer):
    rng = random.Random(1)
    topics = [
        "cat dog horse sheep goat",
        "stock bond price market bank",
        "rain snow wind cloud storm",
    ]
    topics += ["red blue green pink"]
    docs = [(n, " ".join(rng.choices(topics[n % 4].split(), k=80))) for n in range(200)]
    first_pieces = pack_documents(
        make_df(spark, DOCUMENT_SCHEMA, docs), tokenizer, 256, 1
    ).pieces.filter("start = 0")
    topic_order = [
        doc_id % 4
        for *_, doc_id in collect_sorted_rows(
            first_pieces, "sequence_id", "offset", "doc_id"
        )
    ]
    assert sum(a != b for a, b in itertools.pairwise(topic_order)) < 20
