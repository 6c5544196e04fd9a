import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from loadlens.llm import queries
from loadlens.llm.minhash import LshBanding, shingle_sets
from loadlens.llm.near_duplicates import (
    BLOCK_DOCUMENTS,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    find_connected_components,
    make_edge_case_documents,
    split_words,
)
from tests.support import assert_rows_equal, make_df, collect_sorted_rows


def brute_force_near_duplicates(docs, threshold):
    doc_words = [split_words(text) for _, text, *_ in docs]
    shingles = [
        {hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, bool(words)))}
        for words in doc_words
    ]

    def is_similar(a, b):
        overlap = len(a & b) if 2 * min(len(a), len(b)) > max(len(a), len(b)) else 0
        return overlap and Fraction(overlap, len(a) + len(b) - overlap) >= Fraction(
            threshold
        )

    indices = range(len(docs))
    components = find_connected_components(
        indices,
        (
            pair
            for pair in itertools.combinations(indices, 2)
            if is_similar(*(shingles[n] for n in pair))
        ),
    )
    min_doc_ids = [
        min({docs[member][0] for member in components[n]} - {None}, default=None)
        for n in indices
    ]
    return [
        (docs[n][0], len(shingles[n]), min_doc_ids[n], docs[n][0] == min_doc_ids[n])
        for n in indices
    ]


def generate_near_duplicate_documents():
    """Generate near-threshold copies, a chain of edits, texts sharing a passage, and a pair with Jaccard exactly 0.85."""
    rng = random.Random(1)

    def random_words(count):
        return [f"w{rng.randrange(10**6)}" for _ in range(count)]

    def mutate(text, num_edits):
        positions = rng.sample(range(len(text)), num_edits)
        return [
            rng.choice(["x", "y"]) if position in positions else word
            for position, word in enumerate(text)
        ]

    original = random_words(120)
    passage = random_words(60)
    boundary_text = random_words(104)
    texts = [original, *(mutate(original, rng.randint(0, 4)) for _ in range(120))]
    texts += itertools.accumulate(
        range(40), lambda text, _: mutate(text, 1), initial=random_words(100)
    )
    texts += [passage + random_words(rng.randint(2, 30)) for _ in range(60)]
    texts += [boundary_text, boundary_text[:89], boundary_text[16:]]
    rng.shuffle(texts)
    return [(n, " ".join(text)) for n, text in enumerate(texts)]


@pytest.mark.parametrize(
    "block_documents", [BLOCK_DOCUMENTS, 16], ids=["whole_groups", "split_groups"]
)
def test_near_duplicate_classes_match_brute_force(
    spark, block_documents, several_partitions
):
    docs = generate_near_duplicate_documents()
    classes = near_duplicate_classes(
        make_df(spark, DOCUMENT_SCHEMA, docs), 0.85, block_documents=block_documents
    )
    assert_rows_equal(classes.drop("digest"), brute_force_near_duplicates(docs, "0.85"))


def test_text_duplicates_query_matches_brute_force(spark, sample_export):
    docs = collect_sorted_rows(
        queries.read_table(spark, sample_export, "documents"), "doc_id", "text"
    )
    assert_rows_equal(
        queries.text_duplicates(spark, sample_export),
        brute_force_near_duplicates(docs, "0.85"),
    )


def test_near_duplicate_classes_handle_edge_cases(spark):
    classes = near_duplicate_classes(make_edge_case_documents(spark))
    assert_rows_equal(
        classes.drop("digest"), brute_force_near_duplicates(EDGE_CASE_DOCUMENTS, "0.8")
    )


def test_deduplication_keeps_one_unmodified_row_per_class(spark):
    deduplicated_df = drop_near_duplicates(make_edge_case_documents(spark))
    assert deduplicated_df.columns == make_edge_case_documents(spark).columns
    expected = [doc for n, doc in enumerate(EDGE_CASE_DOCUMENTS) if n not in (4, 5, 7)]
    assert_rows_equal(deduplicated_df.select("doc_id", "text", "source"), expected)


def test_empty_input_returns_no_classes(spark):
    assert near_duplicate_classes(make_df(spark, DOCUMENT_SCHEMA)).isEmpty()


def test_half_key_collision_rate_matches_lsh_probability():
    texts = [
        " ".join(f"{pair}-{n}" for n in range(start, start + 90))
        for pair in range(500)
        for start in (0, 10)
    ]
    half_keys = LshBanding(width=10, rows=4).half_keys(
        *shingle_sets(pa.array(texts), 1)
    )
    assert np.mean(half_keys[::2] == half_keys[1::2]) == pytest.approx(0.8**4, abs=0.02)
