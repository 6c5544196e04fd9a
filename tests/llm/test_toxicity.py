"""Tests for toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import itertools
import random
import zlib

import numpy as np
import pytest

from loadlens.llm import queries
from loadlens.llm.deobfuscation import Deobfuscator, count_char_ngrams, build_lattice
from loadlens.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_edge_case_documents,
)
from tests.support import assert_rows_equal, make_df, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ["idiot", "stupid", "loser", "moron", "fool"]
NON_TOXIC_WORDS = "you are a the good book about green trees will look at studio idea close more food so all letter".split()


def generate_labelled_texts():
    rng = random.Random(1)
    for n in range(400):
        words = rng.choices(NON_TOXIC_WORDS, k=rng.randint(8, 40)) + rng.sample(
            TOXIC_WORDS, 2 * (n % 5 == 0)
        )
        yield n, " ".join(rng.sample(words, len(words))), int(n % 5 == 0)


@pytest.fixture(scope="module")
def docs(spark):
    return make_df(
        spark, DOCUMENT_SCHEMA, [row[:2] for row in generate_labelled_texts()]
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    """Train with 30 duplicates of one toxic text, whose non-toxic words must not be learned as toxicity cues."""
    duplicates = [
        (1_000 + n, "zebra quartz idiot walnut moron piano") for n in range(30)
    ]
    labels = [(n, toxic) for n, _, toxic in generate_labelled_texts()] + [
        (n, 1) for n, _ in duplicates
    ]
    labels += [(None, 1), (1, None), (5, 0)]
    return train_toxicity(
        docs.union(make_df(spark, DOCUMENT_SCHEMA, duplicates)),
        make_df(spark, LABEL_SCHEMA, labels),
        max_examples=350,
    )


@pytest.fixture(scope="module")
def restorer(docs):
    return Deobfuscator(count_char_ngrams(docs))


def test_obfuscated_insults_are_restored_and_flagged(spark, model):
    toxic = {
        "You 1d10t!": "you idiot",
        "so s t u p i d, you are": "so stupid you are",
        "a m.o.r.o.n": "a moron",
        "a l o s e r": "a loser",
        "L00000$ER": "loser",
        "fooooool": "fool",
        "f00l": "fool",
        "id*ot": "idiot",
        "stu\N{ZERO WIDTH SPACE}pid": "stupid",
        "ｍｏｒｏｎ": "moron",
    }
    non_toxic = {
        "A good book, 2025.": "a good book",
        "green-trees!!!": "green trees",
        "zebra walnut": "zebra walnut",
    }
    scored_df = score_toxicity(
        make_df(spark, "text string", zip(toxic | non_toxic)), model, keep_restored=True
    )
    expected = [
        (text, restored, int(text in toxic))
        for text, restored in (toxic | non_toxic).items()
    ]
    assert_rows_equal(scored_df.select("text", "restored", "predicted"), expected)


def test_viterbi_finds_minimum_cost_path(restorer):
    rng = random.Random(2)
    for chunk in ("t" + "".join(rng.choices("stuo01$.l", k=5)) for _ in range(100)):
        costs = {}
        for path in itertools.product(*build_lattice(chunk)):
            text = "".join(part for part, _ in path)
            cost = (
                sum(obfuscation_cost for _, obfuscation_cost in path)
                + restorer.spell(" ", text)[1]
            )
            costs[tuple(text.split())] = min(
                cost, costs.get(tuple(text.split()), np.inf)
            )
        assert costs[tuple(restorer.decode(chunk).split())] == pytest.approx(
            min(costs.values())
        )


def test_flags_insult_at_end_of_long_text(spark, model):
    scored_df = score_toxicity(
        make_df(spark, DOCUMENT_SCHEMA, [(1, LONG_TEXT), (2, LONG_TEXT + " m0r0n")]),
        model,
    )
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [(1, 0), (2, 1)]


def test_edge_case_documents_are_scored_and_retained(spark, model):
    scored_df = score_toxicity(make_edge_case_documents(spark), model).select(
        "doc_id", "score"
    )
    assert_rows_equal(
        scored_df, [(doc_id, model.leak) for doc_id, *_ in EDGE_CASE_DOCUMENTS]
    )
    assert_rows_equal(
        drop_toxic(make_edge_case_documents(spark), model),
        collect_sorted_rows(make_edge_case_documents(spark)),
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 1), (2, 0), (4, 0), (5, 0), (8, 0), (9, 0)]],
    ids=["none", "odd"],
)
def test_training_handles_edge_cases_and_empty_labels(spark, labels):
    model = train_toxicity(
        make_edge_case_documents(spark), make_df(spark, LABEL_SCHEMA, labels)
    )
    assert not model.cues
    assert 0 < model.leak < 0.5


def test_recall_and_false_positive_rate_on_held_out_documents(spark, large_export):
    """Perfect recall is not achievable: some documents labelled toxic are junk text with no abusive words."""
    labels = queries.read_table(spark, large_export, "labels")
    rows = queries.toxicity_scores(spark, large_export).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    positive_rates = [
        np.mean([row.predicted for row in rows if row.held_out and row.toxic == label])
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.01
    assert positive_rates[1] > 0.88
