import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loadlens.llm import queries, queries_sql
from loadlens.llm.language_model import score_texts, train_ppm, train_unigram
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    make_edge_case_documents,
    run_sql,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, make_df, collect_sorted_rows


class ReferencePpm:
    """Textbook PPM with escape method D. Processes one byte at a time, backing off from the longest context."""

    def __init__(self, texts, order):
        self.order = order
        self.seen = defaultdict(Counter)
        for contexts, byte in (step for text in texts for step in self.steps(text)):
            for context in contexts:
                self.seen[context][byte] += 1
                if self.seen[context][byte] > 1:
                    break

    def steps(self, text):
        data = b"\n" * self.order + b" ".join(split_words(text)) + b"\n"
        for pos in range(self.order, len(data)):
            yield [
                data[pos - depth : pos] for depth in range(self.order, -1, -1)
            ], data[pos]

    def probability(self, contexts, byte):
        remaining_mass, excluded = 1.0, set()
        for counts in filter(None, map(self.seen.get, contexts)):
            escape = len(counts) / 2
            total = escape + sum(
                count - 0.5
                for symbol, count in counts.items()
                if symbol not in excluded
            )
            if byte in counts:
                return remaining_mass * (counts[byte] - 0.5) / total
            remaining_mass, excluded = (
                remaining_mass * escape / total,
                excluded | counts.keys(),
            )
        return remaining_mass / (256 - len(excluded))

    def score(self, text):
        return math.fsum(
            math.log10(self.probability(*step)) for step in self.steps(text)
        )


@pytest.fixture(scope="module")
def odd_models(spark):
    return train_ppm(make_edge_case_documents(spark), order=3), train_unigram(
        make_edge_case_documents(spark)
    )


@pytest.mark.parametrize(
    "broadcast", [1 << 20, 40, 0], ids=["all_broadcast", "some_joined", "all_joined"]
)
def test_scores_match_reference_models(spark, odd_models, broadcast):
    rng = random.Random(1)
    training_texts = [text for _, text, _ in EDGE_CASE_DOCUMENTS]
    docs = EDGE_CASE_DOCUMENTS + [
        (100 + n, "".join(rng.choices("the samword12xQ明 ", k=n))) for n in range(60)
    ]
    ppm = ReferencePpm(training_texts, 3)
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), None]
    )
    total, expected = counts.total(), []
    for doc_id, text, *_ in docs:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        unigram_score = math.fsum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                unigram_score,
                ppm.score(text),
            )
        )
    df = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, docs))
    scores = score_texts(
        df, *odd_models, broadcast_grams=broadcast, broadcast_words=broadcast
    )
    assert_rows_equal(scores.drop("bits_per_byte"), expected)


def test_probabilities_sum_to_one_for_each_context(spark, odd_models):
    contexts = [b"the", b"xhe", b"qqe", b"qqq", b"\n\n\n"]
    ngrams = make_df(
        spark,
        "key long",
        [(int.from_bytes(c) << 8 | byte,) for c in contexts for byte in range(256)],
    )
    sums = (
        odd_models[0]
        .log_probabilities(ngrams)
        .groupBy(F.shiftright("key", 8))
        .agg(F.sum(F.pow(10.0, "value")))
    )
    assert_rows_equal(sums, [(int.from_bytes(context), 1.0) for context in contexts])


def test_training_and_scoring_handle_empty_input(spark):
    empty_df = make_df(spark, DOCUMENT_SCHEMA)
    models = train_ppm(empty_df, order=1), train_unigram(empty_df)
    scores = score_texts(make_df(spark, DOCUMENT_SCHEMA, [(1, "ab")]), *models)
    assert_rows_equal(scores, [(1, 2, 0, 0, 0.0, -3 * math.log10(256), 8.0)])
    assert score_texts(empty_df, *models).isEmpty()


def test_corpus_has_expected_holdout_split_and_scores(spark, sample_export):
    scores = queries.language_model_scores(spark, sample_export).toArrow()
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 1)
        for doc_id, held_out in collect_sorted_rows(scores, "doc_id", "held_out")
    )
    expected = run_sql(
        sample_export,
        queries_sql.UNIGRAM_SCORES,
        folds=scores.select(["doc_id", "held_out"]),
    )
    assert_rows_equal(
        scores.select(expected.column_names), collect_sorted_rows(expected)
    )
    held_out_bits = sorted(
        bits
        for held_out, bits in collect_sorted_rows(scores, "held_out", "bits_per_byte")
        if held_out
    )
    assert held_out_bits[len(held_out_bits) // 2] < 3
