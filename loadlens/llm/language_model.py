"""Score texts with prediction by partial matching (PPM), using a word unigram model as a baseline.

Each byte is predicted from the longest preceding context in which it was seen. Every longer context incurs an escape,
and its bytes are excluded from the shorter contexts. Escape probabilities use method D, and a shorter context counts a
byte once per longer context in which it was novel (update exclusion). See Moffat, "Implementing the PPM Data
Compression Scheme" (1990), and Howard, "The Design and Analysis of Efficient Lossless Data Compression Systems" (1993).

A *gram* is a byte n-gram (a context plus the next byte) packed into one big-endian integer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.llm.batches import flatten_to_bytes
from loadlens.llm.corpus_counts import Lookup, count_keys, sum_over_keys
from loadlens.llm.words import EncodedWords, split_words, word_lists
from loadlens.storage.scratch import keeps_only_result, materialize

PPM_ORDER = 4
MAX_BROADCAST_NGRAMS = 1 << 20
MAX_BROADCAST_WORDS = 1 << 19
# Whitespace is normalized to single spaces, so a newline can safely mark the start and end of a text.
_TEXT_BOUNDARY = "\n"


def text_grams(texts: pa.Array, order: int) -> EncodedWords:
    """Return the n-gram ending at each byte of each text, including the end-of-text marker."""
    normalized = pc.binary_join(word_lists(texts), " ").fill_null("")
    data, offsets = flatten_to_bytes(
        pc.binary_join_element_wise(
            _TEXT_BOUNDARY * order, normalized, _TEXT_BOUNDARY, ""
        )
    )
    byte_windows = np.ndarray(
        len(data), ">i8", np.concatenate([np.zeros(7, np.uint8), data]), strides=(1,)
    )
    is_target = np.ones(len(data), bool)
    is_target[offsets[:-1, None] + np.arange(order)] = False
    grams = (byte_windows & ((1 << 8 * (order + 1)) - 1))[is_target]
    return EncodedWords.of(pa.array(grams), offsets - order * np.arange(len(offsets)))


def _last_bytes(gram_col: str, num_bytes: Column) -> Column:
    return F.col(gram_col) % F.call_function(
        "shiftleft", F.lit(1).cast("long"), 8 * num_bytes
    )


@dataclass(frozen=True)
class PpmModel:
    """A PPM context trie stored as one row per edge, which can be persisted and used to score other texts.

    Each row has the context ``depth``, the ``gram``, its ``count``, its ``log_p`` in that context, and the context's
    ``log_escape``: the log escape probability, adjusted for excluding its bytes from the next shorter context.
    """

    order: int
    trie: DataFrame

    def log_probabilities(self, grams: DataFrame) -> DataFrame:
        """Return each ``key`` (a full-length n-gram) with the log10 probability of its last byte as ``value``."""
        escapes = self.trie.select(
            "depth", F.shiftright("gram", 8).alias("context"), "log_escape"
        ).distinct()
        backoff_steps = (
            grams.select(
                "key", F.explode(F.sequence(F.lit(0), F.lit(self.order))).alias("depth")
            )
            .withColumn("gram", _last_bytes("key", F.col("depth") + 1))
            .withColumn("context", F.shiftright("gram", 8))
            .join(self.trie.select("depth", "gram", "log_p"), ["depth", "gram"], "left")
            .join(materialize(escapes), ["depth", "context"], "left")
        )
        is_seen = F.col("log_p").isNotNull()
        escape_log_p = F.sum(
            F.when(~is_seen, F.col("log_escape").cast("decimal(18,14)"))
        ).cast("double")
        match_log_p = F.coalesce(
            F.max_by("log_p", F.when(is_seen, F.col("depth"))), F.lit(-math.log10(256))
        )
        return backoff_steps.groupBy("key").agg(
            (F.coalesce(escape_log_p, F.lit(0.0)) + match_log_p).alias("value")
        )


@keeps_only_result
def _build_context_trie(docs: DataFrame, order: int) -> DataFrame:
    max_order_counts = count_keys(docs, partial(text_grams, order=order), "long").toDF(
        "gram", "count"
    )
    levels = [materialize(max_order_counts.withColumn("depth", F.lit(order)))]
    for depth in reversed(range(order)):
        lower_order_counts = (
            levels[-1]
            .groupBy(_last_bytes("gram", F.lit(depth + 1)).alias("gram"))
            .count()
        )
        levels.append(materialize(lower_order_counts.withColumn("depth", F.lit(depth))))

    # No key skew: a context has at most 256 edges, and an edge is the suffix of at most 256 edges one level deeper.
    by_context = Window.partitionBy("depth", F.shiftright("gram", 8))
    total = F.sum("count").over(by_context)
    prob_cols = {
        "p": (F.col("count") - 0.5) / total,
        "escape": 0.5 * F.count("*").over(by_context) / total,
        "total": total,
    }
    edges = materialize(reduce(DataFrame.unionByName, levels).withColumns(prob_cols))

    suffixes = edges.filter(F.col("depth") < order).select(
        F.col("depth") + 1, "gram", F.col("count") - 0.5, "total"
    )
    edges = edges.withColumn("suffix", _last_bytes("gram", F.col("depth")))
    edges = edges.join(
        suffixes.toDF("depth", "suffix", "suffix_count", "suffix_total"),
        ["depth", "suffix"],
        "left",
    )
    # The empty context backs off to a uniform distribution over all 256 bytes.
    edges = edges.fillna({"suffix_count": 1.0, "suffix_total": 256})
    remaining_mass = (
        F.col("suffix_total") - F.sum("suffix_count").over(by_context)
    ) / F.col("suffix_total")
    log_escape = F.log10(F.col("escape") / remaining_mass)
    return edges.select(
        "depth",
        "gram",
        "count",
        F.log10("p").alias("log_p"),
        log_escape.alias("log_escape"),
    )


def train_ppm(docs: DataFrame, order: int = PPM_ORDER) -> PpmModel:
    """Train an unpruned PPM model by counting every byte in its contexts of up to ``order`` bytes."""
    if not 0 <= order <= 6:
        raise ValueError("the order must be between 0 and 6")
    return PpmModel(order, _build_context_trie(docs, order))


@dataclass(frozen=True)
class UnigramModel:
    """A word unigram model. ``words`` holds each word (``key``) and its ``count``. End-of-text counts as a token."""

    words: DataFrame
    texts: int
    tokens: int
    distinct: int

    def log_probability(self, count: Column) -> Column:
        """Return the log10 probability with add-0.5 smoothing over the vocabulary plus one out-of-vocabulary token."""
        return F.log10((count + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))


def train_unigram(docs: DataFrame) -> UnigramModel:
    word_counts = materialize(count_keys(docs, split_words, "string"))
    num_texts = docs.count()
    vocab_size, num_words = word_counts.agg(F.count("*"), F.sum("count")).first()
    return UnigramModel(
        word_counts,
        num_texts,
        (num_words or 0) + num_texts,
        vocab_size + (num_texts > 0),
    )


@keeps_only_result
def score_texts(
    docs: DataFrame,
    ppm: PpmModel,
    unigram: UnigramModel,
    keep: Sequence[str] = ("doc_id",),
    broadcast_grams: int = MAX_BROADCAST_NGRAMS,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return the ``keep`` columns and each text's log10 probability: ``score`` (PPM) and ``base_score`` (unigram).

    Both models split a text into words, lowercase A-Z, and append an end-of-text marker. ``bits_per_byte`` is the PPM
    code length per byte, comparable across text lengths. ``n_tokens`` counts the words plus the end marker, ``n_known``
    counts those seen in training, and ``train_tokens`` is the token count of the training corpus.

    A null text is treated as empty, leaving only the end marker. Duplicate rows get the same score, and each counts in
    training. Ids do not affect scores. A model trained on an empty corpus gives all bytes equal probability.
    """
    grams = (
        ppm.trie.filter(F.col("depth") == ppm.order)
        .select("gram", "count", "log_p")
        .toDF("key", "count", "value")
    )
    words = unigram.words.withColumn("value", unigram.log_probability(F.col("count")))
    lookups = [
        Lookup(
            "bytes",
            partial(text_grams, order=ppm.order),
            grams,
            broadcast_grams,
            ppm.log_probabilities,
        ),
        Lookup("words", split_words, words, broadcast_words),
    ]
    sums = sum_over_keys(docs.select(F.struct(*keep).alias("kept"), "text"), lookups)

    oov_log_p = (F.col("words.keys") - F.col("words.found")) * unigram.log_probability(
        F.lit(0)
    )
    score_cols = {
        "n_tokens": F.col("words.keys") + 1,
        "n_known": F.col("words.found") + int(unigram.texts > 0),
        "train_tokens": F.lit(unigram.tokens).cast("long"),
        "base_score": F.col("words.sum")
        + oov_log_p
        + unigram.log_probability(F.lit(unigram.texts)),
        "score": F.col("bytes.sum"),
        "bits_per_byte": -math.log2(10) * F.col("bytes.sum") / F.col("bytes.keys"),
    }
    passthrough_cols = {name: F.col("kept")[name] for name in keep}
    return sums.select(
        *(col.alias(name) for name, col in (passthrough_cols | score_cols).items())
    )
