"""Toxicity scoring that also detects obfuscated abusive words.

Texts are deobfuscated, then scored with a noisy-OR model: each *cue* word in a text makes it toxic with a learned
probability. A few words can therefore determine the prediction, regardless of text length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.llm.batches import (
    to_list_array,
    owners,
    segment_sums,
    broadcast_with_code,
    iter_slices,
    with_text_columns,
)
from loadlens.llm.deobfuscation import Deobfuscator, count_char_ngrams
from loadlens.llm.minhash import LshBanding, shingle_sets
from loadlens.llm.words import split_words
from loadlens.storage.scratch import materialize, scratch_scope

MAX_EXAMPLES = 20_000
MAX_CUES = 4096
# Minimum precision and log-likelihood ratio for a candidate cue. The odds of passing by chance are about exp(-evidence).
MIN_PRECISION = 0.75
MIN_EVIDENCE = 7.0
# Pseudo-count of clean texts added to every cue, which shrinks cues that are already explained by others.
CLEAN_PRIOR = 2.0
# Stop early: abusive words tend to co-occur, so at convergence each would be too weak to flag a text on its own.
TRAINING_ROUNDS = 2


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity model.

    ``cues`` maps each word to the probability that it makes a text toxic. ``leak`` is the probability that a text
    without cues is toxic.
    """

    restorer: Broadcast[Deobfuscator]
    cues: dict[str, float]
    leak: float


def _extract_cues(
    texts: pa.Array, vocab: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, a flat array of each text's distinct cue ids, and each text's offset into that array.

    ``vocab`` defaults to all distinct words in ``texts``.
    """
    words = split_words(texts)
    vocab = words.distinct if vocab is None else vocab
    cue_ids = pc.index_in(words.distinct, vocab).fill_null(-1).to_numpy()[words.index]
    pairs = np.sort((owners(words.offsets) << 32 | cue_ids)[cue_ids >= 0])
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return (
        vocab,
        pairs & 0xFFFFFFFF,
        np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)),
    )


def _build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    deobfuscator: Broadcast[Deobfuscator],
    limit: int,
) -> DataFrame:
    """Sample up to ``limit`` deobfuscated texts with ``toxic`` and a ``weight`` that downweights near-duplicates."""
    doc_labels = labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sample = (
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(materialize(sample)), "doc_id"
    )
    texts = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))

    def deobfuscate_and_hash(batch: pa.Array) -> list:
        deobfuscated = deobfuscator.value(batch)
        lsh_keys = LshBanding(width=6).half_keys(*shingle_sets(deobfuscated, 3))
        return [
            deobfuscated,
            to_list_array(
                lsh_keys.ravel(), np.arange(len(batch) + 1) * lsh_keys.shape[1]
            ),
        ]

    deobfuscated = materialize(
        with_text_columns(texts, deobfuscate_and_hash, "text string, marks array<long>")
    )
    doc_buckets = deobfuscated.select("doc_id", F.explode("marks").alias("mark"))
    bucket_sizes = doc_buckets.withColumn(
        "alike", F.count("*").over(Window.partitionBy("mark"))
    )
    weights = materialize(
        bucket_sizes.groupBy("doc_id").agg((1 / F.max("alike")).alias("weight"))
    )
    return deobfuscated.join(F.broadcast(weights), "doc_id").select(
        "doc_id", "text", "toxic", "weight"
    )


def _select_candidate_cues(examples: DataFrame) -> list[str]:
    def count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[rows]
            for full_batch in batches
            for rows in iter_slices(full_batch["text"])
        ):
            cues, cue_ids, offsets = _extract_cues(batch["text"].cast(pa.string()))
            weights, is_toxic = (
                np.asarray(batch[name])[owners(offsets)] for name in ("weight", "toxic")
            )
            sums = (
                np.bincount(cue_ids, values, len(cues)).astype(float)
                for values in (weights, weights * is_toxic)
            )
            yield pa.record_batch([cues, *sums], names=["cue", "texts", "toxic"])

    total_weight, toxic_weight = examples.agg(
        F.sum("weight"), F.sum(F.when(F.col("toxic"), F.col("weight")))
    ).first()
    base_rate = ((toxic_weight or 0) + 0.5) / ((total_weight or 0) + 1)
    counts = examples.mapInArrow(
        count_cues, "cue string, texts double, toxic double"
    ).groupBy("cue")
    counts = counts.agg(
        *(F.round(F.sum(name), 6).alias(name) for name in ("texts", "toxic"))
    )

    text_count = F.col("texts")
    toxic_count = F.col("toxic")
    outcomes = (toxic_count, base_rate), (text_count - toxic_count, 1 - base_rate)
    evidence = sum(
        F.coalesce(
            observed * F.log(F.try_divide(observed, text_count * rate)), F.lit(0.0)
        )
        for observed, rate in outcomes
    )
    candidates = counts.filter(
        (toxic_count >= max(MIN_PRECISION, base_rate) * text_count)
        & (evidence >= MIN_EVIDENCE)
    )
    return [
        row.cue
        for row in candidates.orderBy(evidence.desc(), "cue").limit(MAX_CUES).collect()
    ]


def _clean_probabilities(
    cue_probs: np.ndarray, leak: float, cue_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return (1 - leak) * np.exp(segment_sums(np.log1p(-cue_probs)[cue_ids], offsets))


def _fit_noisy_or(examples: DataFrame, cues: list[str]) -> tuple[np.ndarray, float]:
    """Fit the cue and leak probabilities with expectation maximization.

    Each toxic label is attributed to the text's cues according to how likely each is to have caused it.
    """
    vocab = pa.array(cues, pa.string())
    features = with_text_columns(
        examples,
        lambda texts: [to_list_array(*_extract_cues(texts, vocab)[1:])],
        "cues array<smallint>",
    )
    features = (
        features.select("doc_id", "toxic", "weight", "cues").toArrow().sort_by("doc_id")
    )
    cue_lists = features["cues"].combine_chunks()
    weights = features["weight"].to_numpy()
    is_toxic = features["toxic"].to_numpy()
    cue_ids = cue_lists.flatten().to_numpy()
    offsets = np.append(0, np.cumsum(cue_lists.value_lengths().to_numpy()))
    text_indices = owners(offsets)

    smoothed_counts = (
        np.bincount(cue_ids, weights[text_indices], len(cues)) + CLEAN_PRIOR
    )
    cue_probs, leak = np.full(len(cues), 0.5), 0.01
    for _ in range(TRAINING_ROUNDS):
        posterior_scale = (
            weights
            * is_toxic
            / (1 - _clean_probabilities(cue_probs, leak, cue_ids, offsets))
        )
        cue_probs = (
            cue_probs
            * np.bincount(cue_ids, posterior_scale[text_indices], len(cues))
            / smoothed_counts
        )
        leak = (leak * posterior_scale.sum() + 0.01) / (weights.sum() + CLEAN_PRIOR)
    return cue_probs, float(leak)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train the deobfuscator on all ``docs``, and the cues on at most ``max_examples`` of them, sampled by id hash.

    ``labels`` has ``doc_id`` and ``toxic``. Null labels and null ids are ignored. Examples are deduplicated by id: an
    id is toxic if any of its labels is, and its last text in sort order is used. Without toxic examples, the model
    predicts nothing as toxic.
    """
    deobfuscator = broadcast_with_code(
        docs.sparkSession, Deobfuscator(count_char_ngrams(docs))
    )
    with scratch_scope():
        examples = _build_training_examples(docs, labels, deobfuscator, max_examples)
        cues = _select_candidate_cues(examples)
        cue_probs, leak = _fit_noisy_or(examples, cues)
    return ToxicityModel(deobfuscator, dict(zip(cues, cue_probs.tolist())), leak)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep_restored: bool = False
) -> DataFrame:
    """Add ``score`` (the toxicity probability), ``predicted`` (1 if ``score >= 0.5``) and the matched ``cues``.

    ``keep_restored`` also adds the deobfuscated text as ``restored``. Scoring uses only the text, reads it in full and
    needs no shuffle. Null or empty text gets the leak probability. All rows are kept, and duplicates score the same.
    """
    deobfuscator, leak = model.restorer, model.leak
    vocab = pa.array(model.cues, pa.string())
    cue_probs = np.array(list(model.cues.values()))

    def score_batch(texts: pa.Array) -> list:
        deobfuscated = deobfuscator.value(texts)
        _, cue_ids, offsets = _extract_cues(deobfuscated, vocab)
        scores = 1 - _clean_probabilities(cue_probs, leak, cue_ids, offsets)
        return [
            scores,
            scores >= 0.5,
            to_list_array(vocab.take(cue_ids), offsets),
            pc.ascii_rtrim_whitespace(deobfuscated),
        ]

    schema = "score double, predicted int, cues array<string>"
    return with_text_columns(
        docs, score_batch, f"{schema}, restored string" if keep_restored else schema
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, leaving the remaining rows unchanged."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter("predicted = 0").select("row.*")
