"""Word shingling and MinHash signatures for tensored LSH banding.

Standard banding computes independent minhashes for every hash table. Here a signature has two collections of half keys,
and each pair in their cross product keys one table, giving ``width ** 2`` tables for the cost of ``width`` full keys.
See Christiani, "Fast Locality-Sensitive Hashing Frameworks for Approximate Near Neighbor Search" (2019).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from loadlens.llm.batches import lengths_to_offsets, owners
from loadlens.llm.hashing import GOLDEN_RATIO_64, mix64
from loadlens.llm.words import split_words


@dataclass(frozen=True)
class LshBanding:
    """LSH banding parameters: two collections of ``width`` half keys, each built from ``rows`` minhashes."""

    width: int
    rows: int = 4

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> LshBanding:
        """Return the narrowest banding whose false negative rate at ``threshold`` is at most ``miss_rate``."""
        rows = 4 if threshold >= 0.7 else 2
        half_key_miss_prob = max(1 - threshold**rows, miss_rate / 2)
        return cls(
            math.ceil(math.log(miss_rate / 2) / math.log(half_key_miss_prob)), rows
        )

    def half_keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of ``2 * width`` half keys per shingle set. Keys for empty sets are not meaningful."""
        non_empty = np.flatnonzero(np.diff(offsets))
        keys = np.tile(mix64(np.arange(2 * self.width)), (len(offsets) - 1, 1))
        # Shingles are already hashed, so multiplying by an odd number is a sufficient permutation.
        multipliers = (mix64(np.arange(2 * self.width * self.rows)) >> 32).astype(
            np.uint32
        ) | 1
        hashes = (shingles >> 32).astype(np.uint32)
        permuted = np.empty_like(hashes)
        starts = offsets[non_empty]
        for row in multipliers.reshape(self.rows, -1) if len(non_empty) else ():
            minhashes = [
                np.minimum.reduceat(np.multiply(hashes, mult, out=permuted), starts)
                for mult in row
            ]
            keys[non_empty] = mix64(keys[non_empty] + np.stack(minhashes, axis=1))
        return keys.view(np.int64)


def shingle_sets(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated 64-bit shingle hashes as one flat array, with per-text offsets.

    A text shorter than ``words_per_shingle`` yields one shingle of all its words. A text with no words yields none.
    """
    words = split_words(texts)
    vocab = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )

    # Zero-pad each text so that windows never cross into the next text and short texts still fill one window.
    text_idx = owners(words.offsets)
    lengths = np.diff(words.offsets)
    pad_len = words_per_shingle - 1
    padded = np.zeros(len(text_idx) + pad_len * len(texts), np.uint64)
    padded[np.arange(len(text_idx)) + pad_len * text_idx] = word_hashes[words.index]

    offsets = lengths_to_offsets(np.maximum(lengths - pad_len, np.minimum(lengths, 1)))
    shifts = words.offsets[:-1] + pad_len * np.arange(len(texts)) - offsets[:-1]
    starts = np.arange(offsets[-1]) + np.repeat(shifts, np.diff(offsets))
    shingles = np.zeros(len(starts), np.uint64)
    for position in range(words_per_shingle):
        shingles = (shingles ^ shingles >> 29) * GOLDEN_RATIO_64 + padded[
            starts + position
        ]
    shingles = mix64(shingles)

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]].view(np.int64), lengths_to_offsets(is_first)[offsets]
