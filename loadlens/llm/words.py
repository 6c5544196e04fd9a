"""Split a batch of texts into dictionary-encoded words, so expensive operations run once per distinct word."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadlens.llm.batches import flatten_to_bytes, lengths_to_offsets

MAX_CACHE_BYTES = 48 << 20


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. The words of text ``t`` are ``distinct[index[offsets[t]:offsets[t + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> EncodedWords:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each distinct word."""
        return np.bincount(self.index, minlength=len(self.distinct))


def word_lists(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters and split each text on ASCII whitespace. Texts with no words yield null."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def split_words(texts: pa.Array) -> EncodedWords:
    lists = word_lists(texts)
    return EncodedWords.of(
        lists.flatten(),
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
    )


class MemoCache(dict):
    """A memoizing dict that computes missing values and clears itself when full."""

    def __init__(self, compute: Callable, capacity: int) -> None:
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= self._capacity:
            self.clear()
        self[key] = value = self._compute(key)
        return value


class WordCache:
    """A size-bounded LRU cache that applies a word-to-bytes function to an array of words.

    When full, it evicts the least recently used words. Cache misses are computed in sorted order, so the function
    can reuse its work on the previous word.
    """

    def __init__(
        self, compute: Callable[[str], bytes], capacity: int = MAX_CACHE_BYTES
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._words = self._results = pa.array([], pa.large_binary())
        self._idle_calls = np.empty(0, np.int32)

    def __call__(self, words: pa.Array) -> pa.Array:
        # Look up the cached words in the input, because the input's smaller hash table fits in the CPU cache.
        words = words.cast(pa.large_binary())
        input_positions = pc.index_in(self._words, words)
        hits = np.flatnonzero(input_positions.is_valid().to_numpy(zero_copy_only=False))
        cache_indices = np.full(len(words), -1)
        cache_indices[input_positions.drop_null().to_numpy()] = hits
        self._idle_calls += 1
        self._idle_calls[hits] = 0

        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(words.take(misses)).to_numpy()]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        results = self._results.take(cache_indices)
        if self._words.nbytes + self._results.nbytes > self._capacity:
            self._forget_idle_words()
        return results

    def _learn(self, words: pa.Array) -> None:
        results = [
            self._compute(word.decode(errors="replace"))
            for word in words.to_numpy(zero_copy_only=False)
        ]
        self._words = pa.concat_arrays([self._words, words])
        self._results = pa.concat_arrays(
            [self._results, pa.array(results, pa.large_binary())]
        )
        self._idle_calls = np.pad(self._idle_calls, (0, len(words)))

    def _forget_idle_words(self) -> None:
        entry_bytes = (
            np.diff(
                flatten_to_bytes(self._words)[1] + flatten_to_bytes(self._results)[1]
            )
            + 16
        )
        recency_order = np.argsort(self._idle_calls, kind="stable")
        retained_indices = recency_order[
            np.cumsum(entry_bytes[recency_order]) <= 0.8 * self._capacity
        ]
        self._words, self._results = self._words.take(
            retained_indices
        ), self._results.take(retained_indices)
        self._idle_calls = self._idle_calls[retained_indices]
