"""Restore words obfuscated with homoglyphs (1d10t), spacing (i d i o t) or repeated characters (idiooot).

Each chunk of text is expanded into a lattice of candidate spellings. A candidate's cost is the cost of the obfuscation
plus the cost of the decoded text under a character language model trained on the corpus. The Viterbi algorithm finds
the lowest-cost path. Costs are negative natural log probabilities.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from functools import cached_property
from sys import intern

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    to_list_array,
    lengths_to_offsets,
)
from loadlens.llm.columns import null_to_empty
from loadlens.llm.corpus_counts import partial_counts
from loadlens.llm.hashing import GOLDEN_RATIO_64
from loadlens.llm.words import MemoCache, WordCache, split_words

# Maps each digit or symbol to the letters it commonly replaces.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
}
HOMOGLYPH_COST = 2.0
JOIN_COST = 2.0
ELONGATION_COST = 1.0
# Doubled letters are common in unobfuscated words, whereas digits or symbols between letters are rare.
DOUBLING_COST = 7.0
SYMBOL_IN_WORD_COST = 4.0
# Candidate (decoded length, cost) pairs for a character run of length 1, 2, and 3 or more.
_REPEAT_COSTS = (
    [(1, 0.0)],
    [(2, 0.0), (1, DOUBLING_COST)],
    [(3, 0.0), (2, ELONGATION_COST), (1, ELONGATION_COST)],
)

# Maximum number of contexts kept by the beam search. Only strings of mostly digits and symbols exceed it.
BEAM_WIDTH = 16

CONTEXT_LENGTH = 4
TABLE_BITS = 21
_SMOOTHING = 4.0
_NGRAM_CACHE_SIZE = 1 << 19

_LETTER = r"\p{L}\p{M}"
_ENCLOSING_PUNCTUATION = "()\"'.,;:!?"
_LETTER_RE = regex.compile(rf"[{_LETTER}]")
_LAST_LETTER_RE = regex.compile(rf"(?r)[{_LETTER}]")
_PLAIN_WORD_RE = regex.compile(rf"((?:([{_LETTER}])(?!\2))+)[.,;:?]?")
# Matches letters with no consecutive repeats, a run of one letter or homoglyph, or a run of any other characters.
_HOMOGLYPH_CHARS = regex.escape("".join(HOMOGLYPHS))
_CHAR_RUN_RE = regex.compile(
    rf"((?:([{_LETTER}])(?!\2))+)|([{_LETTER}{_HOMOGLYPH_CHARS}])\3*|[^{_LETTER}{_HOMOGLYPH_CHARS}]+"
)

type Readings = list[tuple[str, float]]


def _extend_hash(suffix_hash, codepoint):
    """Return the hash of a string after prepending one character. Accepts scalars or arrays."""
    return (suffix_hash + codepoint) * GOLDEN_RATIO_64 & 0xFFFFFFFFFFFFFFFF


def _add_ngram_counts(
    counts: np.ndarray, words: pa.Array, word_counts: np.ndarray
) -> None:
    """Add each word's character n-grams and their contexts to ``counts``. Non-letters are word boundaries."""
    padded = pc.binary_join_element_wise(pc.utf8_lower(words), " ", "")
    codepoints = np.frombuffer(
        flatten_to_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_map = np.full(codepoints.max(initial=0) + 1, ord(" "), np.uint64)
    letters = [
        code
        for code in np.flatnonzero(np.bincount(codepoints))
        if _LETTER_RE.match(chr(code))
    ]
    char_map[letters] = letters
    codepoints, weights = char_map[codepoints], np.repeat(
        word_counts, pc.utf8_length(padded).to_numpy()
    )

    weights *= (codepoints != ord(" ")) | (np.roll(codepoints, 1) != ord(" "))
    gram_hashes = _extend_hash(0, codepoints)
    context_hashes = np.full(len(codepoints), GOLDEN_RATIO_64, np.uint64)
    for length in range(CONTEXT_LENGTH + 1):
        for hashes in (gram_hashes, context_hashes):
            np.add.at(counts, (hashes >> 64 - TABLE_BITS).view(np.int64), weights)
        if length:
            weights *= codepoints != ord(" ")
        codepoints = np.roll(codepoints, 1)
        gram_hashes = _extend_hash(gram_hashes, codepoints)
        context_hashes = _extend_hash(context_hashes, codepoints)


def count_char_ngrams(docs: DataFrame) -> np.ndarray:
    """Build the corpus character language model: n-gram counts hashed into a fixed-size table."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << TABLE_BITS, np.int64)
        for words in partial_counts(batches, split_words):
            _add_ngram_counts(counts, words["key"], words["count"].to_numpy())
        buckets = np.flatnonzero(counts)
        yield pa.record_batch({"cell": buckets, "count": counts[buckets]})

    texts = docs.select(F.make_valid_utf8(null_to_empty("text")).alias("text"))
    partition_counts = texts.mapInArrow(count_partition, "cell long, count long")
    buckets = (
        partition_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(1 << TABLE_BITS, np.float32)
    counts[buckets["cell"].to_numpy()] = buckets["count"].to_numpy()
    return counts


def _candidate_readings(stretch: tuple[str, bool]) -> Readings:
    """Return the candidates for a run, given its first three characters and whether a letter follows in its chunk."""
    (char, *repeated), precedes_letter = stretch
    repeat_costs = _REPEAT_COSTS[len(repeated)]
    if _LETTER_RE.match(char):
        return [(char * n, cost) for n, cost in repeat_costs]
    if char not in HOMOGLYPHS:
        return [(" ", 0.0), ("", JOIN_COST)]
    substitutions = [
        (letter * n, cost + HOMOGLYPH_COST)
        for letter in HOMOGLYPHS[char]
        for n, cost in repeat_costs
    ]
    return [
        (" ", SYMBOL_IN_WORD_COST * (precedes_letter or char.isdigit())),
        ("", SYMBOL_IN_WORD_COST + JOIN_COST),
        *substitutions,
    ]


_READINGS_CACHE = MemoCache(_candidate_readings, 1 << 12)


def build_lattice(chunk: str) -> Iterator[Readings]:
    """Yield the candidate spellings and their costs for each segment of a chunk. A space marks a word boundary."""
    last_letter_pos = _LAST_LETTER_RE.search(chunk).start()
    for match in _CHAR_RUN_RE.finditer(chunk):
        segment, plain = match.group(0, 1)
        yield (
            [(plain, 0.0)]
            if plain
            else _READINGS_CACHE[segment[:3], match.start() < last_letter_pos]
        )
    yield [(" ", 0.0)]


class Deobfuscator:
    """Decodes texts into their most likely plain words: lowercase letters, with one space after each word."""

    def __init__(self, counts: np.ndarray) -> None:
        self._counts = counts

    def _step(self, gram: str) -> tuple[str, float]:
        """Return the next context and the cost of the n-gram's last character.

        Each context's estimate is interpolated with that of the next shorter one. The next context is truncated to the
        longest suffix seen in the corpus, so paths through an unseen string (e.g. a hash) merge instead of multiplying.
        """
        if gram == "  ":
            return " ", 0.0
        get_count = self._counts.item
        shift = 64 - TABLE_BITS
        match_len = 1
        gram_hash = _extend_hash(0, ord(gram[-1]))
        context_hash = GOLDEN_RATIO_64
        probability = 1 / 64
        for length, codepoint in enumerate(map(ord, reversed(" " + gram[:-1])), 1):
            total = get_count(context_hash >> shift)
            count = get_count(gram_hash >> shift)
            probability = (min(count, total) + _SMOOTHING * probability) / (
                total + _SMOOTHING
            )
            match_len += count > 0 and length == match_len + 1
            gram_hash = _extend_hash(gram_hash, codepoint)
            context_hash = _extend_hash(context_hash, codepoint)
        return (
            " " if gram[-1] == " " else intern(gram[-min(match_len, CONTEXT_LENGTH) :])
        ), -math.log(probability)

    @cached_property
    def _steps(self) -> MemoCache:
        return MemoCache(self._step, _NGRAM_CACHE_SIZE)

    def spell(self, context: str, text: str) -> tuple[str, float]:
        """Return the context after ``text`` and the language model cost of ``text`` given ``context``."""
        total_cost, transitions = 0.0, self._steps
        for char in text:
            context, cost = transitions[context + char]
            total_cost += cost
        return context, total_cost

    def decode(self, chunk: str) -> str:
        """Return the lowest-cost decoding of a chunk, or an empty string if it has no letters (e.g. a number)."""
        chunk = unicodedata.normalize("NFKC", chunk).lower()
        if plain_match := _PLAIN_WORD_RE.fullmatch(chunk):
            return plain_match[1] + " "
        if not _LETTER_RE.search(chunk):
            return ""
        beam: dict[str, tuple[float, tuple]] = {" ": (0.0, ())}
        for candidates in build_lattice(chunk):
            prev_beam, beam = beam, {}
            if len(prev_beam) > BEAM_WIDTH:
                prev_beam = dict(
                    sorted(prev_beam.items(), key=lambda entry: entry[1][0])[
                        :BEAM_WIDTH
                    ]
                )
            for context, (path_cost, path) in prev_beam.items():
                for text, edit_cost in candidates:
                    next_context, lm_cost = self.spell(context, text)
                    if (
                        next_context not in beam
                        or path_cost + edit_cost + lm_cost < beam[next_context][0]
                    ):
                        beam[next_context] = path_cost + edit_cost + lm_cost, (
                            path,
                            text,
                        )
        path, parts = beam[" "][1], []
        while path:
            path, text = path
            parts.append(text)
        return "".join(word + " " for word in "".join(reversed(parts)).split())

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(lambda chunk: self.decode(chunk).encode())

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Decode texts chunk by chunk. A chunk is a word or a run of three or more single-character tokens."""
        words = split_words(texts)
        is_single_char = (
            pc.utf8_length(
                pc.ascii_trim(words.distinct, _ENCLOSING_PUNCTUATION)
            ).to_numpy()
            <= 1
        )[words.index]
        continues_run = np.zeros(len(is_single_char) + 1, bool)
        continues_run[1:-1] = is_single_char[1:] & is_single_char[:-1]
        continues_run[words.offsets] = False
        boundaries = np.flatnonzero(~continues_run)
        lengths = np.diff(boundaries)
        in_run = np.repeat(lengths >= 3, lengths)
        runs = to_list_array(
            words.distinct.take(words.index[in_run]),
            lengths_to_offsets(lengths[lengths >= 3]),
        )

        chunks = pa.concat_arrays(
            [words.distinct, pa.array([""]), pc.binary_join(runs, " ")]
        )
        chunk_idx = np.where(in_run, len(words.distinct), words.index)
        chunk_idx[boundaries[:-1][lengths >= 3]] = (
            len(words.distinct) + 1 + np.arange(len(runs))
        )
        data, offsets = flatten_to_bytes(self._memo(chunks).take(chunk_idx))
        return to_binary_array(data, offsets[words.offsets]).cast(pa.string())
