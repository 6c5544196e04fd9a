"""Exact token counts for every prefix of a text, computed with dynamic programming.

Truncating a text changes its last tokens, so prefix counts cannot be read from the full text's token offsets. However,
a token sequence is a BPE encoding if and only if every adjacent pair is unchanged when re-encoded on its own. The last
token of a prefix is therefore the one compatible with the last token of the prefix preceding it, and a single pass
finds them all. See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

from __future__ import annotations

import json
import math
from array import array
from bisect import bisect_left
from functools import cached_property
from itertools import accumulate, pairwise
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.llm.batches import (
    flatten_to_bytes,
    to_list_array,
    broadcast_with_code,
    with_text_columns,
)
from loadlens.llm.tokenizer import BpeFile, concat_chunk_values
from loadlens.llm.words import MemoCache, WordCache

# Prefixes ending after a whitespace run or inside 're, 've or 'll are pre-tokenized differently from the full text.
_RESPLIT_RE = regex.compile(
    r"\p{White_Space}{2}(?=\P{White_Space})|'[rvlRVL](?=[elEL])"
)
_GRAPHEME_RE = regex.compile(r"\X")
# A prime larger than any vocabulary size, so that packed token pairs hash evenly as dictionary keys.
_PAIR_BASE = 1_000_003


class PrefixCounter:
    """Computes the token count of every prefix of a text chunk."""

    def __init__(self, file: BpeFile) -> None:
        spec = json.loads(file.content)
        model = spec["model"]
        self._file = file
        self._word_end = model.get("end_of_word_suffix") or ""
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._special = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )

        # Token 0 marks the start of a word. Each subword maps to a word-internal token and a word-final token.
        self._symbols: list[tuple[str, str]] = [("", "")]
        self._spellings = ahocorasick.Automaton()
        for subword in {
            token.removesuffix(self._word_end) for token in model["vocab"]
        } - {""}:
            token_ids = {}
            for suffix in {"", self._word_end}:
                if subword + suffix in model["vocab"]:
                    token_ids[suffix] = len(self._symbols)
                    self._symbols.append((subword, suffix))
            self._spellings.add_word(
                subword,
                (len(subword), token_ids.get(""), token_ids.get(self._word_end)),
            )
        self._spellings.make_automaton()
        self._may_follow = MemoCache(self._stay_apart, 1 << 19)
        self._previous: tuple[str, list[int], list[int], list[int]] = "", [], [], []

    def _stay_apart(self, packed_pair: int) -> bool:
        """Return whether BPE re-encodes a token pair, packed in base ``_PAIR_BASE``, to the same two tokens."""
        tokens = [
            self._symbols[token_id]
            for token_id in divmod(packed_pair, _PAIR_BASE)
            if token_id
        ]
        parts = [
            part
            for subword, suffix in tokens
            for part in (*subword[:-1], subword[-1] + suffix)
        ]
        while len(parts) > 1:
            ranks = [self._ranks.get(pair, math.inf) for pair in pairwise(parts)]
            if (min_rank := min(ranks)) == math.inf:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == [subword + suffix for subword, suffix in tokens]

    def _piece_counts(self, piece: str) -> list[int]:
        """Return the token counts of ``piece[:1]``, ``piece[:2]`` and so on, each encoded as a whole word."""
        previous_piece, last_tokens, inner_counts, final_counts = self._previous
        common_length, is_compatible = 0, self._may_follow
        for char, previous_char in zip(piece, previous_piece):
            if char != previous_char:
                break
            common_length += 1
        # Each list ends with a sentinel, read at index -1, that represents the empty prefix.
        padding = [0] * (len(piece) + 1 - common_length)
        last_tokens = last_tokens[:common_length] + padding
        inner_counts = inner_counts[:common_length] + padding
        final_counts = final_counts[:common_length] + padding
        for end, (length, inner_id, final_id) in self._spellings.iter(piece):
            if end < common_length:
                continue
            if (
                inner_id
                and not last_tokens[end]
                and is_compatible[last_tokens[end - length] + inner_id]
            ):
                last_tokens[end], inner_counts[end] = (
                    inner_id * _PAIR_BASE,
                    inner_counts[end - length] + 1,
                )
            if (
                final_id
                and not final_counts[end]
                and is_compatible[last_tokens[end - length] + final_id]
            ):
                final_counts[end] = inner_counts[end - length] + 1
        self._previous = piece, last_tokens, inner_counts, final_counts
        return final_counts[:-1]

    def _byte_ends(self, text: str, byte_level_text: str) -> dict[int, int]:
        """Map character length to byte length for each prefix whose byte-level form is the same as in the full text.

        Normalization may compose a letter with its combining marks, so a prefix that splits them has a different form.
        """
        for split in (list, _GRAPHEME_RE.findall):
            units = split(text)
            encoded_units = list(map(self._file.spelling, units))
            if "".join(encoded_units) == byte_level_text:
                return dict(
                    zip(
                        accumulate(map(len, units), initial=0),
                        accumulate(map(len, encoded_units), initial=0),
                    )
                )
        return {0: 0}

    def _ordinary_counts(self, text: str) -> list[int]:
        pieces, counts_by_byte = self._file.pieces(text), [0]
        for piece in pieces:
            counts_by_byte += map(counts_by_byte[-1].__add__, self._piece_counts(piece))

        char_to_byte = self._byte_ends(text, "".join(pieces))
        counts = [
            counts_by_byte[char_to_byte.get(end, 0)] for end in range(len(text) + 1)
        ]
        ends_to_recount = [match.end() for match in _RESPLIT_RE.finditer(text)]
        if len(char_to_byte) < len(counts):
            ends_to_recount += (
                end for end in range(len(counts)) if end not in char_to_byte
            )
        if not ends_to_recount:
            return counts

        # Truncation can affect only the truncated piece and the one before it, so recount just those two.
        byte_to_char = {
            size: num_chars for num_chars, size in reversed(char_to_byte.items())
        }
        piece_starts = [
            byte_to_char[size]
            for size in accumulate(map(len, pieces), initial=0)
            if size in byte_to_char
        ]
        for end in ends_to_recount:
            start = piece_starts[max(bisect_left(piece_starts, end) - 2, 0)]
            tail_count = sum(
                self._piece_counts(piece)[-1]
                for piece in self._file.pieces(text[start:end])
            )
            counts[end] = counts_by_byte[char_to_byte[start]] + tail_count
        return counts

    def counts(self, chunk: str) -> list[int]:
        """Return the token count of ``chunk[:n]`` at each index ``n``. Partial special tokens count as plain text."""
        if encoded_chars := self._file.plain_word(chunk):
            counts_by_byte = [0, *self._piece_counts("".join(encoded_chars))]
            return [
                counts_by_byte[end]
                for end in accumulate(map(len, encoded_chars), initial=0)
            ]
        counts = [0]
        for match in self._special.finditer(chunk):
            counts += map(
                counts[-1].__add__,
                self._ordinary_counts(chunk[len(counts) - 1 : match.end() - 1])[1:],
            )
            counts.append(counts[match.start()] + 1)
        return [
            *counts,
            *map(
                counts[-1].__add__, self._ordinary_counts(chunk[len(counts) - 1 :])[1:]
            ),
        ]


class _PrefixTableBuilder:
    """Builds prefix token count tables for full texts from cached per-chunk results."""

    def __init__(self, file: BpeFile) -> None:
        self._file = file

    @cached_property
    def _steps(self) -> WordCache:
        counter = PrefixCounter(self._file)

        def compute_deltas(chunk: str) -> bytes:
            counts = counter.counts(chunk)
            return array("h", list(map(sub, counts[1:], counts))).tobytes()

        return WordCache(compute_deltas)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array with one prefix token count per character, and each text's offset into it."""
        deltas, offsets = concat_chunk_values(self._steps, texts, np.dtype(np.int16))
        cumulative = np.zeros(len(deltas) + 1, np.int32)
        np.cumsum(deltas, dtype=np.int32, out=cumulative[1:])
        return (
            cumulative[1:] - np.repeat(cumulative[offsets[:-1]], np.diff(offsets)),
            offsets,
        )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int, keep_table: bool = True
) -> DataFrame:
    """Add token count columns using the byte-level BPE tokenizer at ``tokenizer_path``, without a shuffle.

    ``prefix_tokens`` holds the token counts of the first 1, 2, ... characters, each prefix encoded independently. Store
    it to use :func:`tokens_in_prefix`, :func:`max_prefix_length` and :func:`truncate_to_tokens` later without a
    tokenizer. ``n_tokens`` is its last entry, ``over_limit`` flags whether that exceeds ``limit``, and
    ``chars_within_limit`` is the length of the longest prefix that does not. ``n_bytes`` is the UTF-8 size.

    Each special token in a text counts as one token, and none are added. Null text is treated as empty. All rows are
    kept regardless of id. Runtime is linear in text length, except that a contiguous run of letters is recounted for
    each combining mark it contains.
    """
    table_builder = broadcast_with_code(
        docs.sparkSession, _PrefixTableBuilder(BpeFile(tokenizer_path))
    )

    def count_batch(texts: pa.Array) -> list:
        table, offsets = table_builder.value(texts)
        lengths = np.diff(offsets)
        totals = np.zeros(len(texts), np.int64)
        chars_within_limit = lengths.copy()
        totals[lengths > 0] = table[offsets[1:][lengths > 0] - 1]
        for row in np.flatnonzero(totals > limit):
            chars_within_limit[row] = (
                np.flatnonzero(table[offsets[row] : offsets[row + 1]] <= limit).max(
                    initial=-1
                )
                + 1
            )
        return [
            np.diff(flatten_to_bytes(texts)[1]),
            totals,
            totals > limit,
            chars_within_limit,
            to_list_array(table, offsets),
        ]

    schema = "n_bytes long, n_tokens long, over_limit boolean, chars_within_limit long"
    return with_text_columns(
        docs,
        count_batch,
        f"{schema}, prefix_tokens array<int>" if keep_table else schema,
    )


def tokens_in_prefix(num_chars: Column | int) -> Column:
    """Look up the token count of the first ``num_chars`` characters in ``prefix_tokens``."""
    index = F.least(F.lit(num_chars), F.size("prefix_tokens")).cast("int") - 1
    return F.coalesce(F.get("prefix_tokens", index), F.lit(0))


def max_prefix_length(max_tokens: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``max_tokens`` tokens.

    Prefix counts are not monotonic, so this takes the last position within the limit.
    """
    valid_lengths = F.transform(
        "prefix_tokens", lambda count, index: F.when(count <= max_tokens, index + 1)
    )
    return F.coalesce(F.array_max(valid_lengths), F.lit(0))


def truncate_to_tokens(max_tokens: Column | int) -> Column:
    """Return the longest prefix of ``text`` that encodes to at most ``max_tokens`` tokens."""
    return F.left(F.col("text"), max_prefix_length(max_tokens))
