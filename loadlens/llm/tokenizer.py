"""Byte-level BPE tokenization that encodes each distinct word in a batch of texts only once."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from copy import copy
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from loadlens.llm.batches import to_binary_array, flatten_to_bytes
from loadlens.llm.words import MemoCache, WordCache, EncodedWords

_PUNCTUATION_BYTES = np.frombuffer(b".,;:!?'", np.uint8)
# Second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = np.array([0x80, 0x81, 0x9A, 0xC2], np.uint8)
# Latin and Cyrillic letters that normalize independently. The pre-tokenizer never splits a word made of these.
_PLAIN_WORD_RE = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-ſЀ-џ]+")
_PROBE_TEXT = "It's 20251 o'clock, isn't it?\n\n  They're late.Very late:\tcafé\xa0  au lait for McAdams.\n"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def split_chunks(texts: pa.Array) -> EncodedWords:
    """Split texts at boundaries no token can span: before whitespace, and between a letter and trailing punctuation."""
    data, offsets = flatten_to_bytes(texts)
    is_space = (data == 32) | (data - 9 < 5)
    is_letter = (data | 32) - 97 < 26
    space_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    symbol_starts = np.flatnonzero(is_letter[:-1] & ~(is_letter | is_space)[1:]) + 1

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_starts] = (data[space_starts - 1] < 128) | ~np.isin(
        data[space_starts - 2], _UNICODE_SPACE_BYTES
    )
    is_boundary[symbol_starts] = np.isin(data[symbol_starts], _PUNCTUATION_BYTES)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return EncodedWords.of(
        to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def concat_chunk_values(
    cache: WordCache, texts: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Look up every chunk in ``cache`` and return the concatenated values and each text's offset into them."""
    chunks = split_chunks(texts)
    data, offsets = flatten_to_bytes(cache(chunks.distinct).take(chunks.index))
    return data.view(dtype), offsets[chunks.offsets] // dtype.itemsize


class BpeFile:
    """Wraps a ``tokenizers`` JSON file. Its content is serialized with the job, so executors need no local copy.

    Raises ``ValueError`` if the tokenizer is not a byte-level BPE or its tokens span word boundaries.
    """

    def __init__(self, path: str) -> None:
        self.content = Path(path).read_text(encoding="utf-8")
        spec = json.loads(self.content)
        if spec["model"].get("type", "BPE") != "BPE" or "ByteLevel" not in json.dumps(
            spec["pre_tokenizer"]
        ):
            raise ValueError(f"{path} is not a byte-level BPE tokenizer")
        vocab_size = len(spec["model"]["vocab"]) + len(spec["added_tokens"])
        self.id_type = np.dtype(np.uint16 if vocab_size <= 1 << 16 else np.uint32)
        probe = copy(self)
        if (
            probe.encode(pa.array([_PROBE_TEXT]))[0].tolist()
            != probe.library.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(f"the tokens of {path} reach across words")

    @cached_property
    def library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text`` into independently encoded pieces, with one character per byte."""
        if (normalizer := self.library.normalizer) is not None:
            text = normalizer.normalize_str(text)
        return [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]

    @cached_property
    def spelling(self) -> Callable[[str], str]:
        """Cached lookup of a grapheme's byte-level form in :meth:`pieces`, which is empty if the tokenizer drops it."""
        return MemoCache(
            lambda grapheme: "".join(self.pieces(grapheme)), 1 << 16
        ).__getitem__

    def plain_word(self, chunk: str) -> list[str] | None:
        """Return each character's byte-level form if ``chunk`` is guaranteed to be a single piece, else ``None``."""
        return (
            list(map(self.spelling, chunk)) if _PLAIN_WORD_RE.fullmatch(chunk) else None
        )

    @cached_property
    def _memo(self) -> WordCache:
        tokenize = self.library.model.tokenize
        typecode = self.id_type.char

        def encode_chunk(chunk: str) -> bytes:
            if encoded_chars := self.plain_word(chunk):
                return array(
                    typecode, [token.id for token in tokenize("".join(encoded_chars))]
                ).tobytes()
            return array(
                typecode, self.library.encode(chunk, add_special_tokens=False).ids
            ).tobytes()

        return WordCache(encode_chunk)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it. No special tokens are added."""
        return concat_chunk_values(self._memo, texts, self.id_type)
