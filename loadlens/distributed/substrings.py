"""Multi-pattern substring matching that finds the names in each text without a cross join."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from itertools import groupby
from os.path import commonprefix

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from loadlens.functions.text import fingerprint
from loadlens.schemas import STRING

# Up to this many names, a single regex is as fast as the Aho-Corasick automaton.
_MAX_PATTERN_NAMES = 200

# Maximum total size of the names to broadcast. The automaton uses about forty times as much memory.
MAX_BROADCAST_BYTES = 4 * 1024 * 1024

# Above the broadcast threshold, texts and names are joined on character n-grams of this length.
_NGRAM_LENGTH = 12


def _build_trie_regex(names: list[str]) -> str:
    """Build a regex matching any of the sorted names, nested as a trie so that common prefixes are matched once."""
    prefix = commonprefix(names)
    escaped_prefix = "".join(
        char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in prefix
    )
    if names[0] == prefix:
        return escaped_prefix
    branches = groupby(
        (name[len(prefix) :] for name in names), key=lambda suffix: suffix[0]
    )
    return f"{escaped_prefix}(?:{'|'.join(_build_trie_regex(list(suffixes)) for _, suffixes in branches)})"


def _ngram_length() -> Column:
    return F.least(F.length("name"), F.lit(_NGRAM_LENGTH))


class SubstringMatcher:
    """Matches the distinct, non-empty values of a single-column DataFrame as literal, case-sensitive substrings."""

    def __init__(
        self, names: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> None:
        self._names = names.toDF("name").filter(F.col("name") != "").distinct()
        total_bytes = self._names.agg(F.sum(F.octet_length("name"))).first()[0] or 0
        self._few_names = (
            sorted(row.name for row in self._names.collect())
            if total_bytes <= max_broadcast_bytes
            else None
        )

    def containing(self, df: DataFrame, text_col: str) -> DataFrame:
        """Filter to rows whose ``text_col`` contains any name. Short name lists use a regex instead of a Python UDF."""
        if self._few_names is None or len(self._few_names) > _MAX_PATTERN_NAMES:
            return self.find(df, text_col).drop("names")
        return df.filter(
            F.col(text_col).rlike(_build_trie_regex(self._few_names))
            if self._few_names
            else F.lit(False)
        )

    def find(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return the matching rows with a ``names`` array of all matched names, including overlapping matches."""
        if self._few_names is None:
            return self._find_by_join(df, text_col)
        return df.withColumn("names", self._search(text_col)).filter(
            F.size("names") > 0
        )

    def each_match(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return one row per input row and matched ``name``. Also supports streaming DataFrames."""
        if self._few_names is not None or not df.isStreaming:
            return (
                self.find(df, text_col)
                .withColumn("name", F.explode("names"))
                .drop("names")
            )
        ngrams = df.withColumn("piece", F.explode(self._pieces_of(text_col)))
        return (
            ngrams.join(self._anchors(), "piece")
            .filter(F.contains(text_col, "name"))
            .drop("piece")
        )

    @cached_property
    def _search(self) -> Callable[[str], Column]:
        """Aho-Corasick UDF that matches all names in one pass over each distinct text in a batch, without a shuffle."""
        automaton = ahocorasick.Automaton()
        for name in self._few_names:
            automaton.add_word(name, name)
        automaton.make_automaton()
        broadcast_automaton = self._names.sparkSession.sparkContext.broadcast(automaton)

        @F.arrow_udf(ArrayType(STRING))
        def find_names(texts: pa.Array) -> pa.Array:
            matcher = broadcast_automaton.value
            encoded = texts.dictionary_encode()
            matches = [
                sorted({name for _, name in matcher.iter(text)}) if len(matcher) else []
                for text in encoded.dictionary.to_numpy(zero_copy_only=False)
            ]
            return pa.array(matches, pa.list_(pa.string())).take(encoded.indices)

        # Prevent the optimizer from inlining the UDF into the filter on its result, which would search each text twice.
        return find_names.asNondeterministic()

    def _anchors(self) -> DataFrame:
        """Return each ``name`` with its least frequent n-gram as ``piece``."""
        length = _ngram_length()
        starts = F.sequence(F.lit(1), F.length("name") - length + 1)
        ngrams = self._names.select(
            "name",
            F.explode(
                F.transform(starts, lambda start: F.substring("name", start, length))
            ).alias("piece"),
        )
        return (
            ngrams.join(ngrams.groupBy("piece").count(), "piece")
            .groupBy("name")
            .agg(F.min_by("piece", F.struct("count", "piece")).alias("piece"))
        )

    def _pieces_of(self, text_col: str) -> Column:
        lengths = self._names.agg(F.collect_set(_ngram_length())).first()[0]
        return F.array_distinct(
            F.concat(
                *(
                    F.regexp_extract_all(text_col, F.lit(f"(?s)(?=(.{{{n}}}))"))
                    for n in lengths
                )
            )
        )

    def _find_by_join(self, df: DataFrame, text_col: str) -> DataFrame:
        """Join on each name's least frequent n-gram, which any matching text must contain, then verify the match."""
        keyed_df = df.withColumn("_text_id", fingerprint(text_col))
        texts = keyed_df.select("_text_id", F.col(text_col).alias("_text")).distinct()
        matches = (
            texts.select("_text_id", F.explode(self._pieces_of("_text")).alias("piece"))
            .join(self._anchors(), "piece")
            .groupBy("_text_id")
            .agg(F.collect_set("name").alias("names"))
            .join(texts, "_text_id")
            .select(
                "_text_id",
                F.filter(F.sort_array("names"), lambda n: F.contains("_text", n)).alias(
                    "names"
                ),
            )
        )
        return keyed_df.join(matches.filter(F.size("names") > 0), "_text_id").drop(
            "_text_id"
        )
