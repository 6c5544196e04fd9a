"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def long_array_literal(values: Iterable[int]) -> Column:
    """Build an ``array<long>`` literal from a single string, because ``lit`` makes one JVM call per list element."""
    return F.array_remove(F.split(F.lit(",".join(map(str, values))), ","), "").cast(
        "array<long>"
    )
