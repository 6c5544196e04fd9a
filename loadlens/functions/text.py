"""Column expressions for file names, SQL source and procedure call text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NEWLINE_PATTERN = r"\r\n|\r|\n"
_QUOTED_STRING_PATTERN = r"'(?:[^']++|'')*+'?"
_NUMERIC_LITERAL_PATTERN = r"(^|[^\p{L}_0-9])[0-9]+"


def base_name(file_name: Column | str) -> Column:
    """Remove the last extension from a file name."""
    return F.regexp_replace(file_name, r"\.[^.]*\z", "")


def strip_brackets(name: Column | str) -> Column:
    """Remove the enclosing square brackets from a quoted identifier."""
    return F.regexp_replace(name, r"(?s)\A\[(.*)\]\z", "$1")


def split_lines(text: Column | str) -> Column:
    """Split text into lines on CR, LF or CRLF."""
    return F.split(text, _NEWLINE_PATTERN)


def is_not_blank(text: Column) -> Column:
    """Check whether ``text`` contains anything other than Unicode whitespace."""
    return text.rlike(r"\P{IsWhite_Space}")


def fingerprint(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``, a fixed-size key for equality comparisons."""
    return F.unhex(F.sha2(text, 256))


def mask_arguments(call_text: Column | str) -> Column:
    """Replace string and numeric literals with ``?`` and collapse whitespace. Digits in identifiers are preserved."""
    without_strings = F.regexp_replace(call_text, _QUOTED_STRING_PATTERN, "?")
    without_numbers = F.regexp_replace(without_strings, _NUMERIC_LITERAL_PATTERN, "$1?")
    return F.trim(F.regexp_replace(without_numbers, r"\s+", " "))
