"""Stage 1 of the funnel: identify read-only procedures from their source text.

The check is a simple single-line regex and errs on the side of rejecting: it also matches comments and columns such as
``LastUpdate``. Writes to temporary tables and table variables (``UPDATE #t``, ``INSERT INTO @t``) are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.functions.text import split_lines

# Keywords of the DML statements that modify a table.
WRITE_KEYWORDS = ("UPDATE", "INSERT INTO", "DELETE", "MERGE")

# Matches the file names of reporting procedures, which are excluded from tuning.
REPORT_NAME_PATTERN = "usp_rpt"

# Matches a keyword, whitespace other than CR or LF, and the start of a plain or bracketed identifier.
_WRITE_STATEMENT_PATTERN = (
    rf"(?i)({'|'.join(WRITE_KEYWORDS)})[\p{{IsWhite_Space}}&&[^\r\n]]++[a-z\[]"
)


def writes_data(source_text: Column) -> Column:
    """Return whether any line looks like a write statement. The text is scanned once, without splitting it."""
    return source_text.rlike(_WRITE_STATEMENT_PATTERN)


def has_excluded_name(file_name: Column, pattern: str = REPORT_NAME_PATTERN) -> Column:
    """Return whether the file name contains a case-insensitive match for the regex ``pattern``."""
    return file_name.rlike(f"(?i){pattern}")


def screen_read_only(sources: DataFrame) -> DataFrame:
    """Return the sources whose ``body`` contains no write statement."""
    return sources.filter(~writes_data(F.col("body")))


def exclude_by_name(
    sources: DataFrame, pattern: str = REPORT_NAME_PATTERN
) -> DataFrame:
    """Return the sources whose ``file_name`` does not match ``pattern``."""
    return sources.filter(~has_excluded_name(F.col("file_name"), pattern))


def surviving_sources(
    sources: DataFrame, exclude_pattern: str = REPORT_NAME_PATTERN
) -> DataFrame:
    """Return ``file_name`` and ``base_name`` of the sources that pass both the name and read-only filters."""
    return screen_read_only(exclude_by_name(sources, exclude_pattern)).select(
        "file_name", "base_name"
    )


def find_write_evidence(sources: DataFrame) -> DataFrame:
    """Return the lines flagged as writes, each with its first matched keyword, to help spot false positives."""
    return (
        sources.select(
            "file_name", F.posexplode(split_lines("body")).alias("index", "line_text")
        )
        .withColumn(
            "keyword", F.regexp_extract("line_text", _WRITE_STATEMENT_PATTERN, 1)
        )
        .filter(F.col("keyword") != "")
        .select(
            "file_name",
            (F.col("index") + 1).alias("line_no"),
            F.upper("keyword").alias("keyword"),
            "line_text",
        )
    )
