"""Count each procedure's duplicate requests, which could be served from a result cache.

Requests are matched to procedure names by a case-sensitive substring search of the command, so ``Get`` also matches
``GetAll``. Two requests are duplicates if their full texts are equal, ignoring case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.distributed.substrings import SubstringMatcher
from loadlens.operators.sketches import distinct_sketch


def match_requests(
    requests: DataFrame, matcher: SubstringMatcher, *extra_cols: str
) -> DataFrame:
    """Return ``procedure_name``, ``identity`` and ``extra_cols`` for each request and each name in its command."""
    matches = matcher.each_match(
        requests.select("command_text", "identity", *extra_cols), "command_text"
    )
    return matches.select(
        F.col("name").alias("procedure_name"), "identity", *extra_cols
    )


def fill_missing_counts(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the counts for every name, filling missing counts with zero."""
    return names.join(counts, "procedure_name", "left").fillna(0)


def compute_request_repetition(requests: DataFrame, names: DataFrame) -> DataFrame:
    """Compute ``total_requests`` and ``unique_requests`` for each distinct ``procedure_name`` in ``names``."""
    counts = (
        match_requests(requests, SubstringMatcher(names))
        .groupBy("procedure_name")
        .agg(
            F.count("*").alias("total_requests"),
            F.count_distinct("identity").alias("unique_requests"),
        )
    )
    return fill_missing_counts(names, counts)


def estimate_request_repetition(requests: DataFrame, names: DataFrame) -> DataFrame:
    """Approximate :func:`compute_request_repetition` using HyperLogLog.

    Each task shuffles one small sketch per name instead of its distinct requests.
    """
    estimate = F.least(F.hll_sketch_estimate(distinct_sketch("identity")), F.count("*"))
    counts = (
        match_requests(requests, SubstringMatcher(names))
        .groupBy("procedure_name")
        .agg(
            F.count("*").alias("total_requests"),
            estimate.alias("approx_unique_requests"),
        )
    )
    return fill_missing_counts(names, counts)


def find_top_repeated_requests(
    requests: DataFrame, names: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most repeated requests per name. Spark applies the limit in each task before the shuffle."""
    rank_window = Window.partitionBy("procedure_name").orderBy(
        F.desc("request_count"), "request_text"
    )
    return (
        match_requests(requests, SubstringMatcher(names), "file_name", "request_text")
        .groupBy("procedure_name", "file_name", "request_text")
        .count()
        .groupBy("procedure_name", F.lower("request_text").alias("request_text"))
        .agg(
            F.sum("count").alias("request_count"),
            F.count_distinct("file_name").alias("file_count"),
        )
        .filter(F.col("request_count") > 1)
        .withColumn("repeat_rank", F.row_number().over(rank_window))
        .filter(F.col("repeat_rank") <= top_n)
        .select(
            "procedure_name",
            "repeat_rank",
            "request_text",
            "request_count",
            "file_count",
        )
    )
