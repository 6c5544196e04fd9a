"""URL allowlist and blocklist filtering by host and path, without joining pages to rules.

Each URL has only a few candidate keys, each a host suffix followed by a path prefix. The candidate keys of all pages
form the universe of a Bloom filter cascade, which identifies the keys that are rules with no false positives.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.llm.bloom_cascade import BloomCascade
from loadlens.llm.columns import ascii_lower, long_array_literal, null_to_empty
from loadlens.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# The cascade is embedded in the query plan. With this many rules it stays under 20 MB, even for 10**15 candidate keys.
RULES_PER_PASS = 2_000_000
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (everything between the first ``://`` and the path, ASCII-lowercased) and ``path`` (without query
    or fragment). Both are empty if ``url`` is null or has no ``://``."""
    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return pages.withColumns({"host": ascii_lower(host), "path": path})


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    path = null_to_empty("path")
    is_valid = F.col("host").rlike(r"\A[^/]+\z") & ((path == "") | path.startswith("/"))
    return (
        rules.filter(is_valid & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(ascii_lower("host").alias("host"), path.alias("path"))
        .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))
        .withColumn("key", F.concat("host", "path"))
    )


def _candidate_keys(rules: DataFrame) -> Column:
    """Build a page's candidate keys, using only the host label counts and path lengths that occur in ``rules``."""
    rule_stats = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    )
    label_counts, path_lengths = (
        long_array_literal(sorted(values)).cast("array<int>")
        for values in rule_stats.first()
    )
    host_suffixes = F.transform(
        label_counts,
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    prefix_lengths = F.filter(path_lengths, lambda length: length <= F.length("path"))

    def build_keys(host: Column) -> Column:
        return F.transform(
            prefix_lengths, lambda length: F.concat(host, F.left(F.col("path"), length))
        )

    return F.flatten(F.transform(host_suffixes, build_keys))


def _rule_precedence(key: Column) -> Column:
    return F.struct(
        F.length(key), F.length(F.substring_index(key, "/", 1)), key.alias("key")
    )


def _apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Update each page's ``rule`` and ``verdict`` if ``rules`` contains a match with higher precedence."""
    keys = _candidate_keys(rules)
    rule_filter = BloomCascade.build(rules, pages.select(F.explode(keys).alias("key")))
    blocklist_filter = BloomCascade.build(rules.filter("blocks"), rules)

    def build_match(key: Column, verdict: Column) -> Column:
        return F.struct(_rule_precedence(key).alias("rule"), verdict.alias("verdict"))

    def resolve_match(key: Column) -> Column:
        return build_match(
            key, F.when(blocklist_filter.contains(key), BLOCK).otherwise(ALLOW)
        )

    matches = F.transform(F.filter(keys, rule_filter.contains), resolve_match)
    best_match = F.array_max(
        F.concat(matches, F.array(build_match(F.col("rule"), F.col("verdict"))))
    )
    result_cols = {
        "rule": F.col("rule")["rule"]["key"],
        "verdict": F.col("rule")["verdict"],
    }
    return pages.withColumn("rule", best_match).withColumns(result_cols)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Classify each page by its ``url``, adding ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its host and all
    subdomains if its path is a prefix of the page's path. The longest rule wins, with ties going to the longer host.
    If no rule matches, as with a null or malformed URL, ``rule`` is null and the verdict is ``default``.

    Conflicting verdicts for the same rule resolve to ``block``. A null path is treated as empty. Rules are ignored if
    they have no host, an unknown verdict, or a non-empty path without a leading slash. Duplicate pages are kept and
    get the same verdict.

    Pages are never shuffled. Rule sets larger than ``rules_per_pass`` are applied in multiple passes.
    """
    rules = materialize(_deduplicate_rules(rules))
    num_passes = math.ceil(rules.count() / rules_per_pass)
    classified = with_host_and_path(pages).withColumns(
        {"rule": F.lit(None).cast("string"), "verdict": F.lit(default)}
    )
    for pass_index in range(num_passes):
        rule_batch = rules.filter(
            F.pmod(F.xxhash64("key"), F.lit(num_passes)) == pass_index
        )
        classified = _apply_rules(
            materialize(classified) if pass_index else classified, rule_batch
        )
    return classified
