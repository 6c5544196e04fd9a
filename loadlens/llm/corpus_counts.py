"""Count keys (words, n-grams) across a corpus and sum per-key values for each text.

The key table grows with the corpus, so it cannot be broadcast, and joining every occurrence to it would shuffle many
times the corpus size. Key frequencies are heavily skewed, so a bounded number of the most frequent keys is broadcast
and only occurrences of the remaining keys are joined. The sums do not depend on the broadcast cutoff.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.batches import (
    to_list_array,
    segment_sums,
    broadcast_with_code,
    iter_slices,
    with_text_columns,
)
from loadlens.llm.columns import null_to_empty
from loadlens.llm.words import EncodedWords
from loadlens.storage.scratch import materialize

MAX_PENDING_KEYS = 1 << 20
MAX_BROADCAST_KEY_LENGTH = 32

type KeysOf = Callable[[pa.Array], EncodedWords]


def _merge_counts(partials: list[pa.Table]) -> pa.Table:
    merged = (
        pa.concat_tables(partials)
        .group_by("key", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return merged.rename_columns(["key", "count"])


def partial_counts(
    batches: Iterator[pa.RecordBatch], key_fn: KeysOf
) -> Iterator[pa.RecordBatch]:
    """Yield ``key`` and ``count`` batches for one partition, pre-aggregated within a memory bound."""
    partials: list[pa.Table] = []
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            keys = key_fn(batch["text"][row_slice].cast(pa.string()))
            partials.append(pa.table({"key": keys.distinct, "count": keys.counts()}))
            if sum(map(len, partials)) > 2 * MAX_PENDING_KEYS:
                partials = [_merge_counts(partials)]
                if len(partials[0]) > MAX_PENDING_KEYS:
                    yield from partials.pop().to_batches(1 << 16)
    if partials:
        yield from _merge_counts(partials).to_batches(1 << 16)


def count_keys(docs: DataFrame, key_fn: KeysOf, key_type: str) -> DataFrame:
    """Return each distinct ``key`` in the corpus with its ``count``."""
    texts = docs.select(null_to_empty("text").alias("text"))
    counts = texts.mapInArrow(
        lambda batches: partial_counts(batches, key_fn), f"key {key_type}, count long"
    )
    return counts.groupBy("key").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class Lookup:
    """A lookup ``table`` with ``key``, ``count`` and ``value`` columns. At most ``broadcast_keys`` keys are broadcast.

    The optional ``fallback`` computes a ``value`` for keys that are missing from the table.
    """

    name: str
    keys_of: KeysOf
    table: DataFrame
    broadcast_keys: int
    fallback: Callable[[DataFrame], DataFrame] | None = None


class _FrequentKeyLookup:
    def __init__(self, lookup: Lookup) -> None:
        short_keys = lookup.table.where(
            F.octet_length(F.col("key").cast("string")) <= MAX_BROADCAST_KEY_LENGTH
        )
        freq_bucket = F.floor(4 * F.log2("count"))
        min_bucket = float("inf")
        capacity = lookup.broadcast_keys
        for bucket, num_keys in sorted(
            short_keys.groupBy(freq_bucket).count().collect(), reverse=True
        ):
            if num_keys > capacity:
                break
            min_bucket, capacity = bucket, capacity - num_keys
        self._keys_of = lookup.keys_of
        self._rows = (
            short_keys.where(freq_bucket >= min_bucket)
            .select("key", "value")
            .toArrow()
            .combine_chunks()
        )

    @cached_property
    def _table(self) -> tuple[pd.Index, np.ndarray]:
        """The key index and its values, with a trailing 0 so that a lookup miss (position -1) maps to 0."""
        return pd.Index(self._rows["key"].to_numpy()), np.append(
            self._rows["value"].to_numpy(), 0.0
        )

    def __call__(self, texts: pa.Array) -> list:
        """Return each text's key count, the sum of its frequent keys' values, and the list of its remaining keys."""
        keys, (index, values) = self._keys_of(texts), self._table
        positions = index.get_indexer(keys.distinct.to_numpy(zero_copy_only=False))
        rare_idx = np.flatnonzero((positions < 0)[keys.index])
        rare_keys = to_list_array(
            keys.distinct.take(keys.index[rare_idx]),
            np.searchsorted(rare_idx, keys.offsets),
        )
        return [
            np.diff(keys.offsets),
            segment_sums(values[positions][keys.index], keys.offsets),
            rare_keys,
        ]


def sum_over_keys(docs: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Replace ``text`` with one struct per lookup: key count (``keys``), match count (``found``) and value ``sum``."""
    frequent_bc = broadcast_with_code(
        docs.sparkSession, [_FrequentKeyLookup(lookup) for lookup in lookups]
    )
    key_types = {
        lookup.name: lookup.table.schema["key"].dataType.simpleString()
        for lookup in lookups
    }
    schema = ", ".join(
        f"_{x}_keys long, _{x}_sum double, _{x}_rare array<{dtype}>"
        for x, dtype in key_types.items()
    )
    partial_df = with_text_columns(
        docs,
        lambda texts: [col for fn in frequent_bc.value for col in fn(texts)],
        schema,
    )
    partial_df = materialize(
        partial_df.drop("text").withColumn("_row", F.monotonically_increasing_id())
    )

    result = partial_df.withColumns(
        {f"_{name}_rare": F.size(f"_{name}_rare") for name in key_types}
    )
    for lookup in lookups:
        keys_col, sum_col, rare_col = (
            f"_{lookup.name}_{suffix}" for suffix in ("keys", "sum", "rare")
        )
        rare_df = partial_df.select("_row", F.explode(rare_col).alias("key"))
        values = lookup.table.select("key", "value")
        if lookup.fallback:
            unmatched_keys = materialize(
                rare_df.select("key").distinct().join(values, "key", "left_anti")
            )
            values = values.union(
                materialize(lookup.fallback(unmatched_keys)).select("key", "value")
            )
        # Sum as decimal so that the result does not depend on row order.
        exact_sum = F.sum(F.col("value").cast("decimal(18,14)")).cast("double")
        by_text = rare_df.join(values, "key").groupBy("_row")
        rare_totals = by_text.agg(
            F.count("*").alias("_found"), exact_sum.alias("_rest")
        )
        totals = F.struct(
            F.col(keys_col).alias("keys"),
            (F.col(keys_col) - F.col(rare_col) + F.coalesce("_found", F.lit(0))).alias(
                "found"
            ),
            (F.col(sum_col) + F.coalesce("_rest", F.lit(0.0))).alias("sum"),
        )
        result = result.join(rare_totals, "_row", "left").withColumn(
            lookup.name, totals
        )
        result = result.drop(keys_col, sum_col, rare_col, "_found", "_rest")
    return result.drop("_row")
