"""An exact membership test over a known universe of keys, as a column expression.

The first level is a Bloom filter of the listed keys, the second of the other keys that pass the first, the third of
the listed keys that pass the second, and so on until no key passes wrongly. A key is listed if it passes an odd number
of levels. See Larisch and others, "CRLite: A Scalable System for Pushing All TLS Revocations to All Browsers" (2017).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.llm.columns import long_array_literal
from loadlens.storage.scratch import materialize, scratch_scope

# A byte holds seven bits of a filter, since ``ascii`` is the only cheap way to read a byte as a number.
_BYTE_BITS = 7
_WORD_BITS = 8 * _BYTE_BITS
# Each level costs a few jobs, so the later ones let through far fewer keys than the half that saves the most space.
_MIN_HASHES = 10


@dataclass(frozen=True)
class _BloomLevel:
    seeds: range
    bits: bytes

    @staticmethod
    def _bit(key: Column, seed: Column, size: int) -> Column:
        return F.pmod(F.xxhash64(seed, key), F.lit(size))

    @classmethod
    def of(cls, keys: DataFrame, count: int, seeds: range) -> _BloomLevel:
        """A filter that lets through about one in ``2 ** len(seeds)`` of the keys that are not among ``keys``."""
        words = math.ceil(count * len(seeds) / math.log(2) / _WORD_BITS) + 1
        bit = cls._bit(F.col("key"), F.col("seed"), words * _WORD_BITS)
        in_word = (
            F.floor(F.col("bit") % _WORD_BITS / _BYTE_BITS) * 8
            + F.col("bit") % _BYTE_BITS
        ).cast("int")
        filled = (
            keys.select("key", F.explode(long_array_literal(seeds)).alias("seed"))
            .select(bit.alias("bit"))
            .groupBy(F.floor(F.col("bit") / _WORD_BITS))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), in_word)))
        )
        bits = bytearray(8 * words)
        for word, value in filled.collect():
            bits[8 * word : 8 * word + 8] = value.to_bytes(8, "little")
        return cls(seeds, bytes(bits))

    def passes(self, key: Column) -> Column:
        def is_set(seed: Column) -> Column:
            bit = self._bit(key, seed, len(self.bits) * _BYTE_BITS)
            byte = F.substring(F.lit(self.bits), (bit / _BYTE_BITS).cast("int") + 1, 1)
            return (
                F.bit_get(F.ascii(byte.cast("string")), (bit % _BYTE_BITS).cast("int"))
                == 1
            )

        return F.forall(long_array_literal(self.seeds), is_set)


@dataclass(frozen=True)
class BloomCascade:
    """Its size is about ``1.7 * max(10, log2(universe / listed))`` bits for each listed key, plus the later levels."""

    levels: tuple[_BloomLevel, ...]

    @classmethod
    def build(
        cls, listed: DataFrame, universe: DataFrame, least_hashes: int = _MIN_HASHES
    ) -> BloomCascade:
        """Both inputs have a non-null ``key``, and ``listed`` has each only once.

        The universe is counted and then filtered; only its few keys that pass the first level are shuffled.
        """
        levels: list[_BloomLevel] = []
        encoded = listed.select("key")
        count = listed.count()
        others = universe.select("key")
        seeds = range(
            max(least_hashes, (others.count() // max(count, 1)).bit_length() + 1)
        )
        with scratch_scope():
            while count:
                levels.append(_BloomLevel.of(encoded, count, seeds))
                wrong = others.filter(levels[-1].passes(F.col("key")))
                wrong = materialize(
                    _subtract_keys(wrong, encoded) if len(levels) == 1 else wrong
                )
                encoded, others, count = wrong, encoded, wrong.count()
                seeds = range(seeds.stop, seeds.stop + least_hashes)
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Whether a key is listed. Exact for the keys that the cascade was built with, and only for those."""
        listed = F.lit(False)
        for level in reversed(self.levels):
            listed = level.passes(key) & ~listed
        return listed


def _subtract_keys(keys: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The distinct keys that are not unwanted. Unlike a join, an aggregate folds a frequent key before the shuffle."""
    marked = keys.withColumn("wanted", F.lit(True)).union(
        unwanted.withColumn("wanted", F.lit(False))
    )
    return (
        marked.groupBy("key")
        .agg(F.bool_and("wanted").alias("wanted"))
        .filter("wanted")
        .select("key")
    )
