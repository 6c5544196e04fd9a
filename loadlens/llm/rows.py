"""Filter and replicate rows that have no unique key, using copy counts computed from a subset of their columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.storage.scratch import materialize


def replicate_rows(
    docs: DataFrame, join_key: Column, copy_counts: DataFrame
) -> DataFrame:
    """Return one matching row of ``docs`` for each ``identity`` in ``copy_counts``, repeated ``copies`` times.

    The ``rows`` column of ``copy_counts`` is the number of rows in ``docs`` with that key. Rows with a unique key go
    through a hash join and are never sorted. For duplicate keys, an aggregation picks the first row by its string
    value, so that heavily duplicated rows are reduced map-side.
    """
    copy_counts = materialize(copy_counts.filter("copies > 0"))
    join_key = join_key.cast(copy_counts.schema["identity"].dataType)
    rows = docs.select(join_key.alias("identity"), F.struct("*").alias("row"))

    selected = rows.join(
        copy_counts.filter("rows = 1").hint("shuffle_hash"), "identity"
    ).select("copies", "row")
    duplicate_keys = copy_counts.filter("rows > 1")
    if not duplicate_keys.isEmpty():
        by_key = rows.join(materialize(duplicate_keys), "identity").groupBy(
            F.struct("identity", "copies").alias("key")
        )
        first_row = F.min_by("row", F.col("row").cast("string")).alias("row")
        selected = selected.union(by_key.agg(first_row).select("key.copies", "row"))
    return selected.select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies")))
    ).select("row.*")
