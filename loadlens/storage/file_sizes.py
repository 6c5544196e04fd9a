"""Convert a maximum file size in bytes into row limits, since the writer can only cap rows per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.numbers import or_zero
from loadlens.schemas import STRING

# Bytes reserved for a fixed-width value or string length prefix, plus its dictionary index and null marker.
_BYTES_PER_VALUE = 16

# Fraction of a file available for row data. The rest is reserved for page headers and the footer.
_ROW_DATA_FRACTION = 0.9

_MIN_SIZE_CLASS_BYTES = 512
_SIZE_CLASS_GROWTH_FACTOR = 32


def estimate_max_row_bytes(df: DataFrame) -> Column:
    """Estimate an upper bound on each row's size in a Parquet file, in bytes."""
    string_lengths = [
        or_zero(F.octet_length(field.name))
        for field in df.schema
        if field.dataType == STRING
    ]
    return sum(string_lengths, F.lit(_BYTES_PER_VALUE * len(df.columns)).cast("long"))


def split_by_row_size(
    df: DataFrame, max_file_bytes: int
) -> list[tuple[DataFrame, int]]:
    """Split rows into size classes, pairing each with the number of uncompressed rows that fit in a file.

    With a single row limit, one very long string would force small files across the whole table.
    """
    row_bytes = estimate_max_row_bytes(df)
    size_class = F.greatest(
        F.ceil(
            F.log(float(_SIZE_CLASS_GROWTH_FACTOR), row_bytes / _MIN_SIZE_CLASS_BYTES)
        ),
        F.lit(0),
    )
    return [
        (
            df.filter(size_class == class_id),
            max(1, int(max_file_bytes * _ROW_DATA_FRACTION) // max_row_bytes),
        )
        for class_id, max_row_bytes in df.groupBy(size_class)
        .agg(F.max(row_bytes))
        .collect()
    ]
