"""A streaming flat map that expands each row, such as a file, into any number of rows with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from loadlens.schemas import STRING

MAX_BATCH_CHARS = 8 << 20
_ROW_OVERHEAD_CHARS = 256


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: StructType
) -> DataFrame:
    """Flat-map ``func`` over the rows, emitting Arrow batches bounded by the size of their string columns."""
    arrow_schema = to_arrow_schema(schema)
    string_columns = [field.name for field in schema if field.dataType == STRING]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_chars = [], 0
        for row in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            for result in func(row):
                buffer.append(result)
                buffered_chars += _ROW_OVERHEAD_CHARS
                for name in string_columns:
                    buffered_chars += len(result.get(name) or "")
                if buffered_chars >= MAX_BATCH_CHARS:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_chars = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)
