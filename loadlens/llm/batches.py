"""Helpers for vectorized text processing in size-bounded slices."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from loadlens.llm.columns import null_to_empty

MAX_SLICE_BYTES = 2 << 20
# Added to each text's size so that slices of very short texts also have a bounded row count.
_ROW_OVERHEAD_BYTES = 256


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, including the final end offset."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying ``data``. The inverse of :func:`flatten_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` delimited by ``offsets``."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def iter_slices(
    texts: pa.Array, target_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, about ``target_bytes`` each, so working arrays do not grow with Spark's batch size.

    Workers are reused across tasks, so unused memory in Arrow's pool is released after the last slice.
    """
    starts = flatten_to_bytes(texts)[1][:-1] + _ROW_OVERHEAD_BYTES * np.arange(
        len(texts)
    )
    boundaries = np.flatnonzero(np.diff(starts // target_bytes)) + 1
    yield from (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )
    pa.default_memory_pool().release_unused()


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence[np.ndarray | pa.Array]],
    schema: str,
) -> DataFrame:
    """Add columns by applying ``compute`` to slices of ``text``. Nulls are passed as empty strings.

    Only the text column is sent to Python workers, so the other columns may have any name and type.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in iter_slices(texts):
            computed = compute(texts[row_slice].cast(pa.string()))
            columns = [
                pa.array(values).cast(field.type)
                for values, field in zip(computed, fields)
            ]
            chunks.append(pa.StructArray.from_arrays(columns, fields=fields))
        return pa.concat_arrays(chunks)

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on its result.
    text_udf = F.arrow_udf(process_batch, result_type).asNondeterministic()
    temp_column = f"_{uuid4().hex}"
    computed = docs.withColumn(temp_column, text_udf(null_to_empty("text")))
    return computed.withColumns(
        {name: F.col(temp_column)[name] for name in result_type.names}
    ).drop(temp_column)


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: Any

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_code[V](spark: SparkSession, value: V) -> Broadcast[V]:
    """Broadcast an object of bounded size along with its code. Workers reuse it, and its caches, across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
