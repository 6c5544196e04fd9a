"""Pack documents into training sequences so that similar documents are adjacent.

Each document's tokens are feature-hashed into a vector, projected to a few dimensions and mapped to a Hilbert curve.
Documents are concatenated in curve order, and the resulting token stream is split into sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.distributed.ranking import with_rank
from loadlens.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    to_list_array,
    owners,
    broadcast_with_code,
    with_text_columns,
)
from loadlens.llm.hashing import mix64, uniform
from loadlens.llm.hilbert import hilbert_keys
from loadlens.llm.running import with_running_totals
from loadlens.llm.tokenizer import BpeFile
from loadlens.storage.scratch import materialize

FEATURE_BITS = 9
DIMENSIONS = 6
AXIS_BITS = 10


@dataclass(frozen=True)
class PackingResult:
    """Packed documents, with one row in ``pieces`` for each segment of a document within a single sequence.

    ``doc_id``, ``copy`` and ``doc_tokens`` describe the document, and ``curve`` is its Hilbert key. A piece covers
    ``length`` tokens from document position ``start`` and begins at ``offset`` in sequence ``sequence_id``. ``ids``
    stores its token IDs as a binary buffer of ``id_type`` values.
    """

    pieces: DataFrame
    id_type: np.dtype
    sequence_length: int

    def checksum(self) -> Column:
        """Return the CRC-32 of a piece's token IDs as little-endian 32-bit integers, regardless of storage width."""
        id_type = self.id_type

        def compute_checksums(pieces: pa.Array) -> pa.Array:
            uint32_ids = (
                np.frombuffer(ids.as_buffer(), id_type).astype("<u4") for ids in pieces
            )
            return pa.array(map(zlib.crc32, uint32_ids), pa.int64())

        return F.arrow_udf(compute_checksums, "long")("ids")

    def sequences(self, pad_id: int) -> DataFrame:
        """Return each ``sequence_id`` with padded ``input_ids`` and piece offsets (``starts``) for attention masks."""
        id_type = self.id_type
        length = self.sequence_length

        def pad_sequences(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for sequences in batches:
                data, offsets = flatten_to_bytes(sequences)
                ids = np.full((len(sequences), length), pad_id, np.int32)
                ids[
                    np.arange(length) < np.diff(offsets)[:, None] // id_type.itemsize
                ] = data.view(id_type)
                yield to_list_array(ids.ravel(), np.arange(len(sequences) + 1) * length)

        sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
            "pieces"
        )
        concatenated_ids = F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        )
        input_ids = F.arrow_udf(pad_sequences, "array<int>")(concatenated_ids).alias(
            "input_ids"
        )
        grouped = self.pieces.groupBy("sequence_id").agg(sorted_pieces)
        return grouped.select(
            "sequence_id", input_ids, F.col("pieces.offset").alias("starts")
        )


def curve_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each document's Hilbert curve key from its token IDs."""
    num_features = 1 << FEATURE_BITS
    num_docs = len(offsets) - 1
    token_to_feature = (
        mix64(np.arange(int(ids.max(initial=0)) + 1)) % num_features
    ).astype(np.int64)
    counts = np.bincount(
        owners(offsets) << FEATURE_BITS | token_to_feature[ids],
        minlength=num_docs * num_features,
    )
    # Square roots of relative frequencies give a unit vector and keep the most frequent tokens from dominating.
    vectors = np.sqrt(
        counts.reshape(num_docs, num_features)
        / np.maximum(np.diff(offsets), 1)[:, None]
    )
    projection = np.sign(uniform(np.arange(num_features * DIMENSIONS)) - 0.5).reshape(
        num_features, DIMENSIONS
    )
    # Projected values are roughly standard normal, and this logistic function approximates the normal CDF.
    coordinates = 1 / (1 + np.exp(-1.7 * np.einsum("df,fk->dk", vectors, projection)))
    return hilbert_keys(coordinates * ((1 << AXIS_BITS) - 1), AXIS_BITS)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, sequence_length: int, end_id: int
) -> PackingResult:
    """Tokenize each text, append ``end_id`` and pack the tokens into sequences numbered from 0.

    All sequences except the last are full. Texts are tokenized once, only per-document metadata is sorted, and token
    IDs are shuffled once to be split into pieces.

    A null or empty text produces only ``end_id``, and null document IDs are preserved. Ties on the curve are broken by
    document ID. Duplicate rows are all packed, with a zero-based ``copy`` index. Each copy index gets its own pass
    along the curve, so that copies of a document upsampled by a mix are not adjacent.
    """
    bpe_file = BpeFile(tokenizer_path)
    bpe_broadcast = broadcast_with_code(docs.sparkSession, bpe_file)
    width = bpe_file.id_type.itemsize

    def encode(texts: pa.Array) -> list:
        ids, offsets = bpe_broadcast.value.encode(texts)
        with_eos = (
            np.insert(ids, offsets[1:], end_id),
            (offsets + np.arange(len(offsets))) * width,
        )
        return [
            to_binary_array(*with_eos),
            np.diff(offsets) + 1,
            curve_keys(ids, offsets),
        ]

    encoded = with_text_columns(
        docs.select("doc_id", "text"), encode, "ids binary, doc_tokens long, curve long"
    )
    key_columns = {
        "content": F.xxhash64("doc_id", "ids"),
        "row": F.monotonically_increasing_id(),
    }
    encoded = materialize(encoded.drop("text").withColumns(key_columns))

    ranked = with_rank(encoded.drop("ids"), ["row"], by=["content"]).withColumn(
        "copy", F.col("rank") - 1
    )
    layout = with_running_totals(
        ranked.drop("rank", "group_size"),
        ["copy", "curve", "doc_id", "content"],
        "doc_tokens",
    )
    positioned = encoded.select("row", "ids").join(layout.hint("shuffle_hash"), "row")

    doc_start = F.col("before")
    doc_end = F.col("before") + F.col("doc_tokens")
    seq_ids = F.sequence(
        *(
            F.call_function("div", pos, F.lit(sequence_length))
            for pos in (doc_start, doc_end - 1)
        )
    )
    seq_start = F.col("sequence_id") * sequence_length
    start = F.greatest(doc_start, seq_start)
    end = F.least(doc_end, seq_start + sequence_length)
    pieces = positioned.withColumn("sequence_id", F.explode(seq_ids)).select(
        "doc_id",
        "copy",
        "doc_tokens",
        "curve",
        (start - doc_start).alias("start"),
        (end - start).alias("length"),
        "sequence_id",
        (start - seq_start).alias("offset"),
        F.substring(
            "ids",
            ((start - doc_start) * width + 1).cast("int"),
            ((end - start) * width).cast("int"),
        ).alias("ids"),
    )
    return PackingResult(pieces, bpe_file.id_type, sequence_length)
