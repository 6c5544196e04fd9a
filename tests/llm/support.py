"""Small test corpora and naive reference implementations shared by the operator tests."""

from __future__ import annotations

import re
from collections.abc import Hashable, Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
LONG_TEXT = " ".join(f"Word{n % 9_000}x{n % 7}" for n in range(60_000))

# Covers nulls in every column, empty and very long texts, and duplicate texts, rows and ids.
EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n\x0b\x0c\r", "a"),
    (4, "The same text, twice over.", "b"),
    (4, "The same text, twice over.", "b"),
    (5, "the SAME text,\ntwice over.", "é"),
    (5, "Another text under one id", "b"),
    (None, "The same text, twice over.", "Z"),
    (None, "No id at all", None),
    (-7, "É 明細\xa0😀 \x00 <|endoftext|>", "a"),
    (8, LONG_TEXT, "a"),
    (9, "z" * 30_000, "b"),
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    size score predicted cues host path rule verdict key shard position virtual_slot n_tokens prefix_tokens digest node
    group block identity row rows copies copy ids curve rank count weight pattern sources place before kept words
""".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS)
    )


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def find_connected_components[N: Hashable](
    nodes: Iterable[N], edges: Iterable[tuple[N, N]]
) -> dict[N, set[N]]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def run_sql(folder: str, sql: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages", "labels"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()
