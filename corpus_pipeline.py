"""Build training sequences from raw documents: toxicity filtering, near-deduplication, source mixing and packing.

Every stage takes the session, the previous stage's output and the corpus table directory. All stages except the last
return input rows unmodified and preserve the input schema, whatever the column names. Every stage accepts nulls and
empty tables; see each operator's docstring for how they are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.mixing import apply_mix
from loadlens.llm.near_duplicates import drop_near_duplicates
from loadlens.llm.queries import production_mix, production_pieces, read_table
from loadlens.llm.toxicity import drop_toxic, train_toxicity
from loadlens.storage.scratch import keeps_only_result


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the ``labels`` table. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the smallest id in each near-duplicate cluster. Texts with no words are all kept."""
    return drop_near_duplicates(docs, threshold=0.8)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times to reach its source's target weight. Texts with no words are dropped."""
    return apply_mix(docs, F.array("source"), production_mix(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into chunks with their token ``ids``. ``copy`` distinguishes copies of the same document."""
    return production_pieces(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("packing", packed),
]


@keeps_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each result is written as Parquet and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
    return STAGES[-1][1](spark, docs, sf_dir)
