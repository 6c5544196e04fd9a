"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``, ``toxic``),
``embeddings`` (``vec_id``, ``embedding``, ``label``) and ``pages`` (``page_id``, ``url``). Each query reads only the
tables it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.columns import word_count
from loadlens.llm.embedding_duplicates import embedding_duplicate_classes
from loadlens.llm.language_model import score_texts, train_ppm, train_unigram
from loadlens.llm.mixing import MixPlan, cyclic_weights, plan_mix
from loadlens.llm.near_duplicates import near_duplicate_classes
from loadlens.llm.packing import pack_documents
from loadlens.llm.sharding import SlotMapStore, shard_documents
from loadlens.llm.token_counts import count_tokens
from loadlens.llm.tokenizer import tokenizer_path
from loadlens.llm.top_k import quantize, top_inner_products
from loadlens.llm.toxicity import score_toxicity, train_toxicity
from loadlens.llm.url_filter import classify_urls
from loadlens.storage.scratch import allocate_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
EOS_TOKEN_ID = 1
NUM_SHARDS = 24
URL_RULES = """
SELECT * FROM (
    VALUES ('org', '/', 'allow'),
           ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'),
           ('com', '/de/', 'block')
) AS rules(host, path, verdict)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold out of five. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(fold)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches and duplicate cluster within its label, at a cosine similarity of at least 0.98."""
    return embedding_duplicate_classes(
        read_table(spark, data_dir, "embeddings"), threshold=0.98, label="label"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds the context, and how many characters fit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(
        docs, tokenizer_path(TOKENIZER_FILE), CONTEXT_TOKENS, keep_table=False
    ).drop("text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position (``slot``) in one of 24 shards of roughly equal byte size."""
    store = SlotMapStore(spark, allocate_scratch_folder(spark, "slot-maps").path)
    return shard_documents(
        read_table(spark, data_dir, "documents"), store, NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the ``held_out`` fold."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~in_fold(0))
    )
    return score_toxicity(docs, model).select(
        "doc_id", in_fold(0).alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule and verdict. Pages that match no rule are allowed."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        spark.sql(URL_RULES),
    )
    return classified.drop("url")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained without the ``held_out`` fold."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", in_fold(1))
    train_docs = docs.filter(~F.col("held_out"))
    return score_texts(
        docs,
        train_ppm(train_docs),
        train_unigram(train_docs),
        keep=["doc_id", "held_out"],
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.85."""
    return near_duplicate_classes(
        read_table(spark, data_dir, "documents"), threshold=0.85
    ).drop("digest")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by quantized inner product for each vector whose ID is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("weights")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def production_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus word count, with cyclic source weights 3, 1, 2 and at most two copies per row."""
    return plan_mix(
        docs,
        F.array("source"),
        word_count("text"),
        cyclic_weights([3, 1, 2]),
        volume=1.5,
        max_repeats=2,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with the size and target of its source."""
    plan = production_mix(read_table(spark, data_dir, "documents"))
    allocations = plan.choices.join(
        plan.sources, F.col("sources")[0].eqNullSafe(F.col("source"))
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def production_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into context-length sequences and return each piece with a checksum of its token IDs."""
    packing = pack_documents(
        docs, tokenizer_path(TOKENIZER_FILE), CONTEXT_TOKENS, EOS_TOKEN_ID
    )
    return packing.pieces.withColumn("ids_crc32", packing.checksum())


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = production_pieces(read_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )
