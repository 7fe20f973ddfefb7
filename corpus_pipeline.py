"""Prepare a corpus for training: from raw documents to token ids.

Each stage takes (spark, documents, folder of tables) and works on all that the stage before it kept.
``run`` writes every stage's result to the shared folder and reads it back, so a lost executor costs
no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import small_side, stored, table
from churnlens.llm.exact_dedup import DigestIndex, drop_copies
from churnlens.llm.language_id import identify_documents
from churnlens.llm.mixing import mix_sources
from churnlens.llm.sentencepiece_bpe import default_model, encode_texts
from churnlens.llm.similarity_join import similar_texts
from churnlens.sources.warehouse import Warehouse


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``."""
    return docs.join(small_side(stored(dropped.select("doc_id").distinct(), "dropped")), "doc_id", "left_anti").select(*docs.columns)


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or without a clear language; keep those that could not be judged."""
    return _without(docs, identify_documents(docs).where("NOT accepted"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each text."""
    return drop_copies(docs, DigestIndex(spark, Warehouse.for_run(spark).name("text_digests")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words."""
    return _without(docs, similar_texts(docs).where("component_id <> doc_id"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    copies = stored(mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies <> 1"), "copies")
    repeated = docs.join(small_side(copies), "doc_id", "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
    return repeated.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests that prove the round trip."""
    return encode_texts(docs, default_model())


STAGES = [
    ("language identification", keep_identified),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix),
    ("tokenisation", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
