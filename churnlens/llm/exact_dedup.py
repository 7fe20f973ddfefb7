"""Exact deduplication against a persistent index of text digests.

The index is a catalog table bucketed and sorted by digest. New documents are reduced to their
digests, combined map-side, and only digests the index lacks are appended; both sides of that
anti-join are sorted by digest, so the index itself is never shuffled again as it grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import small_side, stored, table
from churnlens.sources.warehouse import Warehouse

#: Runs of white space that are not already a single space.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest(text: str | Column) -> Column:
    """SHA-256 (hex) of a text with every run of ASCII white space made one space; null is empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " "), 256)


class DigestIndex:
    """Digests of all texts kept so far, with the id of the document that was kept."""

    def __init__(self, spark: SparkSession, name: str, buckets: int | None = None):
        self.spark, self.name = spark, name
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if not spark.catalog.tableExists(name):
            self._append(spark.createDataFrame([], "digest binary, keep_id long"))

    def _append(self, rows: DataFrame) -> None:
        writer = rows.write.mode("append").format("parquet").bucketBy(self.buckets, "digest").sortBy("digest")
        writer.saveAsTable(self.name)

    def add(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs`` (``doc_id`` long, ``text``) among themselves and against the index.

        Returns one row per document: ``doc_id``, ``keep_id`` (the document whose text stays: the
        one the index has, else the smallest id of this batch), ``group_size`` (rows of this batch
        with the text), ``kept`` and ``text_sha256``. A null text equals an empty one. Rows that
        repeat both id and text are the same document and share ``kept``; a null id is kept only
        where no row with that text has one. Adding a batch again changes nothing.
        """
        digests = stored(docs.select("doc_id", F.unhex(text_digest("text")).alias("digest")), "digests")
        batch = stored(digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "batch")
        known = self.spark.table(self.name)
        fresh = batch.select("digest", "keep_id").repartition(self.buckets, "digest").join(known.hint("merge"), "digest", "left_anti")
        self._append(fresh)
        first = self.spark.table(self.name).hint("merge")
        groups = stored(batch.drop("keep_id").join(first, "digest"), "groups")
        return digests.join(groups, "digest").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """``docs`` without the documents whose text the index or a smaller id already has."""
    dropped = stored(index.add(docs).where("NOT kept").select("doc_id").distinct(), "copies")
    return docs.join(small_side(dropped), "doc_id", "left_anti").select(*docs.columns)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate all documents into a new index and report every document's group."""
    index = DigestIndex(spark, Warehouse.for_run(spark).name("text_digests"))
    return index.add(table(spark, folder, "documents"))
