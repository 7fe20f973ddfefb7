"""Mix document sources to target weights by weighted fair queueing.

Within its source, each document stands at a reproducible random place. A copy of it finishes at
the virtual time ``(words of the source up to and with it) / (target of the source)``; a source
whose target exceeds its size goes round again, up to ``MOST_COPIES`` times. All copies are then
sorted by finish time, and the mix takes them until its budget, the words of all sources, is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.common import WORD, buckets_for, shuffle_partitions, stored, table, unit_hash

#: A document is taken at most so many times, and a target is at most so many times its source.
MOST_COPIES = 3


def source_targets(sources: DataFrame, weights: int = 3) -> DataFrame:
    """Add ``target`` to a table of sources (``source``, ``source_size``).

    Sources in code point order, null last, weigh 1, 2, ..., ``weights`` in turn and share the sum
    of all sizes by weight. A target stops at ``MOST_COPIES`` times its source; what is over goes
    to the others by weight. Below their limits, all sources have the same ``target / weight``: the
    highest level that any number of full sources, in the order in which they fill, leaves to the rest.
    """
    every = Window.partitionBy(F.lit(0))
    limit, weight = F.col("source_size") * MOST_COPIES, F.col("weight")
    full = every.orderBy(limit / weight, "place")
    level = (F.col("total") - F.sum(limit).over(full) + limit) / (F.sum(weight).over(every) - F.sum(weight).over(full) + weight)
    ranked = (
        sources.withColumn("place", F.row_number().over(every.orderBy(F.asc_nulls_last("source"))))
        .withColumn("weight", (F.col("place") - 1) % weights + 1)
        .withColumn("total", F.sum("source_size").over(every))
        .withColumn("level", level)
    )
    return ranked.withColumn("level", F.max("level").over(every)).select(
        "source", "place", "source_size", F.least(limit.cast("double"), F.col("level") * weight).alias("target")
    )


def mix_sources(docs: DataFrame, rows_per_slice: int = 10_000) -> DataFrame:
    """Say how often the mix takes each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``size`` (words of the text; null: none), ``source_size``, ``target``,
    ``taken`` (words the mix takes from the row, repeats counted) and ``copies``. Documents
    without words take no room and are never taken. Equal rows have places of their own, and
    reruns over the same rows agree.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = stored(docs.select("doc_id", "source", words.alias("size"), F.xxhash64("text").alias("body")), "words")
    sources = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    slices = buckets_for(rows.count(), rows_per_slice)

    # Places within a source are summed slice by slice, so a large source is no single task's work.
    rows = (
        rows.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
        .withColumn("at", unit_hash(F.col("doc_id"), F.col("body"), seed="mix"))
        .withColumn("slice", F.floor(F.col("at") * slices))
    )
    rows = stored(rows, "placed")
    before = F.sum("part").over(Window.partitionBy("place").orderBy("slice")) - F.col("part")
    starts = rows.groupBy("place", "slice").agg(F.sum("size").alias("part")).select("place", "slice", before.alias("start"))
    within = Window.partitionBy("place", "slice").orderBy("at", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.join(starts, ["place", "slice"]).withColumn("upto", F.col("start") + F.sum("size").over(within))
    rows = rows.drop("start", "slice").withColumn("row", F.monotonically_increasing_id())

    rounds = F.explode(F.sequence(F.lit(0), F.when(F.col("size") > 0, MOST_COPIES - 1).otherwise(0)))
    finish = (F.col("round") * F.col("source_size") + F.col("upto")) / F.col("target")
    order = ["finish", "place", "round", "upto", "row"]
    queue = stored(
        rows.withColumn("round", rounds).withColumn("finish", F.when(F.col("target") > 0, finish))
        .repartitionByRange(shuffle_partitions(docs.sparkSession), *order)
        .withColumn("range", F.spark_partition_id()),
        "queue",
    )
    before = F.sum("part").over(Window.partitionBy(F.lit(0)).orderBy("range")) - F.col("part")
    starts = queue.groupBy("range").agg(F.sum("size").alias("part")).select("range", before.alias("start"))
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    taken = (F.col("size") > 0) & (F.col("start") + F.sum("size").over(within) <= budget)
    return (
        queue.join(starts, "range").withColumn("taken", taken)
        .groupBy("row", "doc_id", "size", "source_size", "target").agg(F.count_if("taken").alias("copies"))
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
    )


def mixed_documents(spark, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mix_sources(table(spark, folder, "documents"))
