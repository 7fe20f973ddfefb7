"""Audit of quality filters: what each of them removes, in every order they can be applied in.

A document is reduced to a mask of the filters it fails. What happens to a mask at each step of each
order is known beforehand and written into one big integer, with a field of 64 bits for every outcome.
Adding the integers of a part's documents counts all outcomes of all orders at once; no field can
overflow into the next one before a part has 2**64 documents.
"""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import stored, table

#: Filters by letter; bit k of a mask says that a document fails the k-th.
FILTERS = {
    "A": "fewer than 200 words",
    "B": "under half of the words are distinct",
    "C": "over 2 % capitals",
    "D": "markup characters",
    "E": "copy of a document with a smaller id",
}
_CAPITALS, _MARKUP = bytes(range(ord("A"), ord("Z") + 1)), b"#$%&*|"


def failed_by_text(text: bytes) -> int:
    """Mask of the filters A to D that a text (UTF-8) fails."""
    words = text.split()  # bytes are split at ASCII white space only
    points = len(text.decode("utf-8", "replace"))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    fails = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * capitals > 2 * points,
        len(text.translate(None, _MARKUP)) < len(text),
    )
    return sum(failed << k for k, failed in enumerate(fails))


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and ``fails``, the mask of all filters each of ``docs`` fails.

    ``docs`` has ``doc_id``, ``text`` and ``source``; a null text is empty and a null source the part
    ``''``. Rows that repeat both id and text are no copies of each other; a row without an id neither
    is a copy nor has any.
    """

    def read(batches):
        for batch in batches:
            texts = [x or b"" for x in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "part": batch.column("part"),
                    "digest": pa.array([hashlib.blake2b(x, digest_size=16).digest() for x in texts], pa.binary()),
                    "fails": pa.array([failed_by_text(x) for x in texts], pa.int32()),
                }
            )

    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
    read_rows = stored(rows.mapInArrow(read, "doc_id long, part string, digest binary, fails int"), "failed")
    first = read_rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    # Id and digest together spread a large group of copies over all tasks.
    copy = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), 1 << list(FILTERS).index("E")).otherwise(0)
    return read_rows.join(first, ["digest", "doc_id"], "left").select("doc_id", "part", (F.col("fails") + copy).alias("fails"))


def packed_outcomes(filters: int) -> list[int]:
    """For each mask, one integer that holds its outcome at every step of every order.

    Fields follow order by order and step by step, three for each step: kept so far, removed by this
    step, removed earlier although this filter fails it too.
    """
    orders = np.array(list(itertools.permutations(range(filters))))
    packed = []
    for mask in range(1 << filters):
        fails = (mask >> orders & 1).astype(bool)
        gone = np.cumsum(fails, axis=1) > fails
        fields = np.stack([~gone & ~fails, ~gone & fails, gone & fails], axis=-1)
        packed.append(int.from_bytes(fields.astype("<u8").tobytes(), "little"))
    return packed


def audit_orders(rows: DataFrame, names: str) -> DataFrame:
    """Count what filters do to each part in every order.

    ``rows`` has a row for each document: ``part``, ``fails`` (mask over the letters of ``names``),
    ``good`` and ``toxic`` (booleans, null: false). Returns, for each part, a row for each order and
    step, zeros included: documents ``kept`` after the step, ``removed`` by it, ``redundant`` (fail the
    step's filter but are gone), ``unique_fails`` (fail no other filter), good and toxic ones removed,
    and ``shapley``, what the step's filter removes in all orders together. No rows give no parts.
    """
    n = len(names)
    packed = packed_outcomes(n)
    orders = list(itertools.permutations(range(n)))
    at = np.array(orders)

    def unpack(total: int) -> np.ndarray:
        return np.frombuffer(total.to_bytes(len(orders) * n * 24, "little"), "<u8").reshape(len(orders), n, 3).astype(np.int64)

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        integers = [packed[mask] * number for mask, number in zip(frame["fails"], frame["documents"].tolist(), strict=True)]
        everything, good, toxic = (
            unpack(sum(itertools.compress(integers, chosen))) for chosen in (itertools.repeat(True), frame["good"], frame["toxic"])
        )
        removed = everything[..., 1]
        alone = np.zeros(n, np.int64)
        alone[at[:, -1]] = removed[:, -1]  # the last filter removes what passes all others
        return pd.DataFrame(
            {
                "part": frame["part"].iloc[0],
                "filter_order": np.repeat(["".join(names[k] for k in order) for order in orders], n),
                "step": np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders)),
                "kept": everything[..., 0].ravel(),
                "removed": removed.ravel(),
                "redundant": everything[..., 2].ravel(),
                "unique_fails": alone[at].ravel(),
                "good_lost": good[..., 1].ravel(),
                "toxic_lost": toxic[..., 1].ravel(),
                "shapley": np.bincount(at.ravel(), removed.ravel(), n).astype(np.int64)[at].ravel(),
            }
        )

    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    masks = rows.select("part", "fails", *flags).groupBy("part", "fails", "good", "toxic").agg(F.count("*").alias("documents"))
    schema = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return masks.groupBy("part").applyInPandas(count, schema)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the five filters over all documents, source by source."""
    labels = table(spark, folder, "labels").where("doc_id IS NOT NULL").groupBy("doc_id")
    labels = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failed = failed_filters(table(spark, folder, "documents"))
    return audit_orders(failed.join(labels, "doc_id", "left"), "".join(FILTERS))
