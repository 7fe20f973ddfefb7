"""Deal documents into shards that are level in bytes, tokens and rows at once.

Documents with equal texts form a group and stay together. Groups are vectors (bytes, tokens,
rows) as shares of the whole; the largest are placed first, each in the shard where the dot
product with what the shard has left is highest. Groups larger than a packing task's part of a shard
are few and placed before all others. The rest is spread over the tasks by hash, and every task fills its
part of what the shards have left, so tasks need not know of each other. Only a group larger than a whole
shard is split.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.common import WORD, buckets_for, small_side, stored, table

_SIZES = ["size", "tokens", "rows"]


def place_groups(sizes: np.ndarray, total: np.ndarray, room: np.ndarray, turn: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The shard of each group, and the room that is left.

    ``sizes`` has one row per group, one column per quantity to balance; ``total`` is what the shards hold together
    and ``room`` each shard's share of it. ``turn`` says which shard wins ties, so that separate calls don't favour the same one.
    """
    share = sizes / np.where(total > 0, total, 1)
    left = room.copy()
    taken = np.zeros(len(sizes), np.int32)
    order = np.argsort(-share.max(axis=1), kind="stable") if len(sizes) else np.zeros(0, int)
    ring = (np.arange(len(room)) + turn) % len(room)
    for k in order.tolist():
        best = ring[np.argmax(left[ring] @ share[k])]
        left[best] -= share[k]
        taken[k] = best
    return taken, left


def shard_documents(docs: DataFrame, shards: int, rows_per_task: int = 100_000) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to one of ``shards`` shards.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8 for the id), ``text_crc32`` (a
    null text counts as empty), ``law`` (``bytes``: shard sizes are near equal), ``shard``,
    ``slot`` (0, 1, ... within the shard), ``grown_shard`` (null: this law does not keep rows in
    place when shards are added) and ``tokens``. Repeated rows are dealt like any others.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
            F.regexp_count(text, F.lit(WORD)).cast("long").alias("tokens"), F.xxhash64(text).alias("same"), F.lit(1).cast("long").alias("rows"),
        ),
        "sizes",
    )
    total = rows.agg(*(F.sum(c).alias(c) for c in _SIZES)).first()
    tasks = buckets_for(total["rows"] or 0, rows_per_task)
    part = {c: max(1.0, (total[c] or 0) / (tasks * shards)) for c in _SIZES}
    parts = F.greatest(*(F.sum(c) / F.lit(part[c]) for c in _SIZES))
    large = stored(rows.groupBy("same").agg(parts.alias("parts"), *(F.sum(c).alias(c) for c in _SIZES)).where("parts > 1"), "large_groups")
    split = (F.col("parts") > tasks) & (F.col("rows") > 1)

    # At most 3 * tasks * shards groups exceed a task's part in one of the three quantities.
    whole = large.where(~split).select("same", *_SIZES).toPandas().sort_values("same")
    room = np.full((shards, len(_SIZES)), 1 / shards)
    whole["placed"], room = place_groups(whole[_SIZES].to_numpy(float), np.array([total[c] or 0 for c in _SIZES], float), room)
    room = np.maximum(room, 1e-12)
    room /= room.sum(axis=0)
    placed = rows.sparkSession.createDataFrame(pa.Table.from_pandas(whole[["same", "placed"]], preserve_index=False))
    known = stored(placed.withColumn("pieces", F.lit(1).cast("long")).unionByName(
        large.where(split).select("same", F.lit(None).cast("int").alias("placed"), F.ceil("parts").alias("pieces"))
    ), "known_groups")
    piece = F.pmod(F.xxhash64("doc_id"), F.coalesce("pieces", F.lit(1)))
    rows = rows.join(small_side(known), "same", "left").withColumn("same", F.xxhash64("same", piece))
    # Rows that have their shard already are only numbered, by any task.
    task = F.pmod(F.when(F.col("placed").isNull(), F.col("same")).otherwise(F.xxhash64("doc_id")), F.lit(tasks)).cast("int")

    def pack(key, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["same", "doc_id", "size"], kind="stable")
        groups = frame[frame["placed"] < 0].groupby("same", sort=False)[_SIZES].sum()
        sizes = groups.to_numpy(float)
        shard = pd.Series(place_groups(sizes, sizes.sum(axis=0), room, key[0])[0], index=groups.index)
        frame["shard"] = np.where(frame["placed"] < 0, shard.reindex(frame["same"], fill_value=0).to_numpy(), frame["placed"])
        frame["at"] = frame.groupby("shard").cumcount()
        return frame[["task", "doc_id", "size", "text_crc32", "tokens", "shard", "at"]]

    packed = stored(
        rows.select(task.alias("task"), "same", "doc_id", "text_crc32", F.coalesce("placed", F.lit(-1)).alias("placed"), *_SIZES)
        .groupBy("task").applyInPandas(pack, "task int, doc_id long, size long, text_crc32 long, tokens long, shard int, at long"),
        "packed",
    )
    before = F.sum("k").over(Window.partitionBy("shard").orderBy("task")) - F.col("k")
    starts = packed.groupBy("shard", "task").agg(F.count("*").alias("k")).select("shard", "task", before.alias("start"))
    return packed.join(starts, ["shard", "task"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("start") + F.col("at")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "tokens",
    )


def balanced_shards(spark, folder: str) -> DataFrame:
    """All documents in 24 shards of near equal size."""
    return shard_documents(table(spark, folder, "documents"), shards=24)
