"""Hard negatives of embeddings, mined with Fagin's threshold algorithm.

An anchor's positives are its best matches of the same label. A hard negative has another label and a
score within a window set by a positive's score: close to the anchor, but not closer than its own kind.

Vectors lie in blocks that hold a sorted list of candidates for each dimension. An anchor reads all lists
in step, from the top where its own component is positive and from the bottom where it is negative. What
it meets is scored in full. The values it has reached in each list bound the score of everything not yet
met; once that threshold is strictly below each window's k-th best score, the block holds nothing more.
A first share of the blocks gives every window a score to beat before the rest is searched.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.common import buckets_for, stored, table

#: Vectors in a block, and anchors in a group.
BLOCK, GROUP = 4096, 256


def _pack(rows: DataFrame, width: int) -> DataFrame:
    """One row for each block: its number, the labels it has, and packed ids, labels, vectors and sorted lists."""

    def pack(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        block = pa.Table.from_batches(batches).combine_chunks()
        labels = block["label"].to_numpy()
        x = block["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        lists = np.argsort(x, axis=0, kind="stable").T.astype("<i4")  # candidates by rising value, for each dimension
        yield pa.record_batch(
            {
                "block": block["block"].combine_chunks()[:1],
                "has": pa.array([np.unique(labels)], pa.list_(pa.int64())),
                **{k: pa.array([v.tobytes()], pa.binary()) for k, v in (("ids", block["vec_id"].to_numpy()), ("labels", labels), ("vectors", x), ("lists", lists))},
            }
        )

    numbered = rows.repartitionByRange(buckets_for(rows.count(), BLOCK), "label", "vec_id").withColumn("block", F.spark_partition_id())
    return stored(numbered.mapInArrow(pack, "block int, has array<long>, ids binary, labels binary, vectors binary, lists binary"), "blocks")


def best_in_windows(anchor: np.ndarray, allowed: np.ndarray, x: np.ndarray, lists: np.ndarray, windows: list[tuple[float, float]], k: int):
    """Threshold algorithm: the ``k`` best of the ``allowed`` rows of ``x`` with a score inside each window.

    ``lists`` has the rows of ``x`` by rising value for each dimension. Returns, for each window, the rows
    of all candidates that can be among its ``k`` best, ties at the last place included, and their scores.
    """
    n = len(x)
    up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
    met, scores = np.zeros(n, bool), np.full(n, -np.inf)
    depth, bars = 0, [low for low, _ in windows]
    while depth < n:
        before, depth = depth, min(n, max(64, 2 * depth))
        reached = np.zeros(n, bool)
        reached[lists[up, n - depth : n - before]] = True
        reached[lists[down, before:depth]] = True
        new = np.flatnonzero(reached & ~met & allowed)
        scores[new] = x[new] @ anchor
        met |= reached
        threshold = x[lists[up, n - depth], up] @ anchor[up] + x[lists[down, depth - 1], down] @ anchor[down]
        for i, (low, high) in enumerate(windows):
            inside = scores[(scores >= low) & (scores <= high)]
            bars[i] = max(low, np.partition(inside, -k)[-k]) if len(inside) >= k else low
        if all(threshold < bar for bar in bars) or met.all():
            break
    if not met.all() and threshold >= min(bars, default=np.inf):  # all products are zero: no list tells rows apart
        rest = np.flatnonzero(~met & allowed)
        scores[rest] = x[rest] @ anchor
    found = [np.flatnonzero((scores >= bar) & (scores <= high) & allowed) for bar, (_, high) in zip(bars, windows, strict=True)]
    return [(rows, scores[rows]) for rows in found]


def _search(asked: DataFrame, blocks: DataFrame, pairs: DataFrame, k: int, same: bool) -> DataFrame:
    """Candidates for the ``k`` best scores of each window, from the blocks that ``pairs`` (bunch, block) name."""

    def score(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                group, ids, labels, vectors, lists = (batch.column(c)[row] for c in range(5))
                ids, labels = np.frombuffer(ids.as_buffer(), np.int64), np.frombuffer(labels.as_buffer(), np.int64)
                x = np.frombuffer(vectors.as_buffer(), np.float64).reshape(len(ids), -1)
                lists = np.frombuffer(lists.as_buffer(), "<i4").reshape(-1, len(ids))
                found = []
                for anchor in group:
                    vec_id, label, windows = anchor["vec_id"].as_py(), anchor["label"].as_py(), anchor["windows"].as_py()
                    allowed = (labels == label) & (ids != vec_id) if same else labels != label
                    limits = [(w["low"], w["high"]) for w in windows]
                    best = best_in_windows(anchor["vector"].values.to_numpy(), allowed, x, lists, limits, k)
                    for window, (rows, scores) in zip(windows, best, strict=True):
                        rows, scores = (v[np.lexsort((ids[rows], -scores))[:k]] for v in (rows, scores))
                        found.append((np.full(len(rows), vec_id), np.full(len(rows), window["window"]), ids[rows], scores.astype(np.int64)))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found, strict=True)], ["anchor_id", "window", "vec_id", "score"])

    held = blocks.select("block", "ids", "labels", "vectors", "lists")
    rows = asked.join(pairs, "bunch").join(held, "block").select("anchors", *held.columns[1:])
    return rows.mapInArrow(score, "anchor_id long, window long, vec_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _best(anchors: DataFrame, blocks: DataFrame, count: int, k: int, same: bool) -> DataFrame:
    """The ``k`` best matches of each anchor and window (``vec_id``, ``label``, ``vector``, ``windows``) in all blocks."""
    groups = buckets_for(anchors.count(), GROUP)

    def asked(rows: DataFrame) -> DataFrame:
        number = F.pmod(F.xxhash64("vec_id"), F.lit(groups))
        bunch = F.struct("label", number.alias("number")) if same else F.struct(number.alias("number"))
        return rows.groupBy(bunch.alias("bunch")).agg(F.collect_list(F.struct("vec_id", "label", "vector", "windows")).alias("anchors"))

    def pairs(rows: DataFrame, share: Column) -> DataFrame:
        if same:  # only blocks that have the label
            having = blocks.select("block", F.explode("has").alias("label"))
            met = rows.select("bunch", F.col("bunch.label").alias("label")).join(having, "label").select("bunch", "block")
        else:
            met = rows.select("bunch", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("block"))
        return met.where(share)

    step = math.isqrt(count)
    some = F.pmod("block", F.lit(step)) == 0
    groups_asked = stored(asked(anchors), "anchor_groups")
    first = stored(_ranked(_search(groups_asked, blocks, pairs(groups_asked, some), k, same), k), "first_matches")
    if step == 1:
        return first
    # The k-th score so far is the least that a window still needs.
    least = first.where(F.col("rank") == k).groupBy(F.col("anchor_id").alias("vec_id")).agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("least"))
    raised = F.transform(
        "windows", lambda w: F.struct(w["window"].alias("window"), F.greatest(w["low"], F.try_element_at("least", w["window"]).cast("double")).alias("low"), w["high"].alias("high"))
    )
    later = stored(asked(anchors.join(least, "vec_id", "left").withColumn("windows", raised)), "anchor_groups")
    return _ranked(first.drop("rank").union(_search(later, blocks, pairs(later, ~some), k, same)), k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90
) -> DataFrame:
    """Hard negatives for each anchor and each of its ``positives`` best matches of the same label.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (whole numbers as doubles, so that sums below
    2**53 are exact); ``is_anchor`` picks the anchors. Negatives are the ``negatives`` best matches of other
    labels that score between ``low_percent`` and ``high_percent`` of the positive. Rows with a null in id,
    label or vector take no part; of rows that repeat an id, the smallest (label, vector) does; shorter
    vectors count as filled with zeros. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``, ties going to the smaller id. An anchor
    without positives or without negatives in a window has no rows there; an empty table gives none.
    """
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & whole)
    valid = valid.groupBy(F.col("vec_id").cast("long")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("v"))
    valid = stored(valid.select("vec_id", "v.*"), "vectors")
    width = max(valid.agg(F.max(F.size("vector"))).first()[0] or 1, 1)
    filled = valid.withColumn("vector", F.slice(F.concat("vector", F.array_repeat(F.lit(0.0), width)), 1, width))
    blocks = _pack(filled, width)
    count = (blocks.agg(F.max("block")).first()[0] or 0) + 1

    def window(number: Column, low: Column, high: Column) -> Column:
        return F.struct(number.cast("long").alias("window"), low.cast("double").alias("low"), high.cast("double").alias("high"))

    anchors = stored(filled.where(is_anchor), "anchors")
    anywhere = F.array(window(F.lit(0), F.lit(float("-inf")), F.lit(float("inf"))))
    near = stored(_best(anchors.withColumn("windows", anywhere), blocks, count, positives, same=True), "positives")
    score = F.col("score")
    limits = window(F.col("vec_id"), F.ceil(low_percent * score / 100), F.floor(high_percent * score / 100))
    windows = near.withColumn("limits", limits).where("limits.low <= limits.high")
    windows = windows.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("limits").alias("windows"))
    found = _best(anchors.join(windows, "vec_id"), blocks, count, negatives, same=False)
    kin = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.withColumnRenamed("window", "positive_id").join(kin, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, in 1/256 steps; the label of every seventh moves on by one."""
    rows = table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.where(finite).select("vec_id", label.alias("label"), steps.alias("vector")), F.col("vec_id") % 100 == 0)
