"""Exact search for the vectors with the highest inner products.

Vectors are cut into blocks by descending length. The longest ones give every query a first bound for
its k-th best score; a block whose longest vector cannot reach the bound of any query in a group is
never paired with it. Blocks are dealt into stripes, and a group of queries travels once to each stripe
it needs, not to each block; so what is moved grows in line with the table. Within a pair of blocks, vectors are rotated so that the leading coordinates hold
most of their length: a partial sum over these plus the Cauchy-Schwarz bound of the rest rules out most
pairs, and the others are scored in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.common import buckets_for, stored, table

#: Vectors in a block, and queries in a group.
BLOCK, GROUP = 4096, 512
#: Leading coordinates of the partial sums, as a share of all.
_LEADING = 4
#: Stripes that blocks are dealt into, and blocks in a stripe once a table is too large for that many.
STRIPES, DEEP = 64, 16


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of an Arrow list column as a matrix; shorter rows are filled with zeros."""
    out, sizes = np.zeros((len(lists), width)), pa.compute.list_value_length(lists).to_numpy()
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` other rows with the highest inner product for each query.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers as doubles, so that sums below 2**53 are
    exact); ``is_query`` picks the queries. Rows with a null id, a null vector or a null or non-finite
    component take no part; of rows that repeat an id, the smallest vector does. Shorter vectors count as
    filled with zeros. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties going to the
    smaller id; fewer than ``k`` rows if there are no more, and none for an empty table.
    """
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & whole)
    valid = stored(valid.groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("norm", norm), "vectors")
    rows, width = valid.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 1, 1)

    def square(batches):
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch.column(0), width)
            total += x.T @ x
        yield pa.record_batch({"row": pa.array(range(width), pa.int32()), "sums": pa.array(list(total), pa.list_(pa.float64()))})

    sums = valid.select("vector").mapInArrow(square, "row int, sums array<double>").select("row", F.posexplode("sums").alias("column", "x"))
    gram = np.zeros((width, width))
    for row, column, x in sums.groupBy("row", "column").agg(F.sum("x")).collect():  # width x width numbers
        gram[row, column] = x
    rotation = np.linalg.eigh(gram)[1][:, ::-1].copy()
    leading = max(1, width // _LEADING)

    blocks = stored(
        valid.repartitionByRange(buckets_for(rows, BLOCK), F.desc("norm"), "vec_id").withColumn("block", F.spark_partition_id()), "blocks"
    )
    longest = dict(blocks.groupBy("block").agg(F.max("norm")).collect())  # one number for each block
    limits = [longest.get(b, 0.0) for b in range(max(longest, default=0) + 1)]
    stripes = max(min(len(limits), STRIPES), buckets_for(len(limits), DEEP))
    head = blocks.where(F.col("block") == min(longest, default=0)).limit(BLOCK).select("vec_id", "vector").toArrow().combine_chunks()
    head_ids = head["vec_id"].to_numpy()
    head_x = _matrix(head["vector"].combine_chunks(), width) if rows else np.zeros((0, width))

    def bounds(batches):
        """Each query's k-th best score among the longest vectors, and the last block it can need."""
        for batch in (b.slice(at, GROUP) for b in batches for at in range(0, b.num_rows, GROUP)):
            ids, x = batch.column(0).to_numpy(), _matrix(batch.column(1), width)
            score = x @ head_x.T
            score[ids[:, None] == head_ids] = -np.inf
            bound = np.partition(score, -k, axis=1)[:, -k] if len(head_ids) >= k else np.full(len(ids), -np.inf)
            reach = np.linalg.norm(x, axis=1)[:, None] * np.array(limits) * (1 + 1e-9) >= bound[:, None]
            last = np.where(reach.any(axis=1), len(limits) - 1 - np.argmax(reach[:, ::-1], axis=1), -1)
            yield pa.record_batch({"vec_id": batch.column(0), "vector": batch.column(1), "bound": pa.array(bound), "last": pa.array(last, pa.int32())})

    queries = stored(
        valid.where(is_query).select("vec_id", "vector").mapInArrow(bounds, "vec_id long, vector array<double>, bound double, last int"), "queries"
    )
    groups = buckets_for(queries.count(), GROUP)
    asked = (
        queries.where("last >= 0").groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("group"))
        .agg(F.collect_list(F.struct("vec_id", "vector", "bound")).alias("queries"), F.max("last").alias("last"))
        .select("queries", "last", F.explode(F.sequence(F.lit(0), F.least("last", F.lit(stripes - 1)))).alias("stripe"))
    )
    held = blocks.groupBy("block").agg(F.collect_list(F.struct("vec_id", "vector")).alias("vectors"))
    held = held.withColumn("stripe", F.col("block") % stripes)

    def score(batches):
        for batch in batches:
            for asked_for, against in zip(batch.column(0), batch.column(1), strict=True):
                q, c = asked_for.values, against.values
                q_ids, bound, x = q.field("vec_id").to_numpy(), q.field("bound").to_numpy(), _matrix(q.field("vector"), width)
                c_ids, y = c.field("vec_id").to_numpy(), _matrix(c.field("vector"), width)
                u, v = x @ rotation, y @ rotation
                rest = np.outer(np.linalg.norm(u[:, leading:], axis=1), np.linalg.norm(v[:, leading:], axis=1))
                slack = 1e-9 * np.outer(np.linalg.norm(u, axis=1), np.linalg.norm(v, axis=1)) + 1e-6
                possible = u[:, :leading] @ v[:, :leading].T + rest + slack >= bound[:, None]
                found = []
                for i in np.flatnonzero(possible.any(axis=1)).tolist():
                    near = np.flatnonzero(possible[i] & (c_ids != q_ids[i]))
                    products = y[near] @ x[i]
                    near, products = near[products >= bound[i]], products[products >= bound[i]]
                    best = np.lexsort((c_ids[near], -products))[:k]
                    found.append((np.full(len(best), q_ids[i]), c_ids[near][best], products[best].astype(np.int64)))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    # A merge join, since Spark underestimates lists and would broadcast all queries of all stripes.
    asked, held = (side.repartition(stripes, "stripe") for side in (asked, held))
    pairs = asked.join(held.hint("merge"), "stripe").where("block <= last").select("queries", "vectors")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.mapInArrow(score, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, in 1/256 steps."""
    rows = table(spark, folder, "embeddings")
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return top_products(rows.where(finite).select("vec_id", steps.alias("vector")), F.col("vec_id") % 50 == 0)
