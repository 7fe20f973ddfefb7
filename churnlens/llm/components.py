"""Connected components of a link table, by alternating star contractions.

Each step links a node's neighbours to the smallest of them, which turns every component into
a star around its smallest node in a few rounds. A node with very many links only ever meets
one value per neighbour, so no task gathers a whole component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import stored


def _smallest(links: DataFrame) -> DataFrame:
    """``links`` (u, v) with the smallest of u and its neighbours as m."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least, "u")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    met = _smallest(links)
    down = met.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return down.union(met.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns a, b) with the smallest node it can reach.

    Returns (node, component) for all nodes but the smallest of each component. Loops and
    repeated links do no harm; an empty table gives no rows.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        links = stored(_small_star(_large_star(links)), "links")
