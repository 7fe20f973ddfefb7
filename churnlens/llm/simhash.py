"""Near-duplicates by SimHash fingerprints and pivot distances.

Two documents are linked when their 64-bit fingerprints differ in a few bits at most.

1. Fingerprints that differ in at most k bits agree on all but k of any b blocks of bits. Rows meet
   under every choice of b - k blocks; b grows with the corpus, so that few meet by chance.
2. All that meet are compared with one central fingerprint. This joins a large cluster in linear time.
3. Pairs still apart are looked at through their Hamming distances to fixed reference fingerprints,
   the pivots. By the triangle inequality these distances differ by at most k for a linked pair; a
   pair with a larger difference to any pivot is discarded, and the others are verified bit by bit.

Equal fingerprints count once throughout, however many documents share one.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import small_side, stored, table
from churnlens.llm.components import connected_components

SEED = 42
#: Reference fingerprints whose distances are held in the pivot table.
PIVOTS = [xxhash.xxh64_intdigest(f"pivot {k}") for k in range(16)]
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Shingles whose bits are counted at once.
_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """SimHash of a text (UTF-8): each bit is the majority of that bit over the hashes of all shingles.

    Shingles are runs of lower-cased (A-Z) words, repeats included, joined by single spaces and hashed
    with XXH64. A shorter text is one shingle; a text without words has fingerprint 0.
    """
    words = text.translate(_LOWER).split()  # bytes are split at ASCII white space only
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    places = zip(begins[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    ones, total = np.zeros(64, np.int64), 0
    for some in itertools.batched(places, _AT_ONCE):
        hashes = np.fromiter((digest(joined[i:j], SEED) for i, j in some), "<u8", len(some))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of all ``docs``; a null text is empty."""

    def sign(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            marks = np.array([fingerprint(x or b"", shingle_words) for x in texts], np.uint64)
            yield pa.record_batch({"doc_id": batch.column(0), "fingerprint": pa.array(marks.view(np.int64))})

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, fingerprint long")


def _signed(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def _differing(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _met(rows: DataFrame, number: int, most: int) -> DataFrame:
    """``rows`` once for every choice of blocks of bits on which another fingerprint may agree.

    Adds ``choice`` and ``bits``. There are enough blocks for ``number`` random fingerprints to be
    mostly alone.
    """
    blocks = most + 2
    while 64 * (blocks - most) / blocks < math.log2(max(number, 1)) + 1 and blocks < 2 * most + 2:
        blocks += 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in itertools.pairwise(edges)]
    choices = [F.col("fingerprint").bitwiseAND(_signed(sum(c))) for c in itertools.combinations(masks, blocks - most)]
    return rows.select("*", F.posexplode(F.array(*choices)).alias("choice", "bits"))


def similar_fingerprints(rows: DataFrame, most: int = 4) -> DataFrame:
    """Components of the distinct fingerprints in ``rows``, linked at ``most`` differing bits or fewer.

    Returns ``fingerprint`` and ``component``, the smallest fingerprint it can reach.
    """
    rows = stored(rows.select("fingerprint").distinct(), "distinct")
    number = rows.count()
    key = ["choice", "bits"]
    met = _met(rows, number, most)
    centres = met.groupBy(*key).agg(F.min("fingerprint").alias("centre"), F.count("*").alias("n")).where("n > 1")
    met = stored(met.join(centres.drop("n"), key), "met")
    near = met.where((F.col("fingerprint") != F.col("centre")) & (_differing(F.col("fingerprint"), F.col("centre")) <= most))
    links = stored(near.select(F.col("fingerprint").alias("a"), F.col("centre").alias("b")).distinct(), "first_links")

    # What is still apart: fingerprints that meet others of another component.
    parts = connected_components(links).withColumnRenamed("node", "fingerprint")
    met = met.drop("centre").join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    mixed = met.groupBy(*key).agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    pivots = [_differing(F.col("fingerprint"), _signed(p)).cast("tinyint").alias(f"pivot_{k}") for k, p in enumerate(PIVOTS)]
    apart = stored(met.join(mixed.select(*key), key, "left_semi").select(*key, "component", "fingerprint", *pivots), "apart")
    other = apart.select(*key, *(F.col(c).alias(f"other_{c}") for c in apart.columns[2:]))
    gaps = [F.abs(F.col(f"pivot_{k}") - F.col(f"other_pivot_{k}")) for k in range(len(PIVOTS))]
    pairs = apart.join(other, key).where(
        (F.col("component") < F.col("other_component"))
        & (F.greatest(*gaps) <= most)
        & (_differing(F.col("fingerprint"), F.col("other_fingerprint")) <= most)
    )
    links = links.union(pairs.select("component", "other_component").distinct()).union(parts.select("fingerprint", "component"))
    joined = connected_components(links).withColumnRenamed("node", "fingerprint")
    return rows.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_copies(docs: DataFrame, most: int = 4, shingle_words: int = 4) -> DataFrame:
    """Groups of ``docs`` (``doc_id``, ``text``) whose fingerprints are linked, directly or through others.

    Returns a row for each row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id in its group. Texts without words, nulls included, are all
    linked with each other. A null id takes the smallest id of its group, if there is one.
    """
    signed = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    parts = stored(first.join(similar_fingerprints(signed, most), "fingerprint"), "parts")
    groups = parts.groupBy("component").agg(F.min("first").alias("component_id"), F.sum("copies").alias("size")).where("size > 1")
    grouped = stored(parts.join(groups, "component").select("fingerprint", "component_id"), "grouped")
    return signed.join(small_side(grouped), "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in four bits at most."""
    return near_copies(table(spark, folder, "documents"))
