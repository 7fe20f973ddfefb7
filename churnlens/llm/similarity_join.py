"""Self-join of a corpus on the Jaccard similarity of word shingles.

Two texts are linked when ``100 * common >= percent * union`` over their distinct shingles. The
join is exact and works with grouped prefixes:

1. Shingles that many texts share are counted over the whole corpus and ranked last in a global
   order. A text's prefix is its first shingles in that order, just long enough that two linked
   texts must have one in common.
2. Texts with the same size and the same prefix collapse into one group, so copies cost one
   entry in the prefix index however many there are.
3. Each group is compared with one central group of those it shares a prefix shingle with. That
   joins large clusters at once. Only pairs of groups that are still apart are then listed, and
   only if their sizes and the places of the common shingle leave a link possible.
4. Group pairs are expanded into their members, and these are compared on their full sets.

Nothing is capped: a shingle missing from the bounded list of common ones costs time, never a link.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import bound_batches, frugal_batches, frugal_group, shuffle_partitions, small_side, stored
from churnlens.llm.components import connected_components
from churnlens.llm.words import distinct_shingles, mix, text_slices

#: A shingle in at least this many texts is ranked behind the rest.
COMMON_FROM = 8
#: At most so many common shingles, the most frequent, are sent to the tasks (8 bytes each).
COMMON_MOST = 1 << 19
#: Shingles that a task counts at once (8 bytes each, and as much again for the counts).
_FLUSH = 1_000_000


def _common(docs: DataFrame, size: int, bits: int) -> np.ndarray:
    """Keys (upper ``32 + bits`` bits) of the shingles most texts share, rarest first.

    Tasks count what they read and send sorted keys, four bytes each, to one bucket for each
    range of hashes.
    """
    shift = np.uint64(32 - bits)

    def send(parts: list[np.ndarray]):
        keys = np.concatenate(parts)
        parts.clear()
        keys >>= shift
        keys.sort()
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        keys, counts = keys[first], np.diff(first, append=len(keys))
        edges = np.searchsorted(keys, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32))
        low, single = keys.astype(np.uint32), counts == 1
        rows = [(b, low[i:j], single[i:j], counts[i:j]) for b, (i, j) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if j > i]
        yield pa.record_batch(
            {
                "bucket": pa.array([r[0] for r in rows], pa.int32()),
                "single": pa.array([r[1][r[2]].tobytes() for r in rows], pa.binary()),
                "repeated": pa.array([r[1][~r[2]].tobytes() for r in rows], pa.binary()),
                "counts": pa.array([r[3][~r[2]].astype(np.uint32).tobytes() for r in rows], pa.binary()),
            }
        )

    def count(batches):
        parts, held = [], 0
        for batch in batches:
            for _, _, hashes, begins in text_slices(batch.column(0)):
                parts.append(distinct_shingles(hashes, begins, size)[0])
                held += len(parts[-1])
                if held > _FLUSH:
                    yield from send(parts)
                    held = 0
        if held:
            yield from send(parts)

    def add(frame):
        once = np.frombuffer(b"".join(frame["single"]), np.uint32)
        more = np.frombuffer(b"".join(frame["repeated"]), np.uint32)
        number = np.concatenate([np.ones(len(once), np.int64), np.frombuffer(b"".join(frame["counts"]), np.uint32)])
        keys = np.concatenate([once, more])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        total = np.add.reduceat(number[order], first)
        common = total >= COMMON_FROM
        bucket = np.int64(frame["bucket"].iloc[0]) << 32
        return pd.DataFrame({"key": keys[first][common].astype(np.int64) + bucket, "texts": total[common]})

    found = (
        docs.select("text")
        .mapInArrow(frugal_batches(count), "bucket int, single binary, repeated binary, counts binary")
        .groupBy("bucket")
        .applyInPandas(frugal_group(add), "key long, texts long")
    )
    top = found.orderBy(F.desc("texts"), "key").limit(COMMON_MOST).toPandas()
    return top["key"].to_numpy(np.uint64)[::-1].copy()


def _signatures(docs: DataFrame, size: int, percent: int, bits: int) -> DataFrame:
    """For each text: its number of shingles, two hashes of its set, its group and its prefix."""
    ranked = _common(docs, size, bits)
    order = np.argsort(ranked)
    shared = docs.sparkSession.sparkContext.broadcast((ranked[order], order))
    shift = np.uint64(32 - bits)

    def sign(batches):
        keys, ranks = shared.value
        for batch in batches:
            for first, last, hashes, begins in text_slices(batch.column(1)):
                sets, cuts = distinct_shingles(hashes, begins, size)
                at = np.minimum(np.searchsorted(keys, sets >> shift), max(len(keys) - 1, 0))
                common = keys[at] == sets >> shift if len(keys) else np.zeros(len(sets), bool)
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets ^ np.uint64(seed)))]) for seed in (0, 0x5BD1E995)]
                prefixes, groups = [], []
                for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                    n = j - i
                    length = n - -(-n * percent // 100) + 1 if n else 0
                    far = common[i:j]
                    prefix = sets[i:j][~far][:length]
                    if len(prefix) < length:
                        late = np.argsort(ranks[at[i:j][far]], kind="stable")[: length - len(prefix)]
                        prefix = np.concatenate([prefix, sets[i:j][far][late]])
                    prefixes.append(prefix.view(np.int64))
                    groups.append(int(mix(prefix + np.uint64(n)).sum(dtype=np.uint64)))
                lengths = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])])
                yield pa.record_batch(
                    {
                        "doc_id": batch.column(0)[first:last],
                        "n_shingles": pa.array(np.diff(cuts)),
                        "set_a": pa.array((sums[0][cuts[1:]] - sums[0][cuts[:-1]]).view(np.int64)),
                        "set_b": pa.array((sums[1][cuts[1:]] - sums[1][cuts[:-1]]).view(np.int64)),
                        "parity": pa.array([_parity(sets[i:j]) if j > i else None for i, j in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
                        "bunch": pa.array(np.array(groups, np.uint64).view(np.int64)),
                        "prefix": pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.concatenate(prefixes))),
                    }
                )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, parity binary, bunch long, prefix array<long>"
    return docs.select("doc_id", "text").mapInArrow(frugal_batches(sign), schema)


def _shared_prefixes(signed: DataFrame, bits: int) -> DataFrame:
    """Prefix shingles that several groups have: ``token``, ``bunch``, ``place`` in the group's
    prefix, and ``centre``, the group that has the shingle earliest.

    Tasks send each group once, in packed arrays (14 bytes a shingle), to the range of its hashes.
    """
    shift = np.uint64(32 - bits)

    def send(batches):
        for batch in batches:
            bunch, first = np.unique(batch.column(0).to_numpy(), return_index=True)
            lists = batch.column(1).take(pa.array(first))
            sizes = np.diff(lists.offsets.to_numpy())
            keys = lists.flatten().to_numpy().view(np.uint64) >> shift
            place = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            order = np.argsort(keys, kind="stable")
            keys, bunch, place = keys[order], np.repeat(bunch, sizes)[order], np.minimum(place, 0xFFFF).astype(np.uint16)[order]
            edges = np.searchsorted(keys, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32))
            cuts = [(b, slice(i, j)) for b, (i, j) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if j > i]
            low = keys.astype(np.uint32)
            yield pa.record_batch(
                {
                    "bucket": pa.array([b for b, _ in cuts], pa.int32()),
                    **{name: pa.array([x[c].tobytes() for _, c in cuts], pa.binary()) for name, x in (("token", low), ("bunch", bunch), ("place", place))},
                }
            )

    def meet(frame: pd.DataFrame) -> pd.DataFrame:
        token, bunch, place = (
            np.frombuffer(b"".join(frame[c]), kind) for c, kind in (("token", np.uint32), ("bunch", np.int64), ("place", np.uint16))
        )
        order = np.lexsort((bunch, token))
        token, bunch, place = token[order], bunch[order], place[order]
        new = np.concatenate([[True], (token[1:] != token[:-1]) | (bunch[1:] != bunch[:-1])])
        token, bunch, place = token[new], bunch[new], place[new]
        first = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
        sizes = np.diff(np.concatenate([first, [len(token)]]))
        early = np.lexsort((place, token))[first]  # both orders keep the tokens in the same runs
        many = np.repeat(sizes > 1, sizes)
        key = token.astype(np.int64) + (np.int64(frame["bucket"].iloc[0]) << 32)
        found = {"token": key, "bunch": bunch, "place": place.astype(np.int32), "centre": np.repeat(bunch[early], sizes)}
        return pd.DataFrame({name: column[many] for name, column in found.items()})

    packed = signed.select("bunch", "prefix").mapInArrow(frugal_batches(send), "bucket int, token binary, bunch binary, place binary")
    return packed.groupBy("bucket").applyInPandas(frugal_group(meet), "token long, bunch long, place int, centre long")


def _parity(shingles: np.ndarray) -> bytes:
    """One bit for each of n to 2n buckets: whether an odd number of the n shingles falls in it."""
    bits = max(64, 1 << (len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def most_common(n_a: int, parity_a: bytes, n_b: int, parity_b: bytes) -> int:
    """An upper bound of the shingles two texts have in common, from their parity bits.

    Common shingles cancel out, so every bit that differs needs a shingle of its own.
    """
    a, b = np.frombuffer(parity_a, np.uint64), np.frombuffer(parity_b, np.uint64)
    while len(a) != len(b):  # the longer one folds to half its buckets
        a, b = (a, b) if len(a) > len(b) else (b, a)
        a = a[: len(a) // 2] ^ a[len(a) // 2 :]
    return (n_a + n_b - int(np.bitwise_count(a ^ b).sum())) // 2


def _links(docs: DataFrame, signed: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b: ids of texts) whose full shingle sets are similar enough.

    Parity bits, a thirtieth of a set's size, rule out nearly all others before sets are built.
    """

    @F.pandas_udf("boolean")
    def possible(n_a: pd.Series, parity_a: pd.Series, n_b: pd.Series, parity_b: pd.Series) -> pd.Series:
        rows = zip(n_a, parity_a, n_b, parity_b, strict=True)
        return pd.Series([most_common(*row) * (100 + percent) >= percent * (row[0] + row[2]) for row in rows], dtype=bool)

    def full(batches):
        for batch in batches:
            for first, last, hashes, begins in text_slices(batch.column(1)):
                sets, cuts = distinct_shingles(hashes, begins, size)
                values = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(sets.view(np.int64)))
                yield pa.record_batch({"doc_id": batch.column(0)[first:last], "shingles": values})

    bits = {x: signed.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("parity").alias(f"parity_{x}")) for x in "ab"}
    pairs = pairs.join(bits["a"], "a").join(bits["b"], "b").where(possible("n_a", "parity_a", "n_b", "parity_b"))
    pairs = stored(pairs.select("a", "b").distinct(), "pairs")
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "pair_ids")
    needed = docs.select("doc_id", "text").join(small_side(ids), "doc_id", "left_semi")
    sets = stored(needed.mapInArrow(frugal_batches(full), "doc_id long, shingles array<long>"), "pair_sets")
    side = {x: sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab"}
    common = F.size(F.array_intersect("set_a", "set_b"))
    similar = common * (100 + percent) >= percent * (F.size("set_a") + F.size("set_b"))
    return pairs.join(side["a"], "a").join(side["b"], "b").where(similar).select("a", "b")


def similar_texts(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Find the texts linked by similarity, directly or through others.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. A text shorter than
    a shingle counts as one shingle; a null or blank text has none and is linked with nothing.
    Rows that repeat a ``doc_id`` count as one document. Returns a row for each row of ``docs``:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id the document can reach (its
    own if it has no links). A null ``doc_id`` has a null component.
    """
    bound_batches(docs.sparkSession)
    # Hashes are dealt out in 2 ** bits ranges, a few for each shuffle partition.
    bits = max(6, min(20, math.ceil(math.log2(2 * shuffle_partitions(docs.sparkSession)))))
    signed = stored(_signatures(docs, shingle_words, percent, bits), "signatures")
    full = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # One member for each distinct set; its copies follow it without being compared.
    members = stored(
        full.groupBy("set_a", "set_b", "bunch", F.col("n_shingles").alias("n")).agg(F.min("doc_id").alias("item")), "members"
    )
    bunches = stored(members.groupBy("bunch").agg(F.min("item").alias("leader"), F.min("n").alias("n"), F.count("*").alias("size")), "bunches")
    index = stored(_shared_prefixes(full, bits), "shared_prefixes")

    nearest = (
        index.where("bunch <> centre")
        .groupBy("bunch", "centre").count()
        .groupBy("bunch").agg(F.max_by("centre", "count").alias("centre"))
    )
    leaders = bunches.select("bunch", "leader")
    first_pairs = (
        nearest.join(leaders.withColumnRenamed("leader", "a"), "bunch").select("a", F.col("centre").alias("bunch"))
        .join(leaders.withColumnRenamed("leader", "b"), "bunch").select("a", "b")
        .union(members.join(bunches.where("size > 1"), "bunch").where("item <> leader").select(F.col("leader").alias("a"), F.col("item").alias("b")))
    )
    found = stored(_links(docs, full, first_pairs, shingle_words, percent), "first_links")
    joined = connected_components(found).withColumnRenamed("node", "item")

    # What is still apart: pairs of groups in different components that a link could join.
    members = stored(
        members.join(joined, "item", "left").select("item", "bunch", "n", F.coalesce("component", "item").alias("part")), "parts"
    )
    parts = members.groupBy("bunch").agg(F.min("n").alias("n"), F.min("part").alias("low"), F.max("part").alias("high"))
    parts = parts.select("bunch", "n", F.when(F.col("low") == F.col("high"), F.xxhash64("low")).otherwise(F.xxhash64("bunch", F.lit("mixed"))).alias("part"))
    rows = index.drop("centre").join(parts, "bunch")
    apart = rows.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    rows = stored(rows.join(apart.select("token"), "token", "left_semi"), "apart")
    # The smaller text of a linked pair has their first common shingle very early.
    early = rows.where(F.col("place") * (100 + percent) <= F.col("n") * (100 - percent))
    other = rows.select("token", *(F.col(c).alias(f"{c}_b") for c in ("bunch", "n", "place", "part")))
    left = F.least(F.col("n") - F.col("place"), F.col("n_b") - F.col("place_b"))
    possible = left * (100 + percent) >= percent * (F.col("n") + F.col("n_b"))
    smaller = F.struct("n", "bunch") < F.struct("n_b", "bunch_b")
    bunch_pairs = (
        early.join(other, (early["token"] == other["token"]) & (F.col("part") != F.col("part_b")) & smaller & possible)
        .select(F.col("bunch").alias("bunch_a"), "bunch_b").distinct()
        .union(members.groupBy("bunch").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
               .select("bunch", F.col("bunch").alias("bunch_b")))
    )
    side = {x: members.select(F.col("bunch").alias(f"bunch_{x}"), F.col("item").alias(x), F.col("part").alias(f"part_{x}")) for x in "ab"}
    last_pairs = (
        bunch_pairs.join(side["a"], "bunch_a").join(side["b"], "bunch_b")
        .where("part_a <> part_b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )
    found = found.union(_links(docs, full, last_pairs, shingle_words, percent))
    joined = connected_components(found).withColumnRenamed("node", "item")

    # Copies of a set follow its member.
    keys = ["set_a", "set_b", "n_shingles"]
    sets = full.groupBy(*keys).agg(F.min("doc_id").alias("item")).join(joined, "item", "left")
    sets = stored(sets.select(*keys, F.coalesce("component", "item").alias("component_id")), "components")
    return (
        signed.select("doc_id", *keys)
        .join(sets, keys, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
    )


def near_duplicate_groups(spark, folder: str) -> DataFrame:
    """Components of documents that share 85 % of their runs of four words."""
    from churnlens.llm.common import table

    return similar_texts(table(spark, folder, "documents"), shingle_words=4, percent=85)
