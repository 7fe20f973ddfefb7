"""Filter audit, SimHash groups and hard negatives against brute-force versions. Texts, labels and vectors are made up."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from churnlens.llm import filter_audit, hard_negatives, simhash

ODD = [None, "", " \n", "a", "A  a", "a\ta", "é 日本", "x " * 3000, "long" * 5000, "one two three four five six"]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fails(i, texts):
    text = texts[i] or ""
    w = words(text)
    return {
        "A": len(w) < 200,
        "B": 100 * len(set(w)) < 50 * len(w),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": text in [t or "" for t in texts[:i]],
    }


def test_filter_audit_equals_applying_every_order(spark, documents):
    random.seed(1)
    texts = [*ODD, *(" ".join(random.choice(["Ab", "cd", "e#", "f g", f"w{random.random()}"]) for _ in range(random.choice([3, 250]))) for _ in range(60))]
    texts += texts[5:40]
    sources = [random.choice(["a", "b", None, ""]) for _ in texts]
    good, toxic = ({i for i in range(len(texts)) if random.random() < 0.3} for _ in range(2))
    flags = spark.createDataFrame([(i, i in good, i in toxic or None) for i in range(0, len(texts))], "doc_id long, good boolean, toxic boolean")
    failed = filter_audit.failed_filters(documents(texts, source=sources))
    got = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.audit_orders(failed.join(flags, "doc_id"), "ABCDE").collect()}
    failing = [fails(i, texts) for i in range(len(texts))]
    orders = ["".join(o) for o in itertools.permutations("ABCDE")]
    assert len(got) == 3 * 600
    for part in ("a", "b", ""):
        rows = [i for i, s in enumerate(sources) if (s or "") == part]
        removed = {}
        for order in orders:
            left = set(rows)
            for step, letter in enumerate(order, 1):
                gone = {i for i in left if failing[i][letter]}
                redundant = sum(failing[i][letter] for i in rows if i not in left)
                left -= gone
                removed[letter] = removed.get(letter, 0) + len(gone)
                r = got[part, order, step]
                assert (r["kept"], r["removed"], r["redundant"]) == (len(left), len(gone), redundant)
                assert (r["good_lost"], r["toxic_lost"]) == (len(gone & good), len(gone & toxic))
                assert r["unique_fails"] == sum(failing[i][letter] and sum(failing[i].values()) == 1 for i in rows)
        assert all(r["shapley"] == removed[r["filter_order"][r["step"] - 1]] for r in got.values() if r["part"] == part)


def test_filter_audit_of_odd_rows(spark):
    rows = [(1, "same", "s"), (1, "same", "s"), (2, "same", "s"), (None, "same", "s"), (3, None, None)]
    failed = filter_audit.failed_filters(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted((r["doc_id"] or 0, r["fails"] >> 4) for r in failed.collect()) == [(0, 0), (1, 0), (1, 0), (2, 1), (3, 0)]
    nothing = failed.limit(0).withColumns({"good": F.lit(True), "toxic": F.lit(None).cast("boolean")})
    assert filter_audit.audit_orders(nothing, "ABCDE").count() == 0


def brute_fingerprint(text):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("at_once", [1 << 16, 7])
def test_fingerprints_are_bitwise_majorities(monkeypatch, at_once):
    monkeypatch.setattr(simhash, "_AT_ONCE", at_once)
    for text in [*ODD, "B c d E f g h " * 9]:
        assert simhash.fingerprint((text or "").encode()) == brute_fingerprint(text)


def brute_parts(marks, most):
    label = list(range(len(marks)))
    for a, b in itertools.combinations(range(len(marks)), 2):
        if (marks[a] ^ marks[b]).bit_count() <= most:
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
    return label


def test_fingerprints_are_linked_like_all_pairs(spark):
    random.seed(2)
    marks = [random.getrandbits(64) for _ in range(20)]
    for _ in range(500):  # chains of changed bits, some over the limit
        marks.append(random.choice(marks) ^ sum(1 << b for b in random.sample(range(64), random.choice([1, 3, 4, 5, 5, 6]))))
    rows = [(m - (1 << 64) if m >> 63 else m,) for m in marks]
    got = {r[0]: r[1] for r in simhash.similar_fingerprints(spark.createDataFrame(rows, "fingerprint long")).collect()}
    label, parts = brute_parts(marks, 4), {}
    for (mark,), own in zip(rows, label, strict=True):
        parts.setdefault(own, set()).add(got[mark])
    assert all(len(p) == 1 for p in parts.values()) and len(set.union(*parts.values())) == len(parts) > 20


def test_near_copies_of_texts(documents):
    random.seed(3)
    base = [" ".join(random.choice("abcdefghij") + random.choice("klmnop") for _ in range(300)) for _ in range(4)]
    texts = [*ODD, *base, *base]
    for _ in range(60):
        edited = random.choice(base).split()
        edited[random.randrange(300)] = random.choice("qrstuv")
        texts.append(" ".join(edited))
    marks = [brute_fingerprint(t) for t in texts]
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_copies(documents(texts)).collect()}
    assert got == {i: (f"{m:016x}", part) for i, (m, part) in enumerate(zip(marks, brute_parts(marks, 4), strict=True))}
    assert simhash.near_copies(documents([])).count() == 0


def brute_negatives(rows, every):
    out = []
    for anchor, label, x in rows:
        if anchor % every:
            continue
        scored = sorted((-int(np.dot(x, y)), i, kind) for i, kind, y in rows if i != anchor)
        for score, positive, _ in [r for r in scored if r[2] == label][:5]:
            near = [r for r in scored if r[2] != label and 30 * -score <= 100 * -r[0] <= 90 * -score][:10]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 40)
    monkeypatch.setattr(hard_negatives, "GROUP", 8)
    rng = np.random.default_rng(4)
    x = np.floor(rng.normal(size=(600, 6)) * 9) + rng.integers(0, 9, (600, 1))
    x[50:120] = x[10]  # many equal vectors
    x[200:220] = 0
    labels = np.where(rng.random(600) < 0.5, 0, rng.integers(0, 5, 600))
    rows = [(i, int(k), v.tolist()) for i, (k, v) in enumerate(zip(labels, x, strict=True))]
    odd = [(None, 1, [1.0] * 6), (9000, None, [1.0] * 6), (9010, 1, None), (9020, 1, [None] * 6), (9030, 1, [float("nan")] * 6)]
    table = spark.createDataFrame([*rows, *odd, *rows[:5]], "vec_id long, label int, vector array<double>").withColumn("score", F.lit("x"))
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_negatives(rows, 10)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(table.where("label = 1 AND vec_id < 100"), F.lit(True)).count() == 0


def test_threshold_stops_before_the_end():
    x = np.arange(20000.0).reshape(-1, 2)
    lists = np.argsort(x, axis=0, kind="stable").T.astype("<i4")
    met = []

    class Watched(np.ndarray):
        def __getitem__(self, at):
            met.append(np.size(at[0] if isinstance(at, tuple) else at))
            return super().__getitem__(at)

    ((rows, scores),) = hard_negatives.best_in_windows(np.array([1.0, 2.0]), np.ones(10000, bool), x.view(Watched), lists, [(-np.inf, np.inf)], 3)
    assert sorted(rows.tolist()) == [9997, 9998, 9999] and max(met) < 200 and scores.max() == 19998 + 2 * 19999
