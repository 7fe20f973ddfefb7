"""Operators on texts against brute-force versions. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
import subprocess
import sys
from collections import Counter

import numpy as np
import pytest

from churnlens.llm import exact_dedup, hidden_markov, language_id, mixing, personal_data, sharding, similarity_join
from churnlens.llm.sentencepiece_bpe import Vocabulary, default_model, encode_texts
from churnlens.llm.similarity_join import _parity, most_common

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
ODD = [None, "", " \n", "a", "A  a", "a\ta", "é 日本", "x " * 3000, "long" * 5000, "one two three four five six"]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def rows(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_exact_copies_within_and_between_batches(spark, documents):
    index = exact_dedup.DigestIndex(spark, "test_digests", buckets=3)
    docs = documents([*ODD, "A a", ""])
    got = rows(index.add(docs))
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in enumerate([*ODD, "A a", ""])}
    for i, text in plain.items():
        same = [j for j, other in plain.items() if other == text]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (min(same), len(same), i == min(same))
        assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert rows(index.add(docs)) == got  # adding a batch again changes nothing
    later = documents(["new", "a"]).selectExpr("doc_id + 100 AS doc_id", "text")
    assert {i: r["kept"] for i, r in rows(index.add(later)).items()} == {100: True, 101: False}
    assert exact_dedup.drop_copies(docs.limit(0), index).count() == 0


def brute_components(texts, size, percent):
    sets = [{tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if (w := words(t)) else set() for t in texts]
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_similar_texts_equal_all_pairs(documents, size, percent):
    random.seed(size)
    base = [" ".join(random.choice("abcdefghij") + random.choice("klmnop") for _ in range(60)) for _ in range(6)]
    texts = [*ODD, *base]
    for _ in range(120):  # chains of edits, so that some groups only hang together through others
        edited = random.choice(texts[len(ODD) :]).split()
        for _ in range(random.choice([0, 1, 1, 2, 4])):
            edited[random.randrange(len(edited))] = random.choice("qrstuv")
        texts.append(" ".join(edited))
    got = rows(similarity_join.similar_texts(documents(texts), size, percent))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == brute_components(texts, size, percent)


def test_parity_bits_never_rule_out_a_link():
    random = np.random.default_rng(0)
    for n, m in ((1, 1), (70, 60), (500, 430), (1000, 1030)):
        pool = random.integers(0, 2**63, 1200).astype(np.uint64)
        a, b = random.choice(pool, n, replace=False), random.choice(pool, m, replace=False)
        assert most_common(n, _parity(a), m, _parity(b)) >= len(np.intersect1d(a, b))


def test_shards_are_level_and_groups_stay_together(documents):
    random.seed(1)
    texts = [None, ""] + [f"{i} " * random.randint(1, 60) for i in range(600)]
    texts += [texts[2]] * 9
    got = rows(sharding.shard_documents(documents(texts), 4))
    sizes, slots = Counter(), {}
    for i, r in got.items():
        assert r["size"] == len((texts[i] or "").encode()) + 8
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({got[i]["shard"] for i, t in enumerate(texts) if t == texts[2]}) == 1


def test_only_groups_larger_than_a_shard_are_split(documents):
    random.seed(7)
    texts = [f"{i} " * random.randint(1, 60) for i in range(3000)]
    texts += ["equal words " * 8] * 300 + ["more of them " * 8] * 200 + ["too many for one " * 8] * 2500
    got = rows(sharding.shard_documents(documents(texts), 4, rows_per_task=500))
    sizes, shards, slots = Counter(), {}, {}
    for i, r in got.items():
        sizes[r["shard"]] += r["size"]
        shards.setdefault(texts[i], set()).add(r["shard"])
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(got) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert [x for x, y in shards.items() if len(y) > 1] == ["too many for one " * 8]
    assert max(sizes.values()) < 1.05 * min(sizes.values())


def test_mixture_meets_targets_and_repeats(documents):
    random.seed(2)
    sources = [random.choice(["a", "a", "a", "a", "b", "c", None]) for _ in range(900)]
    docs = documents(["w " * random.randint(0, 9) for _ in sources], source=sources)
    got = rows(mixing.mix_sources(docs, rows_per_slice=100))
    assert got == rows(mixing.mix_sources(docs, rows_per_slice=100))
    size = Counter()
    for i, r in got.items():
        size[sources[i]] += r["size"]
    weight, left, target = {"a": 1, "b": 2, "c": 3, None: 1}, sum(size.values()), {}
    while over := [s for s in weight if s not in target and left * weight[s] / sum(weight[x] for x in weight if x not in target) > 3 * size[s]]:
        target |= {s: 3 * size[s] for s in over}
        left = sum(size.values()) - sum(target.values())
    free = [s for s in weight if s not in target]
    target |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    for s in weight:
        mine = [r for i, r in got.items() if sources[i] == s]
        assert all(r["source_size"] == size[s] and r["target"] == pytest.approx(target[s]) and r["taken"] <= 3 * r["size"] for r in mine)
        assert abs(sum(r["taken"] for r in mine) - target[s]) <= 10


def test_tokens_equal_the_library_and_round_trip(spark, documents):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    random.seed(3)
    texts = [*ODD, "a▁b", "<s> <0x0A>", "\r\n\t", *("".join(random.choice("the anding  ▁éß<=日\t09") for _ in range(random.choice([5, 60, 700]))) for _ in range(200))]
    for i, r in rows(encode_texts(documents(texts), default_model())).items():
        ids = library.encode(texts[i] or "", add_bos=True, add_eos=True)
        assert r["ids"] == ids and r["n_tokens"] == len(ids)
        assert r["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
        assert r["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert Vocabulary(default_model()).decode(np.array([1, 2])) == ""


def test_markov_scores(documents):
    random.seed(4)
    topics = ["red green blue", "one two three", "cat dog cow"]
    texts = [*ODD, *(" ".join(random.choice(topics[i % 3].split()) for _ in range(30)) for i in range(300))]
    got = rows(hidden_markov.score_texts(documents(texts)))
    tokens = [[*words(t), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if not got[i]["held_out"] for w in t)
    total = sum(counts.values())
    for i, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in t)
        assert got[i]["base_score"] == pytest.approx(base)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(t), sum(counts[w] > 0 for w in t), total)
    unseen = [r for i, r in got.items() if r["held_out"] and i >= len(ODD)]
    assert sum(r["score"] for r in unseen) > 0.8 * sum(r["base_score"] for r in unseen)  # less improbable
    assert hidden_markov.score_texts(documents([])).count() == 0


def test_personal_data_and_revealing_terms(documents):
    # Addresses and numbers are made up.
    texts = [*ODD, "mail a@b.example_x@y.example.org or 1.2.3.4 not 1.2.3.444", "card 4111 1111 1111 1111 but 4111 1111 1111 1112, call +1 (555) 010-9999"]
    texts += [f"text {i} ask Zorblax Quint at zq@mail.example.org now {i}" for i in range(5)] + ["the Zorblax report", "ask at noon now", "ask at ten now", "ask at six now", "ask at one now", "ask at two now", "now at ask"]
    texts += [f"a text without data, {i}" for i in range(6)]
    docs = documents(texts)
    found = rows(personal_data.find_personal_data(docs))
    marked = {i: [(s["kind"], texts[i][s["start"] : s["end"]]) for s in r["spans"]] for i, r in found.items()}
    n = len(ODD)
    assert marked[n] == [("email", "a@b.example"), ("email", "_x@y.example.org"), ("ip", "1.2.3.4")]
    assert marked[n + 1] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert marked[n + 2] == [("email", "zq@mail.example.org"), ("term", "Quint"), ("hint", "Zorblax")]
    assert marked[n + 7] == [("hint", "Zorblax")] and not marked[n + 8] and not any(marked[i] for i in range(n))
    clean = docs.join(personal_data.find_personal_data(docs), "doc_id").select("doc_id", personal_data.sanitise(docs["text"], personal_data.F.col("spans")).alias("out"))
    assert rows(clean)[n + 2]["out"] == "text 0 ask [hint]  at [email] now 0"


def test_terms_far_from_their_entity_and_many_entities(documents):
    # Names, numbers and addresses are made up.
    filler = "plain words between them " * 60
    texts = [f"Dear Vantrell {filler}{i} account 5550 mail vt@mail.example.org" for i in range(6)] + [f"Dear {filler}{i} account mail" for i in range(40)]
    many = " ".join(f"u{i}@mail.example.org" for i in range(1000))
    found = rows(personal_data.find_personal_data(documents([*texts, many])))
    for i, text in enumerate(texts[:6]):
        assert [text[s["start"] : s["end"]] for s in found[i]["spans"]] == ["vt@mail.example.org", "Vantrell", "5550"]
    assert not any(found[i]["spans"] for i in range(6, 46))
    assert [(s["start"], s["end"], s["match"]) for s in found[46]["spans"]] == [(m.start(), m.end(), m[0]) for m in re.finditer(r"\S+", many)]


def test_languages_of_held_out_texts(documents):
    random.seed(5)
    vocabulary = {"en": "the of and with thing that".split(), "de": "der und nicht schön mit über".split()}
    langs = [random.choice(["en", "de"]) for _ in range(200)]
    texts = [" ".join(random.choice(vocabulary[x]) for _ in range(12)) for x in langs]
    declared = [x if i % 2 else None for i, x in enumerate(langs)]
    docs = documents([*texts, None, "123 456"], lang=[*declared, "en", None], source=["s"] * 200 + [None, "t"])
    got = rows(language_id.identify_documents(docs))
    assert all(got[i]["language"] == x and got[i]["accepted"] for i, x in enumerate(langs))
    assert not got[200]["accepted"] and got[201]["language"] is None
    assert not any(r["accepted"] for r in language_id.identify_documents(documents(ODD, lang=[None] * 10, source=[None] * 10)).collect())


@pytest.mark.parametrize("at_once", [128, 25])
def test_every_declared_language_is_told_apart(documents, monkeypatch, at_once):
    monkeypatch.setattr(language_id, "LANGUAGES_AT_ONCE", at_once)
    random.seed(6)
    # Sixty made-up languages, each with words of its own; the last one has a single labelled text.
    letters = "abcdefghijklmnopqrstuvwxyz"
    vocabulary = {f"l{k:02}": ["".join(random.choices(letters, k=6)) for _ in range(8)] for k in range(60)}
    langs = [x for x in vocabulary for _ in range(8)]
    texts = [" ".join(random.choices(vocabulary[x], k=30)) for x in langs]
    declared = [x if i % 8 < (1 if x == "l59" else 6) else None for i, x in enumerate(langs)]
    got = rows(language_id.identify_documents(documents(texts, lang=declared, source=["s"] * len(langs))))
    assert [got[i]["language"] for i in range(len(langs))] == langs and all(r["accepted"] for r in got.values())


def test_workers_need_no_copy_of_the_package(tmp_path):
    program = f"""
import sys
sys.path.insert(0, {ROOT!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
spark.sparkContext.setCheckpointDir({str(tmp_path)!r})
from churnlens.llm import hard_negatives, hidden_markov, sentencepiece_bpe, simhash
docs = spark.createDataFrame([(i, "some made-up words " * i) for i in range(20)], "doc_id long, text string")
assert hidden_markov.score_texts(docs).count() == sentencepiece_bpe.encode_texts(docs, sentencepiece_bpe.default_model()).count() == 20
assert simhash.near_copies(docs).count() == 20
"""
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", program], cwd=tmp_path, env=environment, check=True, timeout=300)
