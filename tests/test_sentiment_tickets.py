"""Scorer, dedup and review sync against plain-Python statements of the same rules."""

import time
import brute_scorer as B
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnlens.functions.text import tokens as tokens_of
from churnlens.operators import sentiment, tickets
from churnlens.sources.tables import load

# Made-up ticket texts for the test: capitals, boosters, negations, contrast, punctuation,
# odd white space, emoji, non-Latin text, blank and NULL.
ODD_TEXTS = [
    "GREAT release from your team!",
    "the API client is very good",
    "exports are not good",
    "good design but bad uptime",
    "BAD BAD BAD",
    "so not very bad???",
    "honestly slightly good!!!!!!",
    "no\tno\nbroken failed",
    "(good), [great]; {love}! ...",
    "Good but BUT bad",
    "un très bon produit 😀 good",
    "日本語 good 日本語",
    "a GOOD b",
    "",
    "   ",
    None,
    "?? bad ??",
    "never never never good",
]


def lexicon_dict(lex_df):
    return {r.token: (r.kind, r.valence) for r in lex_df.collect()}


@pytest.fixture(scope="module")
def lex(spark, data_dir):
    return load(spark, data_dir, "sentiment_lexicon")


def _texts(spark, data_dir, odd_dir):
    t = load(spark, data_dir, "fact_support_tickets").select("ticket_text").distinct()
    o = load(spark, odd_dir, "fact_support_tickets").select("ticket_text").distinct()
    extra = spark.createDataFrame([(x,) for x in ODD_TEXTS], "ticket_text string")
    return t.unionByName(o).unionByName(extra).distinct()


def test_scores_match_plain_statement(spark, data_dir, odd_dir, lex):
    texts = _texts(spark, data_dir, odd_dir)
    got = sentiment.with_score(texts, "ticket_text", lex).collect()
    d = lexicon_dict(lex)
    bad = [(r.ticket_text, r.sentiment_score, B.score(r.ticket_text, d)) for r in got
           if r.sentiment_score != B.score(r.ticket_text, d)]
    assert not bad[:5]
    assert all(-1.0 <= r.sentiment_score <= 1.0 for r in got)


@pytest.mark.parametrize("segment", [4, 7])
def test_segments_change_neither_scores_nor_valences(spark, lex, monkeypatch, segment):
    monkeypatch.setattr(sentiment, "SEGMENT", segment)
    d = lexicon_dict(lex)
    words = ["never", "very", "GOOD", "slightly", "bad", "so", "but", "export", "great", "not"]
    texts = [*ODD_TEXTS, *(" ".join(words[(i * j + j // 3) % 10] for j in range(40)) for i in range(1, 30))]  # made-up word salad
    frame = spark.createDataFrame([(x,) for x in texts], "ticket_text string").distinct()
    got = sentiment.with_score(frame, "ticket_text", lex).collect()
    assert {r.ticket_text: r.sentiment_score for r in got} == {t: B.score(t, d) for t in texts}
    hits = sentiment.token_valences(frame, ["ticket_text"], "ticket_text", lex).collect()
    want = [(t, p, tok, v) for t in set(texts) for p, tok, v, _ in B.valences(t, d)]
    assert sorted(map(tuple, hits)) == sorted(want)


def test_very_long_text(spark, lex):
    # A made-up text of 100,000 words, with one contrast and context words all over it.
    words = ["the", "export", "is", "not", "very", "good", "and", "SLOW", "really", "great", "today"]
    text = " ".join(words[(i * i + i // 7) % 11] for i in range(60_000)) + " but " + " ".join(words[i % 11] for i in range(40_000))
    keyed = spark.createDataFrame([(1, text), (2, text), (3, None)], "id long, text string")
    got = {r.id: r.sentiment_score for r in sentiment.with_score(keyed, "text", lex).collect()}
    want = B.score(text, lexicon_dict(lex))
    assert got == {1: want, 2: want, 3: 0.0}
    tokens = sentiment.annotated_segments(sentiment.with_text_key(keyed, "text"), "text", lex)._jdf.queryExecution().optimizedPlan().toString()
    joined = tokens[: tokens.index("posexplode")]
    assert "_text#" not in joined  # only keys and tokens travel on


def test_cutting_tokens_costs_little_more_than_cutting_at_blanks(spark):
    # Made-up text, the same for all rows but a number.
    text = F.concat_ws(" ", F.lit("the export is not very good, and the API client " * 20), F.col("id"))
    rows = spark.range(0, 4000, 1, 1).select(text.alias("text")).persist()
    rows.count()

    def seconds(cut):
        def once():
            start = time.perf_counter()
            rows.select(F.sum(F.size(cut))).collect()
            return time.perf_counter() - start

        return min(once() for _ in range(4))

    plain = seconds(F.regexp_extract_all("text", F.lit("[^ ]+"), F.lit(0)))
    assert seconds(tokens_of(F.col("text"))) < 7 * plain
    rows.unpersist()


def test_every_white_space_separates_tokens(spark):
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    text = "".join(f"ab{s}-c.d-{s}{s}" for s in spaces)  # made up
    got = spark.createDataFrame([(text,), (None,)], "text string").select(tokens_of(F.col("text"))).collect()
    assert [r[0] for r in got] == [["ab", "c.d"] * len(spaces), []]


def test_presets_change_scores(spark, lex):
    v2 = sentiment.lexicon_override(lex, sentiment.PRESET_V2)
    d = lexicon_dict(v2)
    assert d["broken"] == ("word", -3.0) and d["calls"] == ("word", 0.0)
    stored = lexicon_dict(lex)
    presets = sentiment.lexicon_presets(lex)
    for name, preset in sentiment.PRESETS.items():
        new = len({t for t, _ in preset.overrides} - set(stored))
        assert presets.where(F.col("preset") == name).count() == len(stored) + new


def test_token_valences_match(spark, data_dir, odd_dir, lex):
    texts = _texts(spark, data_dir, odd_dir).where(F.col("ticket_text").isNotNull())
    keyed = texts.withColumn("k", F.xxhash64("ticket_text"))
    got = sentiment.token_valences(keyed, ["k", "ticket_text"], "ticket_text", lex).collect()
    d = lexicon_dict(lex)
    want = {(t, p, tok, v) for t in [r.ticket_text for r in texts.collect()] for p, tok, v, _ in B.valences(t, d)}
    assert {(r.ticket_text, r.token_position, r.token, r.valence) for r in got} == want


def _brute_dedup(pdf):
    pdf = pdf.copy()
    pdf["_c"] = pdf["customer_id"].astype("object").where(pdf["customer_id"].notna(), "<null>")
    pdf["_t"] = pdf["ticket_text"].astype("object").where(pdf["ticket_text"].notna(), "<null>")
    pdf = pdf.sort_values(["received_at", "ticket_id"])
    return pdf.groupby(["_c", "_t"], sort=False).head(1)


def test_dedup_keeps_earliest_and_is_idempotent(spark, odd_dir):
    t = load(spark, odd_dir, "fact_support_tickets")
    kept = tickets.dedup_tickets(t)
    want = _brute_dedup(t.toPandas())
    got = kept.toPandas()
    assert len(got) == len(want)
    assert sorted(got["ticket_id"]) == sorted(want["ticket_id"])
    assert tickets.dedup_tickets(kept).exceptAll(kept).count() == 0


def test_v1_and_v2_keep_same_pairs_and_sync_is_idempotent(spark, odd_dir):
    t = load(spark, odd_dir, "fact_support_tickets")
    lex = load(spark, odd_dir, "sentiment_lexicon")
    reviews = load(spark, odd_dir, "ticket_label_reviews")
    v1 = tickets.score_tickets(t, lex, "v1").cache()
    v2 = tickets.score_tickets(t, lex, "v2")
    assert v1.select("ticket_id").exceptAll(v2.select("ticket_id")).count() == 0
    synced = tickets.sync_reviewed_scores(v1, reviews).cache()
    assert synced.count() == v1.count()
    again = tickets.sync_reviewed_scores(synced, reviews)
    assert again.exceptAll(synced).count() == 0 and synced.exceptAll(again).count() == 0


def test_score_v1_rows_match_plain_statement(spark, odd_dir):
    t = load(spark, odd_dir, "fact_support_tickets")
    lex = load(spark, odd_dir, "sentiment_lexicon")
    d = lexicon_dict(sentiment.lexicon_override(lex, sentiment.PRESET_V1))
    got = tickets.score_tickets(t, lex, "v1").toPandas()
    for _, r in got.sample(400, random_state=1).iterrows():
        text = None if pd.isna(r.ticket_text) else r.ticket_text
        s = B.score(text, d)
        assert r.sentiment_score == s
        assert r.sentiment_label == ("Positive" if s > 0.2 else "Negative" if s < -0.1 else "Neutral")


def test_scorer_plan_is_the_same_for_a_large_lexicon(spark, data_dir, lex):
    # Made-up words, about as many as in a full sentiment lexicon.
    more = spark.range(7500).selectExpr("concat('zz', id) AS token", "1.0D AS valence", "'word' AS kind")
    t = load(spark, data_dir, "fact_support_tickets").select("ticket_id", "ticket_text").limit(200)
    small = sentiment.with_score(t, "ticket_text", lex)
    started = time.monotonic()
    large = sentiment.with_score(t, "ticket_text", lex.unionByName(more.select(*lex.columns)))
    assert time.monotonic() - started < 2
    assert sorted(large.collect(), key=str) == sorted(small.collect(), key=str)


def test_scorer_plan_has_no_python(spark, data_dir, lex):
    t = load(spark, data_dir, "fact_support_tickets").select("ticket_id", "ticket_text")
    plan = sentiment.with_score(t, "ticket_text", lex)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan


def test_scorer_disagreement_equals_pairing_both_outputs(spark, odd_dir):
    from churnlens.operators import reports

    t = load(spark, odd_dir, "fact_support_tickets")
    lex = load(spark, odd_dir, "sentiment_lexicon")
    got = reports.scorer_disagreement(tickets.dedup_tickets(t), lex)
    v1 = tickets.score_tickets(t, lex, "v1").select(
        "customer_id", "ticket_text", F.col("sentiment_score").alias("score_v1"),
        F.col("sentiment_label").alias("label_v1"))
    v2 = tickets.score_tickets(t, lex, "v2").select(
        F.col("customer_id").alias("c2"), F.col("ticket_text").alias("t2"),
        F.col("sentiment_score").alias("score_v2"), F.col("sentiment_label").alias("label_v2"))
    paired = v1.join(v2, v1.customer_id.eqNullSafe(v2.c2) & v1.ticket_text.eqNullSafe(v2.t2))
    want = paired.where(~F.col("label_v1").eqNullSafe(F.col("label_v2"))).select(
        "customer_id", "ticket_text", "score_v1", "score_v2", "label_v1", "label_v2")
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_filter_on_score_does_not_inline_the_scorer(spark, data_dir, lex):
    t = load(spark, data_dir, "fact_support_tickets").select("ticket_id", "ticket_text")
    scored = sentiment.with_score(t, "ticket_text", lex).where(F.col("sentiment_score") < 0)
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("aggregate(" in line or "transform(" in line for line in filters)


def test_each_text_is_cut_into_tokens_once(spark, capsys):
    texts = spark.createDataFrame([("a good day",), ("",), (None,)], "ticket_text string")
    lexicon = spark.createDataFrame([("good", 1.9, "word")], "token string, valence double, kind string")
    scored = sentiment.with_score(texts, "ticket_text", lexicon)
    scored.explain()
    assert capsys.readouterr().out.count("regexp_extract_all(") == 1
    assert {r["ticket_text"]: r["sentiment_score"] for r in scored.collect()} == {"a good day": 0.4404, "": 0.0, None: 0.0}


def test_scorer_needs_no_interpreted_functions_over_hits(spark, lex):
    texts = spark.createDataFrame([(t,) for t in ODD_TEXTS], "ticket_text string")
    plan = sentiment.with_score(texts, "ticket_text", lex)._jdf.queryExecution().optimizedPlan().toString()
    assert not [f for f in ("collect_list(", "array_sort(", "arrays_zip(", "aggregate(") if f in plan]


def test_scorer_disagreement_cuts_texts_into_tokens_once(spark, lex, capsys):
    from churnlens.operators import reports

    # Made-up tickets.
    kept = spark.createDataFrame([(1, "the export is broken but fast"), (None, None), (2, "pricing")], "customer_id long, ticket_text string")
    both = sentiment.with_scores(kept, "ticket_text", {p: sentiment.resolve_lexicon(lex, p) for p in sentiment.PRESETS}).collect()
    for preset in sentiment.PRESETS:
        d = lexicon_dict(sentiment.resolve_lexicon(lex, preset))
        assert [r[preset] for r in both] == [B.score(r.ticket_text, d) for r in both]
    reports.scorer_disagreement(kept, lex).explain()
    assert capsys.readouterr().out.count("regexp_extract_all(") == 1
