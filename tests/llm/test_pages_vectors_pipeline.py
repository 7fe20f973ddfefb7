"""Page texts, vector search and the pipeline. Pages, vectors and texts are made up for the tests."""

import os

import numpy as np
import pytest

import corpus_pipeline
from churnlens.llm import language_id, vector_search
from churnlens.llm.html_text import extract_pages, main_text

PAGE = """<html lang=en><head><title>T</title><style>p{}</style></head><body><header>Site</header>
<nav><ul><li><a href=/>Home</a></li></ul></nav><div class="cookie-notice">We use cookies on this site, click to accept them all</div>
<article><h1>A &amp; B</h1><p>First  paragraph<br>goes&nbsp;on for a while, with <b>bold</b> words in it.<p>No.
<form><input name=q> Search</form><div id="comments"><p>Reader says hello and much more than that</div>
<script>var x = "<p>not text</p>";</script><p>The last one.</article><aside>Related</aside><footer>&copy; us</footer></body></html>"""


def test_main_text_of_a_page():
    assert main_text(PAGE).split("\n\n") == ["A & B", "First paragraph goes on for a while, with bold words in it.", "No.", "The last one."]


@pytest.mark.parametrize(("html", "text"), [(None, ""), ("", ""), ("<nav>a</nav>", ""), ("<p>a<p", "a"), ("plain", "plain"), ("<article>x</div></p></article>", "x")])
def test_main_text_of_odd_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("tag", ["article", "section", "div"])
@pytest.mark.parametrize("menu", ["", "<div><a href=/>Home</a><br><a href=/b>B</a></div>"])
def test_all_regions_of_main_text_stay(tag, menu):
    blocks = ["An ordinary paragraph of some length, as most are. " * 2, "word " * 2000, "A short remark, but still a sentence."]
    page = menu + "".join(f"<{tag}><p>{x}</p><p>{x}</p></{tag}>" for x in blocks)
    assert main_text(page).split("\n\n") == [x.strip() for x in blocks for _ in range(2)]


STORY = "<h1>Title</h1><p>A paragraph of the story, as long as most are.</p><p>And another one, which ends it.</p>"


@pytest.mark.parametrize(
    "page",
    [
        f'<article class="post tag-cookies category-social">{STORY}</article>',
        f'<article class="post share">{STORY}<div class="share">Tell your friends</div></article><div class="promo">Buy this</div>',
        f'<div class="content has-sidebar">{STORY}</div>',
        f'<div class="sidebar-right"><article>{STORY}</article><div class="sidebar">Latest</div></div>',
        f'<div class="content"><p class="promo">Buy this{STORY}</div>',
        f'<ul><li class="share">Tell your friends<li>{STORY}</ul>',
        f'<main><article>{STORY}</article><article><h3><a href="/b">Other story</a></h3><p>What it says, in short.</p></article></main>',
        f'<article>{STORY}</article><div id="comments"><h1>Replies</h1><article>{"<p>A reader has much to say.</p>" * 20}</article></div>',
    ],
)
def test_articles_on_common_markup(page):
    assert main_text(page) == main_text(f"<article>{STORY}</article>") == "\n\n".join(
        ["Title", "A paragraph of the story, as long as most are.", "And another one, which ends it."]
    )


@pytest.mark.parametrize("page", ['<div class="cookie-notice">We use cookies</div>', f'<div id="comments">{STORY}</div>'])
def test_pages_without_main_text(page):
    assert main_text(page) == ""


def test_regions_of_a_language_are_one(spark, documents):
    texts = ["the thing with that and those", "der schöne und nicht das"] * 30
    tags = ["en", "de", "en-US", "de_AT", "EN_us", "de-CH"] * 10
    got = language_id.identify_documents(documents(texts, lang=tags, source=[None] * 60)).collect()
    assert {(r.doc_id % 2, r.language) for r in got} == {(0, "en"), (1, "de")}


def test_pages_keep_their_rows(spark):
    rows = [(1, "u", PAGE, 5), (1, "u", PAGE, 5), (2, None, None, None)]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert [r["page_id"] for r in got] == [1, 1, 2] and got[0]["n_chars"] == len(main_text(PAGE)) and got[2]["text"] == ""


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 64)
    monkeypatch.setattr(vector_search, "GROUP", 8)
    x = np.floor(np.random.default_rng(0).normal(size=(700, 12)) * 20 * np.linspace(2, 0.2, 12))
    x[100:300] = x[0]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(None, [1.0] * 12), (9000, None), (9001, [None] * 12), (9002, [float("nan")] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = vector_search.top_products(table, vector_search.F.col("vec_id") % 50 == 0).collect()
    scores, want = x @ x.T, []
    for q in range(0, 700, 50):
        best = [i for i in np.lexsort((np.arange(700), -scores[q])) if i != q][:5]
        want += [(q, k + 1, i, scores[q, i]) for k, i in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert vector_search.top_products(table.limit(0), vector_search.F.lit(True)).count() == 0
    assert vector_search.top_products(table.where("vec_id < 3"), vector_search.F.lit(True)).count() == 6


def test_pipeline_over_odd_documents(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, odd_dir), "test")
        assert kept.columns == columns, name
        assert kept.join(docs, "doc_id", "left_anti").count() == 0
        docs = kept
    assert corpus_pipeline.encode(spark, docs, odd_dir).count() == docs.count() > 700


def test_documents_of_unknown_language_stay(spark, documents):
    texts = ["some words to keep", "a", "123 456", "", None]
    kept = corpus_pipeline.keep_identified(spark, documents(texts, lang=[None] * 5, source=["s"] * 5), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1]


def test_texts_too_short_to_judge_stay(spark, documents):
    texts = ["the thing with that", "der schöne und nicht", "ab", "12"]
    kept = corpus_pipeline.keep_identified(spark, documents(texts, lang=["en", "de", None, None], source=[None] * 4), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2]


def test_groups_of_queries_are_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(vector_search, "BLOCK", 32)
    monkeypatch.setattr(vector_search, "STRIPES", 3)
    monkeypatch.setattr(vector_search, "DEEP", 2)
    x = np.random.default_rng(1).integers(-9, 9, (300, 4)).astype(float)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<double>")
    got = vector_search.top_products(table, vector_search.F.col("vec_id") % 3 == 0, k=2)
    got.explain()
    assert "Broadcast" not in capsys.readouterr().out
    scores = x @ x.T
    best = {q: [i for i in np.lexsort((np.arange(300), -scores[q])) if i != q][:2] for q in range(0, 300, 3)}
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in got.collect()) == [(q, k + 1, i) for q, b in best.items() for k, i in enumerate(b)]
