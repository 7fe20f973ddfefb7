"""Find personal data and the terms that give it away, and sanitise texts.

Addresses, card and phone numbers are found by pattern; these are the protected entities. All words of
a text with an entity are its possible clues. Over the whole corpus, the share of a word's texts that also
hold the entity estimates how strongly the word reveals it: ``log2`` of that share over the entity's own
share of texts is the information a reader gains. A word that reveals an entity in at least ``GENERALISE``
of its texts is generalised wherever it occurs, from ``REMOVE`` on it is removed, unless words and entities
would meet that often by chance. All steps are built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import small_side, stored, table

_S = r"\x20\x09-\x0D"
_LOCAL = "A-Za-z0-9._%+-"
#: Patterns by kind, in the order in which spans are listed. They start only where a run of their
#: characters does and never step back, so long runs take linear time.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_IP = r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(\.|$)){4}$"
#: A clue needs this many different texts that hold it and the same entity.
LEAST_TEXTS = 3
#: Clues that may be expected in the whole corpus if words and entities met by chance.
CHANCE = 0.1
GENERALISE, REMOVE = 0.5, 0.9
_SPANS = "array<struct<kind: string, start: int, end: int, match: string>>"
#: Matches whose places are added up together.
_BLOCK = 128


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": match.rlike(_IP),
        "card": F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(8, 15),
    }.get(kind, F.lit(True))


def find_spans(text: Column, kind: str, pattern: Column) -> Column:
    """Leftmost non-overlapping valid matches, with code point positions (end exclusive)."""
    matches, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    pairs = F.arrays_zip(matches.alias("matches"), F.slice(gaps, F.lit(1), F.size(matches)).alias("gaps"))
    # A list is copied whenever it grows, so places are added up in blocks: first each block's length, then within it.
    blocks = F.transform(F.sequence(F.lit(0), F.size(matches), F.lit(_BLOCK)), lambda k: F.slice(pairs, k + 1, F.lit(_BLOCK)))

    def length(pair: Column) -> Column:
        return F.length(pair["gaps"]) + F.length(pair["matches"])

    def add(ends: Column, block: Column) -> Column:
        total = F.aggregate(block, F.element_at(ends, -1), lambda at, pair: at + length(pair))
        return F.concat(ends, F.array(total))

    def place(block: Column, at: Column) -> Column:
        ends = F.aggregate(block, F.array(at), lambda done, pair: F.concat(done, F.array(F.element_at(done, -1) + length(pair))))
        return F.zip_with(
            block, F.slice(ends, F.lit(2), F.size(block)),
            lambda pair, end: F.struct(F.lit(kind).alias("kind"), (end - F.length(pair["matches"])).alias("start"), end.alias("end"), pair["matches"].alias("match")),
        )

    begins = F.aggregate(blocks, F.array(F.lit(0)), add)
    spans = F.flatten(F.zip_with(blocks, F.slice(begins, F.lit(1), F.size(blocks)), place))
    return F.coalesce(F.filter(spans, lambda s: _valid(kind, s["match"])), F.array().cast(_SPANS))


def base_spans(text: Column) -> Column:
    """Spans of all kinds of :data:`PATTERNS`, by kind and place."""
    needs = {"email": text.contains("@"), "phone": text.contains("+"), "card": text.rlike("[0-9]"), "ip": text.rlike("[0-9]")}
    none = F.array().cast(_SPANS)
    return F.concat(*(F.when(needs[k] & text.rlike(p), find_spans(text, k, F.lit(p))).otherwise(none) for k, p in PATTERNS.items()))


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text: Column) -> Column:
    """Different words of ``text`` in lower case."""
    return F.array_remove(F.array_distinct(F.split(_lower(text), f"[{_S}]+")), "")


def revealing_terms(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Where terms occur that disclose an entity: (doc_id, body, term, removed).

    ``texts`` has ``doc_id``, ``text`` and ``body`` (a hash of the text); ``found`` has ``doc_id``, ``body`` and
    ``base`` (spans) of the texts with entities. Entities that occur in exactly the same texts disclose the
    same and count as one, so a long contact list costs no more than one address.
    """
    places = found.select("body", F.explode("base.match").alias("match")).select("body", _lower(F.col("match")).alias("entity")).distinct()
    texts_of = places.groupBy("entity").agg(F.bit_xor(F.xxhash64("body")).alias("who"), F.count("*").alias("bodies"))
    who = places.join(texts_of.where(F.col("bodies") >= LEAST_TEXTS), "entity").groupBy("body").agg(F.collect_set("who").alias("who"))
    known = stored(who.join(found.groupBy("body").agg(F.count("*").alias("copies")), "body"), "recurring")
    shares = known.select("copies", F.explode("who").alias("who")).groupBy("who").agg(F.sum("copies").alias("entity_texts"))

    # Parts of the entities themselves are no clues.
    rest = F.col("text")
    for pattern in PATTERNS.values():
        rest = F.regexp_replace(rest, pattern, " ")
    near = texts.join(small_side(known), "body").select("copies", "who", F.explode(_words(rest)).alias("term"))
    # Each of n copies weighs 1/n, which counts different texts without gathering them.
    seen = near.select("copies", "term", F.explode("who").alias("who")).groupBy("who", "term").agg(F.count("*").alias("together"), F.sum(1 / F.col("copies")).alias("bodies"))
    best = F.max(F.struct("together", (-F.col("entity_texts")).alias("rarity"), "who"))
    clues = seen.where(F.col("bodies") > LEAST_TEXTS - 0.5).join(shares, "who").groupBy("term").agg(best.alias("best"), F.count("*").alias("tried"))
    words = texts.select("doc_id", "body", F.explode(_words(F.col("text"))).alias("term"))
    clues = stored(clues.join(words.groupBy("term").agg(F.count("*").alias("texts")), "term").select("term", "tried", "texts", "best.together", (-F.col("best.rarity")).alias("entity_texts")), "clues")

    tried = clues.agg(F.coalesce(F.sum("tried"), F.lit(0))).first()[0]
    share, prior = F.least(F.col("together") / F.col("texts"), F.lit(1.0)), F.col("entity_texts") / F.lit(max(texts.count(), 1))
    # Chernoff's bound: chance alone gives such a share with a probability of at most 2 ** -(texts * gain).
    gain = share * F.log2(share / prior) + F.when(share < 1, (1 - share) * F.log2((1 - share) / (1 - prior))).otherwise(0.0)
    terms = clues.where((share >= GENERALISE) & (share > prior)).where(F.col("texts") * gain >= F.log2(F.lit(max(tried, 1) / CHANCE)))
    terms = stored(terms.select("term", (share >= REMOVE).alias("removed")), "terms")
    return words.join(small_side(terms), "term")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All spans of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``body`` and ``spans``: base spans by kind and place, then words that reveal an
    entity, as kind ``term`` (to be removed) or ``hint`` (to be generalised). A null text counts as
    empty and has none. Repeated rows get equal results.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("body"))
    base = stored(texts.select("doc_id", "body", base_spans(F.col("text")).alias("base")), "base")
    found = base.where(F.size("base") > 0)
    places = revealing_terms(texts, found)
    quoted = F.regexp_replace("term", r"([^\p{L}\p{N}])", r"\\$1")
    marked = stored(
        places.groupBy("doc_id", "body").agg(*(F.array_join(F.collect_set(F.when(c, quoted)), "|").alias(k) for k, c in (("term", F.col("removed")), ("hint", ~F.col("removed"))))),
        "marked",
    )
    added = texts.join(small_side(marked), ["doc_id", "body"]).select("doc_id", "body", F.concat(*(
        F.when(F.col(k) != "", find_spans(F.col("text"), k, F.concat(F.lit(rf"(?<![^{_S}])(?i:"), k, F.lit(rf")(?![^{_S}])")))).otherwise(F.array().cast(_SPANS))
        for k in ("term", "hint")
    )).alias("added"))
    added = stored(added.dropDuplicates(["doc_id", "body"]), "added")
    spans = F.concat("base", F.coalesce("added", F.array().cast(_SPANS)))
    return base.select("doc_id", "body", "base").join(added, ["doc_id", "body"], "left").select("doc_id", "body", spans.alias("spans"))


def sanitise(text: Column, spans: Column) -> Column:
    """``text`` with entities and hints replaced by their kind in brackets, and revealing terms removed."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        label = F.when(span["kind"] == "term", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        ahead = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] < state["at"], state).otherwise(
            F.struct(span["end"].alias("at"), F.concat(state["out"], ahead, label).alias("out"))
        )

    placed = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.aggregate(placed, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in all documents."""
    found = find_personal_data(table(spark, folder, "documents"))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in PATTERNS]
    base = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
