"""Lexicon-based compound sentiment (a VADER-style scorer) as Spark expressions.

The scorer follows the heuristics of Hutto and Gilbert (ICWSM 2014): per-token lexicon
valences, emphasis for all-caps words, boosters/dampeners/negators up to three tokens back,
contrast around ``but``, punctuation emphasis, and the ``s / sqrt(s^2 + 15)`` normalisation.

Execution plan. A text is known by a numeric key, and its tokens travel under that key alone, so
the bytes moved grow in line with the length of the text. Tokens of each distinct text are exploded
and joined to the lexicon, and only the hits are sorted, in segments of a few thousand tokens.
Neighbouring segments share the hits of three tokens, as far as a context rule looks back; so a
text of any length is scored in small windows, and as if it were one. The plan is the same for a
lexicon of any size: it is never read by the driver, and Spark broadcasts it only if its size allows.

Context rules look at the kinds of the 1-3 previous tokens. They are read from the three hits
before a word, in plain columns: Spark compiles these, but interprets functions over arrays.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.numeric import round_half_away
from churnlens.functions.text import count_char, tokens

# Heuristic constants of the published method.
CAPS_INCREMENT = 0.733  # all-caps word in mixed-case text
DEGREE_STEP = (0.293, 0.2783, 0.2637)  # booster/dampener effect one, two, three tokens back
NEGATION_FACTOR = -0.74
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
EXCLAMATION_STEP, EXCLAMATION_MAX = 0.292, 4
QUESTION_STEP, QUESTION_MANY = 0.18, 0.96  # per '?' for two or three; flat above three
NORMALIZATION_ALPHA = 15.0
SCORE_DIGITS = 4

WORD, BOOSTER, DAMPENER, NEGATOR = "word", "booster", "dampener", "negator"
#: What a hit does to the words after it: moves them away from zero, towards it, or (0) turns them round.
_EFFECTS = {BOOSTER: 1, DAMPENER: -1, NEGATOR: 0}

#: Tokens in a segment of a text, and tokens before it that its context rules may need.
SEGMENT, LOOK_BACK = 4096, len(DEGREE_STEP)


@dataclass(frozen=True)
class LexiconPreset:
    """Domain valences upserted into the stored lexicon; an override always has kind ``word``."""

    name: str
    overrides: tuple[tuple[str, float], ...]


# Domain presets of the ticket scorers (token, valence). Presets do not stack.
PRESET_V1 = LexiconPreset("v1", (("increased", -2.0), ("limit", 0.0), ("pricing", -1.5)))
PRESET_V2 = LexiconPreset(
    "v2",
    (
        ("pricing", -2.0),
        ("costing", -2.0),
        ("increased", -1.5),
        ("revenue", -1.0),
        ("sluggish", -2.5),
        ("broken", -3.0),
        ("unusable", -3.5),
        ("questioning", -1.5),
        ("failed", -2.5),
        ("limit", 0.0),
        ("calls", 0.0),
    ),
)
PRESETS = {p.name: p for p in (PRESET_V1, PRESET_V2)}


def lexicon_override(lexicon: DataFrame, preset: LexiconPreset) -> DataFrame:
    """Upsert ``preset`` into ``lexicon`` (token, valence, kind): the override wins."""
    entries = [F.struct(F.lit(t).alias("token"), F.lit(v).alias("valence"), F.lit(WORD).alias("kind")) for t, v in preset.overrides]
    overrides = lexicon.sparkSession.range(1).select(F.inline(F.array(*entries)))
    replaced = F.coalesce(F.col("token").isin([t for t, _ in preset.overrides]), F.lit(False))
    return lexicon.select("token", "valence", "kind").where(~replaced).unionByName(overrides)


def lexicon_presets(lexicon: DataFrame, presets=(PRESET_V1, PRESET_V2)) -> DataFrame:
    """One merged lexicon per preset: (preset, token, valence, kind)."""
    parts = [
        lexicon_override(lexicon, p).select(F.lit(p.name).alias("preset"), "token", "valence", "kind")
        for p in presets
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resolve_lexicon(lexicon: DataFrame, preset: str | None) -> DataFrame:
    return lexicon if preset is None else lexicon_override(lexicon, PRESETS[preset])


# ---------------------------------------------------------------------------------------
# Per-text expressions


def _sign(v: Column) -> Column:
    """+1 for v >= 0 (zero counts as positive), else -1."""
    return F.when(v >= 0, F.lit(1.0)).otherwise(F.lit(-1.0))


def _context_step(v: Column, distance: Column, effect: Column) -> Column:
    """Apply a lexicon hit found ``distance`` tokens before a word of valence ``v``; see ``_EFFECTS``."""
    step = F.when(distance == 1, DEGREE_STEP[0]).when(distance == 2, DEGREE_STEP[1]).otherwise(DEGREE_STEP[2])
    near = distance <= LOOK_BACK
    return F.when(near & (effect == 0), v * NEGATION_FACTOR).when(near & effect.isNotNull(), v + _sign(v) * step * effect).otherwise(v)


def _emphasis(text: Column) -> Column:
    """How far exclamation and question marks move a text's sum away from zero."""
    q = count_char(text, "?")
    quest = F.when(q > 3, F.lit(QUESTION_MANY)).when(q > 1, q * QUESTION_STEP).otherwise(F.lit(0.0))
    return F.least(count_char(text, "!"), F.lit(EXCLAMATION_MAX)) * EXCLAMATION_STEP + quest


# ---------------------------------------------------------------------------------------
# Distinct texts

KEY = ["_text_a", "_text_b"]
_FEATURES = ["_emphasis", "_has_lower", "_but_at"]


def with_text_key(df: DataFrame, text_col: str) -> DataFrame:
    """Add the numeric key of ``text_col``: two independent 64-bit hashes."""
    text = F.col(text_col)
    return df.withColumns(dict(zip(KEY, (F.xxhash64(text), F.xxhash64(F.lit("text"), text)))))


def annotated_segments(keyed: DataFrame, text_col: str, *lexicons: DataFrame) -> DataFrame:
    """One row per word of the distinct texts in ``keyed`` that has a valence, for each of ``lexicons``.

    Columns: the text's key and ``_emphasis``, ``_lexicon`` (its place in ``lexicons``), ``_segment``,
    ``pos``, ``tok``, ``valence`` (after capitals, boosters, dampeners and negations) and ``contrast``, the
    factor from the text's first ``but``. ``keyed`` comes from :func:`with_text_key`. Copies of a text
    collapse before they are shuffled. Texts are cut into tokens once for all lexicons.
    """
    text = F.col("_text")
    texts = keyed.select(*KEY, F.col(text_col).alias("_text")).where(text.isNotNull()).dropDuplicates(KEY)
    texts = texts.withColumn("_tokens", tokens(text))
    lowered = F.transform("_tokens", lambda t: F.lower(t))
    texts = texts.select(
        *KEY,
        "_tokens",
        _emphasis(text).alias("_emphasis"),
        F.exists("_tokens", lambda t: t.rlike("\\p{Ll}")).alias("_has_lower"),
        F.when(F.lower(text).contains("but"), F.array_position(lowered, "but")).otherwise(0).cast("int").alias("_but_at"),
    )
    # The outer form keeps Spark from testing for tokens first, which would cut every text twice; the join drops its NULLs.
    exploded = texts.select(*KEY, *_FEATURES, F.posexplode_outer("_tokens").alias("pos", "tok"))
    found = exploded.join(_entries(lexicons), F.lower(F.col("tok")) == F.col("_entry"))
    tok, base = F.col("tok"), F.col("_base")
    caps = F.col("_has_lower") & ~tok.rlike("\\p{Ll}") & tok.rlike("\\p{L}")
    own = F.floor(F.col("pos") / SEGMENT).cast("int")
    shared = F.col("pos") % SEGMENT >= SEGMENT - LOOK_BACK
    hits = found.select(
        *KEY, "_emphasis", "_but_at", "_lexicon", "pos", "tok", "_effect",
        F.when(base.isNotNull() & caps, base + _sign(base) * CAPS_INCREMENT).otherwise(base).alias("valence"),
        F.explode(F.when(shared, F.array(own, own + 1)).otherwise(F.array(own))).alias("_segment"),
    )
    order = Window.partitionBy(*KEY, "_lexicon", "_segment").orderBy("pos")
    before = range(1, LOOK_BACK + 1)
    hits = hits.select("*", *(F.lag(c, k).over(order).alias(f"{c}_{k}") for k in before for c in ("pos", "_effect")))
    words = hits.where(F.col("valence").isNotNull() & (F.col("pos") >= F.col("_segment") * SEGMENT))
    for k in before:  # nearest hit first; a projection each, so that Spark evaluates each step once
        words = words.withColumn("valence", _context_step(F.col("valence"), F.col("pos") - F.col(f"pos_{k}"), F.col(f"_effect_{k}")))
    but_at, at = F.col("_but_at"), F.col("pos") + 1
    contrast = F.when((but_at == 0) | (at == but_at), 1.0).when(at < but_at, BUT_BEFORE).otherwise(BUT_AFTER)
    return words.select(*KEY, "_emphasis", "_lexicon", "_segment", "pos", "tok", "valence", contrast.alias("contrast"))


def _entries(lexicons: tuple[DataFrame, ...]) -> DataFrame:
    """Entries of all ``lexicons``: a word's valence as ``_base``, what any other kind does as ``_effect``."""
    kind = F.col("kind")
    effect = reduce(lambda e, k: e.when(kind == k, _EFFECTS[k]), _EFFECTS, F)
    parts = (
        lexicon.select(
            F.col("token").alias("_entry"), F.lit(n).alias("_lexicon"), effect.alias("_effect"),
            F.when(kind == WORD, F.col("valence").cast("double")).alias("_base"),
        )
        for n, lexicon in enumerate(lexicons)
    )
    return reduce(DataFrame.unionByName, parts)


def text_scores(words: DataFrame, out: list[str]) -> DataFrame:
    """The compound scores of each text in ``words``, a column for each lexicon: normalised, in [-1, 1], at four decimals.

    Valences are added in text order. The emphasised sum and the normalised value are
    separate projections so each is evaluated once per row.
    """
    text = Window.partitionBy(*KEY, "_lexicon").orderBy("_segment", "pos")
    total = F.sum(F.col("valence") * F.col("contrast")).over(text.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    texts = words.select(*KEY, "_lexicon", "_emphasis", total.alias("_s"), F.row_number().over(text).alias("_n")).where("_n = 1")
    s = F.col("_s")
    texts = texts.withColumn("_s2", F.when(s > 0, s + F.col("_emphasis")).when(s < 0, s - F.col("_emphasis")).otherwise(s))
    s2 = F.col("_s2")
    texts = texts.withColumn("_norm", s2 / F.sqrt(s2 * s2 + NORMALIZATION_ALPHA))
    texts = texts.select(*KEY, "_lexicon", round_half_away(F.col("_norm"), SCORE_DIGITS).alias("_score"))
    if len(out) == 1:
        return texts.select(*KEY, F.col("_score").alias(out[0]))
    return texts.groupBy(*KEY).agg(*(F.max(F.when(F.col("_lexicon") == n, F.col("_score"))).alias(c) for n, c in enumerate(out)))


def with_score(df: DataFrame, text_col: str, lexicon: DataFrame, out: str = "sentiment_score") -> DataFrame:
    """Add the compound sentiment score of ``text_col`` as ``out``; 0.0 for NULL or hit-free text."""
    return with_scores(df, text_col, {out: lexicon})


def with_scores(df: DataFrame, text_col: str, lexicons: dict[str, DataFrame]) -> DataFrame:
    """Add a score for each of ``lexicons`` under its name, as :func:`with_score` does for one."""
    keyed = with_text_key(df, text_col)
    found = [f"_score_{n}" for n in range(len(lexicons))]
    scores = text_scores(annotated_segments(keyed, text_col, *lexicons.values()), found)
    scored = keyed.join(scores, KEY, "left")
    # The scores leave a one-element generator: predicate pushdown cannot move a filter
    # on a generator's output below it, so a later filter on the score (or on a label
    # derived from it) stops here instead of inlining the whole scorer, whose columns each
    # expression references several times, into the filter condition.
    row = F.struct(*(F.coalesce(c, F.lit(0.0)).alias(name) for c, name in zip(found, lexicons)))
    return scored.select(*df.columns, F.inline_outer(F.array(row)))


def token_valences(
    df: DataFrame, key_cols: list[str], text_col: str, lexicon: DataFrame,
) -> DataFrame:
    """One row per word token: keys, token_position, token, valence before contrast."""
    keyed = with_text_key(df.select(*dict.fromkeys([*key_cols, text_col])), text_col)
    words = annotated_segments(keyed, text_col, lexicon)
    return keyed.select(*key_cols, *KEY).join(words, KEY).select(
        *key_cols, F.col("pos").alias("token_position"), F.col("tok").alias("token"), "valence"
    )
