"""Text helpers built from Spark's regex and array functions.

Tokenisation is shared by the scorer and keyword counts: of each run without white space, a
token is what lies between its first and its last letter or digit, if that is two characters
or more. Letters, digits, white space and case are the Unicode ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, the same set Python's str.split() splits on.
WHITESPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r\\x1C\\x1D\\x1E\\x1F\\x20\\x85\\xA0\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
TOKEN = "[\\p{L}\\p{N}][^ ]*[\\p{L}\\p{N}]"  # in text whose only white space is the blank
EDGE_WHITESPACE = f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"


def tokens(text: Column) -> Column:
    """Kept tokens of ``text`` in order (empty array for NULL text).

    All white space becomes blanks first: Java tests a class of two dozen characters over ten times slower than one.
    """
    return F.regexp_extract_all(blanks_only(text), F.lit(TOKEN), F.lit(0))


def blanks_only(text: Column) -> Column:
    """``text`` with a blank in place of each white-space character (empty for NULL).

    Printable ASCII needs no change, and testing for it is far cheaper than replacing characters one by one.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(text.rlike("[^ -~]"), F.translate(text, WHITESPACE, " " * len(WHITESPACE))).otherwise(text)


def strip_whitespace(s: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces included)."""
    return F.regexp_replace(s, EDGE_WHITESPACE, "")


def count_char(text: Column, ch: str) -> Column:
    """Occurrences of the single character ``ch`` in ``text`` (0 for NULL)."""
    t = F.coalesce(text, F.lit(""))
    return F.when(t.contains(ch), F.length(t) - F.length(F.replace(t, F.lit(ch), F.lit("")))).otherwise(0)


def label_normalize(label: Column) -> Column:
    """Strip white space, upper-case the first character and lower-case the rest.

    NULL stays NULL; a blank label becomes the empty string. Idempotent.
    """
    s = strip_whitespace(label)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


RECOGNIZED_LABELS = ("Negative", "Positive", "Neutral")


def label_recognized(normalized: Column) -> Column:
    """True when a normalized label is one of the three sentiment labels; false for NULL."""
    return F.coalesce(normalized.isin(*RECOGNIZED_LABELS), F.lit(False))


def derived_category(text: Column) -> Column:
    """``Technical`` when the text holds ``API`` (exact case) or ``integration`` (any case)."""
    t = F.coalesce(text, F.lit(""))
    technical = t.contains("API") | F.lower(t).contains("integration")
    return F.when(technical, F.lit("Technical")).otherwise(F.lit("Account"))


# Phrase rules of the v2 scorer: substrings of the lower-cased text.
NEGATIVE_PHRASES = ("pricing", "costing us")
NEGATIVE_PHRASE_CAP = -0.6
NEUTRAL_PHRASES = ("question", "limit")


def phrase_override(text: Column, score: Column) -> Column:
    """Pricing complaints are capped at -0.6; questions and limits become 0.0.

    NULL text scores 0.0. ``least`` would skip a NULL score, so the cap is a CASE.
    """
    t = F.lower(text)
    negative = F.lit(False)
    for p in NEGATIVE_PHRASES:
        negative = negative | t.contains(p)
    neutral = F.lit(False)
    for p in NEUTRAL_PHRASES:
        neutral = neutral | t.contains(p)
    capped = F.when(score > NEGATIVE_PHRASE_CAP, F.lit(NEGATIVE_PHRASE_CAP)).otherwise(score)
    return (
        F.when(text.isNull(), F.lit(0.0))
        .when(negative, capped)
        .when(neutral, F.lit(0.0))
        .otherwise(score)
    )
