"""Plain-Python statement of the scoring rules, used only to check the Spark scorer."""

from __future__ import annotations

import math
import re
from decimal import ROUND_HALF_UP, Decimal

WS = re.compile(r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0  -     　]+")


def _alnum(c: str) -> bool:
    import unicodedata

    cat = unicodedata.category(c)
    return cat.startswith("L") or cat.startswith("N")


def tokens(text):
    if text is None:
        return []
    out = []
    for p in WS.split(text):
        i, j = 0, len(p)
        while i < j and not _alnum(p[i]):
            i += 1
        while j > i and not _alnum(p[j - 1]):
            j -= 1
        t = p[i:j]
        if len(t) >= 2:
            out.append(t)
    return out


def _has_lower(t):
    import unicodedata

    return any(unicodedata.category(c) == "Ll" for c in t)


def _has_letter(t):
    import unicodedata

    return any(unicodedata.category(c).startswith("L") for c in t)


def round_half_away(x: float, digits: int) -> float:
    q = Decimal(1).scaleb(-digits)
    r = float(Decimal(x).quantize(q, rounding=ROUND_HALF_UP))
    return r + 0.0


def sgn(x):
    return 1.0 if x >= 0 else -1.0


def valences(text, lex):
    """[(pos, token, valence, contrast_factor)] for word tokens."""
    toks = tokens(text)
    lower_any = any(_has_lower(t) for t in toks)
    low = [t.lower() for t in toks]
    but = low.index("but") if "but" in low else None
    out = []
    steps = (0.293, 0.2783, 0.2637)
    for i, t in enumerate(toks):
        e = lex.get(t.lower())
        if e is None or e[0] != "word" or e[1] is None:
            continue
        v = e[1]
        if _has_letter(t) and not _has_lower(t) and lower_any:
            v = v + sgn(v) * 0.733
        for d in (1, 2, 3):
            if i - d < 0:
                continue
            pe = lex.get(toks[i - d].lower())
            kind = pe[0] if pe else None
            if kind == "booster":
                v = v + sgn(v) * steps[d - 1]
            elif kind == "dampener":
                v = v - sgn(v) * steps[d - 1]
            elif kind == "negator":
                v = v * -0.74
        f = 1.0
        if but is not None:
            f = 0.5 if i < but else (1.5 if i > but else 1.0)
        out.append((i, t, v, f))
    return out


def score(text, lex):
    if text is None:
        return 0.0
    s = 0.0
    for _, _, v, f in valences(text, lex):
        s = s + v * f
    if s != 0:
        ep = min(text.count("!"), 4) * 0.292
        q = text.count("?")
        qm = 0.96 if q > 3 else (q * 0.18 if q > 1 else 0.0)
        amp = ep + qm
        s = s + amp if s > 0 else s - amp
    return round_half_away(s / math.sqrt(s * s + 15.0), 4)
