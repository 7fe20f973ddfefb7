"""Business rules of the retention workload as Column expressions.

Thresholds are keyword parameters whose defaults are the project's values; in every rule
list the first match wins, and a comparison with NULL never holds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.functions.numeric import r1

POSITIVE, NEGATIVE, NEUTRAL = "Positive", "Negative", "Neutral"
HIGH, LOW = "High", "Low"
HIGH_RISK, MEDIUM_RISK, LOW_RISK = "High Risk", "Medium Risk", "Low Risk"
HIGH_MRR, MEDIUM_MRR, LOW_MRR = "High MRR", "Medium MRR", "Low MRR"
CHURNED, ACTIVE = "Churned", "Active"


def sentiment_label_v1(score: Column, positive_above=0.2, negative_below=-0.1) -> Column:
    """Strict bounds: > 0.2 Positive, < -0.1 Negative, else (NULL too) Neutral."""
    return (
        F.when(score > positive_above, F.lit(POSITIVE))
        .when(score < negative_below, F.lit(NEGATIVE))
        .otherwise(F.lit(NEUTRAL))
    )


def sentiment_label_v2(score: Column, positive_from=0.3, negative_to=-0.1) -> Column:
    """Inclusive bounds: >= 0.3 Positive, <= -0.1 Negative, else Neutral."""
    return (
        F.when(score >= positive_from, F.lit(POSITIVE))
        .when(score <= negative_to, F.lit(NEGATIVE))
        .otherwise(F.lit(NEUTRAL))
    )


def priority_from_score(score: Column, priority: Column, high_below=-0.3, low_from=-0.1) -> Column:
    """< -0.3 High, >= -0.1 Low; in between the stored priority stays, whatever it is."""
    return F.when(score < high_below, F.lit(HIGH)).when(score >= low_from, F.lit(LOW)).otherwise(priority)


def priority_from_label(label: Column) -> Column:
    """Negative label -> High, anything else -> Low."""
    return F.when(label == NEGATIVE, F.lit(HIGH)).otherwise(F.lit(LOW))


def synced_score(normalized_label: Column, score: Column, forced=0.75, margin=0.1) -> Column:
    """Force scores that contradict a reviewed label; other scores stay.

    Negative with score > -0.1 -> -0.75; Positive with score < 0.1 -> 0.75; Neutral -> 0.0.
    """
    return (
        F.when((normalized_label == NEGATIVE) & (score > -margin), F.lit(-forced))
        .when((normalized_label == POSITIVE) & (score < margin), F.lit(forced))
        .when(normalized_label == NEUTRAL, F.lit(0.0))
        .otherwise(score)
    )


def mrr_class(mrr: Column, high_from=5000, medium_from=1500) -> Column:
    """>= 5000 High MRR, >= 1500 Medium MRR, else (NULL too) Low MRR."""
    return (
        F.when(mrr >= high_from, F.lit(HIGH_MRR))
        .when(mrr >= medium_from, F.lit(MEDIUM_MRR))
        .otherwise(F.lit(LOW_MRR))
    )


def risk_joint(sentiment: Column, logins: Column, logins_below=5) -> Column:
    """Negative sentiment and few logins -> High; either one -> Medium; else Low."""
    neg = F.coalesce(sentiment < 0, F.lit(False))
    few = F.coalesce(logins < logins_below, F.lit(False))
    return (
        F.when(neg & few, F.lit(HIGH_RISK))
        .when(neg | few, F.lit(MEDIUM_RISK))
        .otherwise(F.lit(LOW_RISK))
    )


def risk_threshold(sentiment: Column, logins: Column, very_negative=-0.5, almost_none=2, few=5) -> Column:
    """<= -0.5 sentiment or < 2 logins -> High; < 0 or < 5 -> Medium; else Low."""
    return (
        F.when(sentiment <= very_negative, F.lit(HIGH_RISK))
        .when(logins < almost_none, F.lit(HIGH_RISK))
        .when((sentiment < 0) | (logins < few), F.lit(MEDIUM_RISK))
        .otherwise(F.lit(LOW_RISK))
    )


def risk_matrix(status: Column, probability: Column, mrr_cls: Column, high_from=75.0, medium_from=50.0) -> Column:
    """Churned -> NULL; probability by MRR class matrix; NULL probability -> Low Risk."""
    valuable = mrr_cls.isin(HIGH_MRR, MEDIUM_MRR)
    churned = F.coalesce(status == CHURNED, F.lit(False))
    return (
        F.when(churned, F.lit(None).cast("string"))
        .when((probability >= high_from) & valuable, F.lit(HIGH_RISK))
        .when((probability >= high_from) & (mrr_cls == LOW_MRR), F.lit(MEDIUM_RISK))
        .when((probability >= medium_from) & valuable, F.lit(MEDIUM_RISK))
        .otherwise(F.lit(LOW_RISK))
    )


def raw_churn_probability(sentiment: Column) -> Column:
    """((-s + 1) / 2) * 100 in doubles, unrounded."""
    return ((-sentiment.cast("double") + F.lit(1.0)) / F.lit(2.0)) * F.lit(100.0)


def churn_probability(sentiment: Column) -> Column:
    """Churn probability 0-100 from mean sentiment, one decimal."""
    return r1(raw_churn_probability(sentiment))


def health_score_master(engagement: Column, sentiment: Column) -> Column:
    """r1(engagement * 0.7 + sentiment * 3) on unrounded means; not clamped."""
    return r1(engagement.cast("double") * F.lit(0.7) + sentiment.cast("double") * F.lit(3.0))


def health_score_profile(engagement: Column, probability: Column) -> Column:
    """r1(engagement * 0.7 + (100 - probability) / 10 * 0.3), in this order."""
    e, p = engagement.cast("double"), probability.cast("double")
    return r1(e * F.lit(0.7) + (F.lit(100.0) - p) / F.lit(10.0) * F.lit(0.3))


def alert_score(probability: Column) -> Column:
    """100 - probability, truncated toward zero, as BIGINT."""
    return (F.lit(100.0) - probability.cast("double")).cast("long")


def momentum(current: Column, previous: Column) -> Column:
    """Percent change r1((current - previous) / previous * 100); NULL for 0 or NULL previous."""
    c, p = current.cast("double"), previous.cast("double")
    return r1(F.when(p != 0, (c - p) / p * F.lit(100.0)))
