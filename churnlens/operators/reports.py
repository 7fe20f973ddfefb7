"""Reporting operators: dashboard feeds, ticket audits, label cross-tabs and keyword counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import rules
from churnlens.functions.numeric import finish_mean, mean_aggs
from churnlens.functions.text import derived_category, label_normalize, label_recognized, phrase_override, strip_whitespace, tokens
from churnlens.operators import sentiment
from churnlens.operators.tickets import dedup_tickets, latest_reviews

SCORE_DIGITS = 4


def revenue_at_risk(profiles: DataFrame) -> DataFrame:
    """Customers and total MRR per (segment, risk group); churned accounts form their own group.

    Distinct accounts are taken per group first (an account with two profile rows in one
    group counts once), then summed; both steps are map-side combined aggregates.
    """
    group = F.when(F.col("subscription_status") == rules.CHURNED, F.lit(rules.CHURNED)).otherwise(
        F.col("risk_category")
    )
    accounts = profiles.select("segment", group.alias("risk_group"), "customer_id", "mrr").distinct()
    per_account = accounts.groupBy("segment", "risk_group", "customer_id").agg(F.max("mrr").alias("mrr"))
    return per_account.groupBy("segment", "risk_group").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("mrr").alias("total_mrr")
    )


def usage_decay_by_status(subscriptions: DataFrame, usage_months: DataFrame) -> DataFrame:
    """Mean logins and engagement per (subscription status, month), churned vs active."""
    statuses = subscriptions.select("customer_id", F.col("status").alias("subscription_status")).distinct()
    tagged = usage_months.join(statuses, "customer_id", "left")
    agg = tagged.groupBy("subscription_status", "log_month").agg(
        F.countDistinct("customer_id").alias("customers"),
        *mean_aggs("login_count", 0, "logins"),
        *mean_aggs("feature_engagement_score", 2, "eng"),
    )
    return agg.select(
        "subscription_status",
        "log_month",
        "customers",
        finish_mean("logins", 0).alias("avg_logins"),
        finish_mean("eng", 2).alias("avg_engagement"),
    )


def category_sentiment_summary(scored: DataFrame) -> DataFrame:
    agg = scored.groupBy("ticket_category", "sentiment_label").agg(
        F.count(F.lit(1)).alias("tickets"),
        *mean_aggs("sentiment_score", SCORE_DIGITS, "s"),
        F.count_if(F.col("priority") == rules.HIGH).alias("high_priority"),
    )
    return agg.select(
        "ticket_category", "sentiment_label", "tickets",
        finish_mean("s", SCORE_DIGITS).alias("avg_sentiment_score"), "high_priority",
    )


def monthly_sentiment_trend(synced: DataFrame) -> DataFrame:
    month = F.trunc(F.col("created_at"), "month").alias("created_month")
    agg = synced.groupBy("customer_id", month).agg(
        F.count(F.lit(1)).alias("tickets"), *mean_aggs("sentiment_score", SCORE_DIGITS, "s")
    )
    return agg.select(
        "customer_id", "created_month", "tickets", finish_mean("s", SCORE_DIGITS).alias("avg_sentiment_score")
    )


def ticket_keywords(scored: DataFrame, stop_words: DataFrame, k: int = 20) -> DataFrame:
    """Top-k tokens per sentiment label by number of tickets, stop words removed.

    A token counts once per ticket (``array_distinct``); stop words leave by an anti join;
    counts are map-side combined, and only the small (label, token) count table is ranked.
    """
    toks = scored.select(
        "sentiment_label", F.explode(F.array_distinct(tokens(F.lower(F.col("ticket_text"))))).alias("token")
    )
    stops = stop_words.select(F.col("word").alias("token"))
    counts = toks.join(stops, "token", "left_anti").groupBy("sentiment_label", "token").agg(
        F.count(F.lit(1)).alias("tickets")
    )
    w = Window.partitionBy("sentiment_label").orderBy(F.col("tickets").desc(), F.col("token").asc())
    ranked = counts.withColumn("keyword_rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("keyword_rank") <= k).select("sentiment_label", "token", "tickets", "keyword_rank")


def approx_health_quantiles(profiles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90 of health_score per segment (Greenwald-Khanna sketches).

    ``percentile_approx`` merges fixed-size sketches map-side, so a huge segment never
    gathers its rows in one task; relative rank error is about 1/accuracy.
    """
    rows = profiles.where(F.col("health_score").isNotNull())
    q = F.percentile_approx("health_score", [0.5, 0.9], accuracy)
    agg = rows.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"), q.alias("_q"))
    return agg.select("segment", "customers", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_ticket_text_cardinality(tickets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct texts (case and padding ignored) per filed category.

    HyperLogLog++ sketches (``approx_count_distinct``) merge map-side; rsd 1% keeps the
    estimate well within 5%.
    """
    norm = F.lower(strip_whitespace(F.col("ticket_text")))
    return tickets.groupBy("ticket_category").agg(
        F.count(F.lit(1)).alias("row_count"), F.approx_count_distinct(norm, rsd).alias("distinct_texts")
    )


def ticket_dedup_audit(tickets: DataFrame) -> DataFrame:
    """Per customer: stored rows, double exports, rows kept and removed by text dedup."""
    stored = tickets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct("ticket_id").alias("_ids")
    )
    kept = dedup_tickets(tickets).groupBy("customer_id").agg(F.count(F.lit(1)).alias("kept"))
    joined = stored.join(kept, stored["customer_id"].eqNullSafe(kept["customer_id"]), "left").drop(kept["customer_id"])
    return joined.select(
        "customer_id",
        "row_count",
        (F.col("row_count") - F.col("_ids")).alias("exported_twice"),
        "kept",
        (F.col("row_count") - F.col("kept")).alias("removed"),
    )


def review_label_normalize(reviews: DataFrame) -> DataFrame:
    norm = label_normalize(F.col("reviewed_label"))
    return reviews.select(
        "review_id", "ticket_id", "reviewed_label", norm.alias("normalized_label"),
        label_recognized(norm).alias("recognized"),
    )


def ticket_category(tickets: DataFrame) -> DataFrame:
    one = tickets.dropDuplicates(["ticket_id"])
    return one.select(
        "ticket_id", F.col("ticket_category").alias("filed_category"),
        derived_category(F.col("ticket_text")).alias("derived_category"),
    )


def sentiment_labels(scored_once: DataFrame) -> DataFrame:
    s = F.col("sentiment_score")
    return scored_once.select(
        "ticket_id", "sentiment_score",
        rules.sentiment_label_v1(s).alias("label_v1"), rules.sentiment_label_v2(s).alias("label_v2"),
    )


def ticket_priorities(scored_once: DataFrame) -> DataFrame:
    s = F.col("sentiment_score")
    return scored_once.select(
        "ticket_id",
        "priority",
        rules.priority_from_score(s, F.col("priority")).alias("priority_v1"),
        rules.priority_from_label(rules.sentiment_label_v2(s)).alias("priority_v2"),
    )


def review_agreement(scored_v1: DataFrame, reviews: DataFrame) -> DataFrame:
    """Machine label x normalized reviewed label, with how many scores the sync changes.

    The sync is row-local given a ticket's latest review, so the synced score is computed
    beside the machine score on the same rows; no second pass over the tickets.
    """
    latest = latest_reviews(reviews).select(
        "ticket_id", label_normalize(F.col("reviewed_label")).alias("reviewed_label")
    )
    paired = scored_v1.join(latest, "ticket_id", "inner")
    synced = rules.synced_score(F.col("reviewed_label"), F.col("sentiment_score"))
    changed = F.count_if(~F.col("sentiment_score").eqNullSafe(synced))
    return paired.groupBy(F.col("sentiment_label").alias("machine_label"), "reviewed_label").agg(
        F.count(F.lit(1)).alias("row_count"), changed.alias("changed_score")
    )


def scorer_disagreement(kept: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Deduplicated tickets whose v1 and v2 labels differ, with both scores.

    Both scorers keep the same (customer_id, ticket_text) rows, so the same deduplicated rows
    get both scores at once, and each text is cut into tokens once for both lexicons.
    """
    v1, v2 = (sentiment.lexicon_override(lexicon, p) for p in (sentiment.PRESET_V1, sentiment.PRESET_V2))
    both = sentiment.with_scores(kept.select("customer_id", "ticket_text"), "ticket_text", {"score_v1": v1, "_raw": v2})
    both = both.withColumn("score_v2", phrase_override(F.col("ticket_text"), F.col("_raw"))).select(
        "customer_id", "ticket_text", "score_v1", "score_v2",
        rules.sentiment_label_v1(F.col("score_v1")).alias("label_v1"), rules.sentiment_label_v2(F.col("score_v2")).alias("label_v2"),
    )
    return both.where(~F.col("label_v1").eqNullSafe(F.col("label_v2")))
