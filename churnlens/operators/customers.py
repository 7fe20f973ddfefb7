"""Per-customer tables: sentiment summary, master tables, feature profiles, health scores.

Every fact is aggregated to one row per customer before it meets the accounts: joining raw
facts would multiply ticket counts, and per-customer aggregates are small, evenly keyed and
already hash-partitioned by customer_id, so the left joins reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import rules
from churnlens.functions.numeric import finish_mean, mean_aggs, r1
from churnlens.operators.usage import usage_features

SCORE_DIGITS = 4


def sentiment_summary(synced: DataFrame) -> DataFrame:
    """avg_sentiment_score (exact mean of four-decimal scores) and ticket_volume per customer."""
    agg = synced.groupBy("customer_id").agg(
        *mean_aggs("sentiment_score", SCORE_DIGITS, "sent"),
        F.count("ticket_id").alias("ticket_volume"),
    )
    return agg.select(
        "customer_id",
        finish_mean("sent", SCORE_DIGITS).alias("avg_sentiment_score"),
        "ticket_volume",
    )


def churn_probabilities(summary: DataFrame) -> DataFrame:
    return summary.select(
        "customer_id",
        "avg_sentiment_score",
        rules.churn_probability(F.col("avg_sentiment_score")).alias("churn_probability"),
    )


def account_base(
    customers: DataFrame, subscriptions: DataFrame, usage: DataFrame, synced: DataFrame
) -> DataFrame:
    """Accounts x distinct subscription rows, with usage and sentiment features.

    Unknown accounts in the facts are dropped by the left joins; the NULL-customer ticket
    group never matches.
    """
    subs = subscriptions.distinct().select("customer_id", F.col("status").alias("subscription_status"))
    feats = usage_features(usage)
    sent = sentiment_summary(synced)
    return (
        customers.select("customer_id", "company_name", "segment", "mrr")
        .join(subs, "customer_id", "left")
        .join(feats, "customer_id", "left")
        .join(sent, "customer_id", "left")
    )


BASE_COLUMNS = [
    "customer_id",
    "company_name",
    "segment",
    "mrr",
    "subscription_status",
    "avg_logins",
    "avg_engagement",
    "avg_sentiment_score",
    "ticket_volume",
]


def master_table_v1(base: DataFrame) -> DataFrame:
    risk = rules.risk_joint(F.col("avg_sentiment_score"), F.col("avg_logins"))
    return base.select(*BASE_COLUMNS, risk.alias("risk_category"))


def master_table_v2(base: DataFrame) -> DataFrame:
    risk = rules.risk_threshold(F.col("avg_sentiment_score"), F.col("avg_logins"))
    health = rules.health_score_master(F.col("avg_engagement"), F.col("avg_sentiment_score"))
    return base.select(*BASE_COLUMNS, risk.alias("risk_category"), health.alias("health_score"))


def feature_profiles(base: DataFrame) -> DataFrame:
    prob = rules.churn_probability(F.col("avg_sentiment_score"))
    eng = r1(F.col("avg_engagement"))
    with_cols = (
        base.withColumn("churn_probability", prob)
        .withColumn("mrr_class", rules.mrr_class(F.col("mrr")))
        .withColumn("engagement", eng)
    )
    return with_cols.select(
        "customer_id",
        "company_name",
        "segment",
        "mrr",
        "subscription_status",
        "churn_probability",
        "mrr_class",
        "engagement",
        "login_momentum",
        rules.health_score_profile(F.col("engagement"), F.col("churn_probability")).alias("health_score"),
        rules.risk_matrix(
            F.col("subscription_status"), F.col("churn_probability"), F.col("mrr_class")
        ).alias("risk_category"),
    )


def export_health(engagement: F.Column, sentiment: F.Column) -> F.Column:
    """Health score of the exported master table: profile formula on unrounded inputs."""
    return rules.health_score_profile(engagement, rules.raw_churn_probability(sentiment))


def master_export(base: DataFrame) -> DataFrame:
    prob = rules.churn_probability(F.col("avg_sentiment_score"))
    mrr_cls = rules.mrr_class(F.col("mrr"))
    return base.select(
        "customer_id",
        "company_name",
        "segment",
        F.col("mrr").cast("double").alias("mrr"),
        mrr_cls.alias("mrr_class"),
        "subscription_status",
        r1(F.col("avg_logins")).alias("avg_logins"),
        r1(F.col("avg_engagement")).alias("avg_engagement"),
        r1(F.col("avg_sentiment_score")).alias("avg_sentiment_score"),
        prob.alias("churn_probability"),
        export_health(F.col("avg_engagement"), F.col("avg_sentiment_score")).alias("health_score"),
        rules.risk_matrix(F.col("subscription_status"), prob, mrr_cls).alias("risk_category"),
    )


def account_scores(customers: DataFrame, usage: DataFrame, synced: DataFrame) -> DataFrame:
    """One row per account with the unrounded means (no subscriptions involved)."""
    feats = usage_features(usage)
    sent = sentiment_summary(synced)
    return (
        customers.select("customer_id")
        .join(feats, "customer_id", "left")
        .join(sent, "customer_id", "left")
    )


def health_scores(scores: DataFrame) -> DataFrame:
    """The three health score definitions side by side."""
    eng_r = r1(F.col("avg_engagement"))
    prob = rules.churn_probability(F.col("avg_sentiment_score"))
    return scores.select(
        "customer_id",
        eng_r.alias("engagement"),
        prob.alias("churn_probability"),
        rules.health_score_master(F.col("avg_engagement"), F.col("avg_sentiment_score")).alias("health_master"),
        rules.health_score_profile(eng_r, prob).alias("health_profile"),
        export_health(F.col("avg_engagement"), F.col("avg_sentiment_score")).alias("health_export"),
    )
