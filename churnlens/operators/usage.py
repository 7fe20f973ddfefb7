"""Usage operators: exact per-customer means and login momentum.

Copies of a (customer_id, log_month) row are removed by an aggregate that Spark combines
map-side, so even a row repeated across a large share of the table is reduced before it
is shuffled. Only the distinct months are then hash-partitioned by customer_id, and the
``lag`` window and the per-customer aggregate share that one partitioning. A customer
has at most one row per logged month, so no window partition grows beyond the number of
months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import rules
from churnlens.functions.numeric import finish_mean, mean_aggs

ENGAGEMENT_DIGITS = 2
LOGIN_DIGITS = 0


def distinct_months(usage: DataFrame) -> DataFrame:
    """One row per (customer_id, log_month); rows sharing both are identical copies."""
    return usage.groupBy("customer_id", "log_month").agg(
        F.max("login_count").alias("login_count"),
        F.max("feature_engagement_score").alias("feature_engagement_score"),
    )


def monthly_momentum(usage: DataFrame) -> DataFrame:
    """Every (customer_id, log_month) with the previous row's logins and the percent change."""
    months = distinct_months(usage)
    w = Window.partitionBy("customer_id").orderBy("log_month")
    with_prev = months.withColumn("prev_logins", F.lag("login_count").over(w))
    return with_prev.withColumn(
        "login_momentum", rules.momentum(F.col("login_count"), F.col("prev_logins"))
    )


def usage_features(usage: DataFrame) -> DataFrame:
    """Per customer: avg_logins, avg_engagement, months, and the latest month's momentum."""
    monthly = monthly_momentum(usage)
    latest = F.max_by(F.struct("log_month", "login_momentum"), F.col("log_month")).alias("_latest")
    agg = monthly.groupBy("customer_id").agg(
        *mean_aggs("login_count", LOGIN_DIGITS, "logins"),
        *mean_aggs("feature_engagement_score", ENGAGEMENT_DIGITS, "eng"),
        F.count(F.lit(1)).alias("months"),
        latest,
    )
    return agg.select(
        "customer_id",
        finish_mean("logins", LOGIN_DIGITS).alias("avg_logins"),
        finish_mean("eng", ENGAGEMENT_DIGITS).alias("avg_engagement"),
        "months",
        F.col("_latest.log_month").alias("latest_month"),
        F.col("_latest.login_momentum").alias("login_momentum"),
    )


def usage_summary(usage: DataFrame) -> DataFrame:
    return usage_features(usage).select("customer_id", "avg_logins", "avg_engagement", "months")


def latest_login_momentum(usage: DataFrame) -> DataFrame:
    return usage_features(usage).select(
        "customer_id", F.col("latest_month").alias("log_month"), "login_momentum"
    )
