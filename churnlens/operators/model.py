"""Churn classifier on account, usage and ticket features (Spark ML, distributed training).

The label is whether an account's subscription rows include ``Churned``; subscriptions
and profile snapshots never feed the features. Accounts whose id is a multiple of 5 are
held out of training, so their scores measure the model on unseen accounts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.customers import sentiment_summary
from churnlens.operators.usage import monthly_momentum

HOLDOUT_MODULUS = 5
FEATURES = [
    "mrr",
    "is_enterprise",
    "is_mid_market",
    "avg_logins",
    "avg_engagement",
    "months",
    "first_month",
    "latest_month",
    "latest_logins",
    "login_momentum",
    "avg_sentiment_score",
    "ticket_volume",
]


def churn_labels(subscriptions: DataFrame) -> DataFrame:
    """churned: true with any Churned row, false with only other non-NULL statuses."""
    status = F.col("status")
    agg = subscriptions.groupBy("customer_id").agg(
        F.max((status == "Churned").cast("int")).alias("_c"), F.count(status).alias("_n")
    )
    return agg.select(
        "customer_id", F.when(F.col("_c") == 1, F.lit(True)).when(F.col("_n") > 0, F.lit(False)).alias("churned")
    )


def account_features(customers: DataFrame, usage: DataFrame, synced: DataFrame) -> DataFrame:
    monthly = monthly_momentum(usage)
    u = monthly.groupBy("customer_id").agg(
        F.avg("login_count").alias("avg_logins"),
        F.avg("feature_engagement_score").alias("avg_engagement"),
        F.count(F.lit(1)).alias("months"),
        F.min("log_month").alias("first_month"),
        F.max("log_month").alias("latest_month"),
        F.max_by("login_count", "log_month").alias("latest_logins"),
        F.max_by("login_momentum", "log_month").alias("login_momentum"),
    )
    seg = F.lower(F.trim(F.col("segment")))
    base = customers.select(
        "customer_id",
        F.col("mrr").cast("double").alias("mrr"),
        (seg == "enterprise").cast("double").alias("is_enterprise"),
        F.regexp_replace(seg, "[^a-z]", "").eqNullSafe("midmarket").cast("double").alias("is_mid_market"),
    )
    feats = base.join(u, "customer_id", "left").join(sentiment_summary(synced), "customer_id", "left")
    # Missing values get a sentinel outside each feature's range; trees split them apart.
    return feats.select(
        "customer_id", *[F.coalesce(F.col(c).cast("double"), F.lit(-999.0)).alias(c) for c in FEATURES]
    )


def labelled_features(customers: DataFrame, subscriptions: DataFrame, usage: DataFrame, synced: DataFrame) -> DataFrame:
    return account_features(customers, usage, synced).join(churn_labels(subscriptions), "customer_id", "left")


def churn_model(data: DataFrame) -> DataFrame:
    """Fit on the labelled, non-held-out accounts of ``data``; score every account.

    Training reads the features many times: pass a stored table of ``labelled_features``.
    """
    train = data.where(F.col("churned").isNotNull() & (F.col("customer_id") % HOLDOUT_MODULUS != 0)).withColumn(
        "label", F.col("churned").cast("double")
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, seed=7),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(data)
    return scored.select(
        "customer_id", "churned", vector_to_array("probability")[1].alias("probability")
    )
