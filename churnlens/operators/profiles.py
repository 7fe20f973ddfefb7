"""Profile snapshot feed operators: current profile per customer, risk matrix and alerts.

Snapshots sharing (customer_id, as_of) are identical copies. The current profile is the
snapshot with the greatest as_of: ``max(struct(as_of, ...))`` per customer, a map-side
combined aggregate that is order independent and idempotent, so merging the same rows
again, or in another order, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import rules
from churnlens.operators.alerts import alert_columns, alert_gate

SNAPSHOT_COLUMNS = [
    "customer_id",
    "as_of",
    "arrived_at",
    "company_name",
    "mrr",
    "subscription_status",
    "churn_probability",
    "login_momentum",
]


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.dropDuplicates(["customer_id", "as_of"])


def latest_profiles(snapshots: DataFrame) -> DataFrame:
    """One row per customer_id: all columns of its snapshot with the greatest as_of."""
    rest = [c for c in SNAPSHOT_COLUMNS if c != "customer_id"]
    newest = snapshots.groupBy("customer_id").agg(F.max(F.struct(*rest)).alias("s"))
    return newest.select("customer_id", *[F.col(f"s.{c}").alias(c) for c in rest])


def snapshot_risk_matrix(snapshots: DataFrame) -> DataFrame:
    snaps = distinct_snapshots(snapshots)
    cls = rules.mrr_class(F.col("mrr"))
    return snaps.select(
        "customer_id",
        "as_of",
        "churn_probability",
        cls.alias("mrr_class"),
        rules.risk_matrix(F.col("subscription_status"), F.col("churn_probability"), cls).alias("risk_category"),
    )


def snapshot_alerts(snapshots: DataFrame) -> DataFrame:
    """The alert gate over every distinct snapshot, late arrivals included.

    Copies are identical, so the gate comes first and only alerts are shuffled to drop them.
    """
    return alert_columns(distinct_snapshots(alert_gate(snapshots)), "as_of")
