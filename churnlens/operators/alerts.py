"""Retention alerts: the alert gate, JSON payloads and webhook delivery.

Alerts are a table; delivery is a separate, explicit action. Delivery runs on executors in
``mapInPandas`` (one POST per alert, bounded by a timeout) and returns one log row per
alert. Spark may retry a task, so delivery is at-least-once; every request carries an
idempotency key derived from the alert so the receiver can drop repeats.
"""

from __future__ import annotations

import sys
import urllib.error
import urllib.request
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions import rules

# Senders and the delivery function travel to executors by value, so delivery works
# whether or not the package is installed on the workers' Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALERT_PROBABILITY_ABOVE = 60.0
ALERT_SCORE_BELOW = 40.0
ALERT_MRR_ABOVE = 500

ALERT_COLUMNS = ["customer_id", "company", "mrr", "score", "momentum"]


def alert_candidates(profiles: DataFrame) -> DataFrame:
    """Profiles with churn_probability above 60, whatever their revenue or status."""
    return profiles.where(F.col("churn_probability") > ALERT_PROBABILITY_ABOVE).select(
        "customer_id", "company_name", "mrr", "churn_probability", "login_momentum"
    )


def alert_gate(rows: DataFrame, probability: str = "churn_probability") -> DataFrame:
    """Rows passing the probability, score and revenue tests (NULLs fail)."""
    p = F.col(probability)
    return rows.where(
        (p > ALERT_PROBABILITY_ABOVE)
        & ((F.lit(100.0) - p) < ALERT_SCORE_BELOW)
        & (F.col("mrr") > ALERT_MRR_ABOVE)
    )


def alert_columns(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.select(
        "customer_id",
        *keys,
        F.col("company_name").alias("company"),
        "mrr",
        rules.alert_score(F.col("churn_probability")).alias("score"),
        F.col("login_momentum").alias("momentum"),
    )


def risk_alerts(profiles: DataFrame, active_only: bool = False) -> DataFrame:
    """One alert per gated profile row; churned accounts are kept unless ``active_only``."""
    gated = alert_gate(profiles)
    if active_only:
        gated = gated.where(F.col("subscription_status") == rules.ACTIVE)
    return alert_columns(gated)


def alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Accounts with an alert in either of two runs: both scores and whether it is new, kept or cleared."""
    once = lambda alerts, name: alerts.groupBy("customer_id").agg(F.min("score").alias(name))
    both = once(before, "score_before").join(once(after, "score_after"), "customer_id", "full")
    change = F.when(F.col("score_before").isNull(), "new").when(F.col("score_after").isNull(), "cleared").otherwise("kept")
    return both.withColumn("change", change)


def payload_json() -> F.Column:
    """JSON object {company, mrr, score, momentum}; NULLs are written as JSON null."""
    body = F.struct("company", "mrr", "score", "momentum")
    return F.to_json(body, {"ignoreNullFields": "false"})


def alert_payloads(alerts: DataFrame) -> DataFrame:
    return alerts.select("customer_id", payload_json().alias("payload"))


@dataclass(frozen=True)
class HttpSender:
    """POSTs a JSON body; returns (outcome, http_status). Picklable, runs on executors."""

    url: str
    timeout_s: float = 5.0

    def __call__(self, customer_id: int, payload: str, key: str) -> tuple[str, int | None]:
        req = urllib.request.Request(
            self.url,
            data=payload.encode("utf-8"),
            method="POST",
            headers={"Content-Type": "application/json", "Idempotency-Key": key},
        )
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                status = int(resp.status)
        except urllib.error.HTTPError as err:
            return "failed", int(err.code)
        except Exception:
            return "failed", None
        return ("sent" if 200 <= status < 300 else "failed"), status


def with_delivery_keys(payloads: DataFrame, run_id: str) -> DataFrame:
    """Add ``key``, which names one alert of one run.

    A retried task repeats its keys; another run, or an equal second alert of the same
    customer, gets new ones.
    """
    same = Window.partitionBy("customer_id", "payload").orderBy(F.lit(0))
    parts = F.to_json(F.struct(F.lit(run_id).alias("run"), "customer_id", "payload", F.row_number().over(same).alias("n")))
    return payloads.withColumn("key", F.sha2(parts, 256))


def delivery_duplicates(attempts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per idempotency key: attempts, receipts, and the duplicates that retries can have caused.

    Copies of a log row count once. A retry adds at most one duplicate, so there are one fewer
    than attempts or receipts, whichever is less. Rows without a key are left out.
    """

    def per_key(log: DataFrame, row_id: str, name: str) -> DataFrame:
        keyed = log.where(F.col("idempotency_key").isNotNull()).dropDuplicates([row_id])
        return keyed.groupBy("idempotency_key").agg(F.count("*").alias(name))

    both = per_key(attempts, "attempt_id", "attempts").join(per_key(receipts, "receipt_id", "receipts"), "idempotency_key", "full")
    both = both.fillna(0, ["attempts", "receipts"])
    return both.withColumn("retry_duplicates", F.greatest(F.least("attempts", "receipts") - 1, F.lit(0)).cast("long"))


def deliver(payloads: DataFrame, sender, max_senders: int = 8, run_id: str | None = None) -> DataFrame:
    """Send every payload once under keys of this run; one log row per alert."""
    return post(with_delivery_keys(payloads, run_id or uuid.uuid4().hex), sender, max_senders).drop("key")


def post(keyed: DataFrame, sender, max_senders: int = 8) -> DataFrame:
    """Call ``sender(customer_id, payload, key)`` for each row; adds ``outcome`` and ``http_status``.

    ``max_senders`` caps the concurrent sending tasks (and so connections to the hook);
    only the alert rows are redistributed for it.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            outcomes, statuses = [], []
            for cid, body, key in zip(pdf["customer_id"], pdf["payload"], pdf["key"]):
                outcome, status = sender(None if pd.isna(cid) else int(cid), body, key)
                outcomes.append(outcome)
                statuses.append(status)
            yield pdf.assign(outcome=outcomes, http_status=pd.array(statuses, dtype="Int32"))

    schema = T.StructType([*keyed.schema.fields, T.StructField("outcome", T.StringType()), T.StructField("http_status", T.IntegerType())])
    return keyed.repartition(max_senders).mapInPandas(send, schema)
