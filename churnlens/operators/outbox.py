"""Alert delivery that survives a failing endpoint: every post is logged, and only unconfirmed alerts are posted again.

The log is a warehouse table with one row per post. An alert is confirmed once a post of it was answered
with a 2xx status. Its idempotency key is the same in every run, so a receiver can drop what it already
has. Alerts go out in portions whose outcomes are logged before the next one starts: a run that is
stopped loses at most the outcomes of one portion, and the next run posts those alerts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.operators.alerts import post
from churnlens.sources.warehouse import Warehouse

POSTS_TABLE = "alert_posts"
POSTS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("payload", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("attempt", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
    ]
)
#: Alerts whose outcomes are logged together.
PORTION = 10_000


class Outbox:
    """Alerts of one ``campaign``, such as a month, that are posted until they are confirmed.

    The same alert in another campaign is a new one. One run at a time may deliver a campaign.
    """

    def __init__(self, warehouse: Warehouse, campaign: str, portion: int = PORTION):
        self.warehouse, self.campaign, self.portion = warehouse, campaign, portion

    def keyed(self, payloads: DataFrame) -> DataFrame:
        """Distinct alerts (``customer_id``, ``payload``) with their idempotency keys."""
        parts = F.to_json(F.struct(F.lit(self.campaign).alias("campaign"), "customer_id", "payload"))
        return payloads.select("customer_id", "payload").distinct().withColumn("key", F.sha2(parts, 256))

    def posts(self) -> DataFrame:
        """The log: one row for each recorded post, ``attempt`` counting from 1 within an alert."""
        spark = self.warehouse.spark
        if not spark.catalog.tableExists(self.warehouse.name(POSTS_TABLE)):
            return spark.createDataFrame([], POSTS)
        return self.warehouse.table(POSTS_TABLE)

    def pending(self, payloads: DataFrame) -> DataFrame:
        """Unconfirmed alerts with the number of their next attempt."""
        known = self.posts().groupBy("key").agg(F.max("attempt").alias("posted"), F.bool_or(F.col("outcome") == "sent").alias("confirmed"))
        alerts = self.keyed(payloads).join(known, "key", "left").where(~F.coalesce("confirmed", F.lit(False)))
        return alerts.select("customer_id", "payload", "key", (F.coalesce("posted", F.lit(0)) + 1).cast("long").alias("attempt"))

    def deliver(self, payloads: DataFrame, sender, max_senders: int = 8) -> int:
        """Post each unconfirmed alert once and log the outcomes; returns how many alerts were due."""
        due = self.warehouse.replace(self.pending(payloads), "alerts_due")
        count = due.count()
        portions = -(-count // self.portion)
        for k in range(portions):
            portion = due.where(F.pmod(F.xxhash64("key"), F.lit(portions)) == k)
            self.warehouse.append(post(portion, sender, max_senders), POSTS_TABLE)
        return count

    def outcomes(self, payloads: DataFrame) -> DataFrame:
        """Per alert: ``posts``, and the http status of its first and last one (null without an answer)."""
        status = lambda pick: pick("http_status", "attempt")
        log = self.posts().groupBy("key").agg(
            F.count("*").alias("posts"), status(F.min_by).alias("first_status"), status(F.max_by).alias("last_status")
        )
        alerts = self.keyed(payloads).join(log, "key", "left")
        return alerts.select("customer_id", F.coalesce("posts", F.lit(0)).alias("posts"), "first_status", "last_status")
