"""Streaming retention monitor and current-profile table over the snapshot feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.operators.alerts import alert_columns, alert_gate, payload_json, post
from churnlens.operators.profiles import latest_profiles
from churnlens.sources.tables import SCHEMAS
from churnlens.streaming.common import (
    batch_path,
    feed_stream,
    on_time_rows,
    pack_batches,
    read_batches,
    run_available,
    save_state,
    watermark_delay,
    write_batch,
)

DAY_US = 86_400_000_000
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("as_of", T.TimestampType()),
        T.StructField("company", T.StringType()),
        T.StructField("mrr", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("momentum", T.DoubleType()),
    ]
)
DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("as_of", T.TimestampType()),
        T.StructField("payload", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
    ]
)


def alert_stream(spark: SparkSession, feed_dir: str, out_dir: str, delay_us: int = DAY_US, sender=None) -> DataFrame:
    """Alert once per (customer_id, as_of) for snapshots that are not late.

    ``out_dir`` holds the checkpoint, the lateness state and the alerts (one folder per
    micro-batch). Runs over what the feed holds now and returns all alerts so far. With a
    ``sender``, each micro-batch posts its stored alerts and logs every delivery (see
    :func:`alert_deliveries`). A batch that is replayed after a stop posts again under the same
    keys, which name customer and snapshot, and replaces its part of the log.
    """
    alerts_root = os.path.join(out_dir, "alerts")
    log_root = os.path.join(out_dir, "deliveries")
    state_root = os.path.join(out_dir, "state")
    stream = (
        feed_stream(spark, feed_dir, SCHEMAS["profile_snapshots"])
        .withWatermark("as_of", watermark_delay(delay_us))
        .dropDuplicatesWithinWatermark(["customer_id", "as_of"])
        .withColumn("_event_us", F.unix_micros("as_of"))
        .withColumn("_arrival_us", F.unix_micros("arrived_at"))
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        pack_batches(spark, alerts_root, batch_id, ALERT_SCHEMA)
        kept = on_time_rows(spark, batch, batch_id, "_event_us", "_arrival_us", delay_us, state_root)
        write_batch(alert_columns(alert_gate(kept), "as_of"), alerts_root, batch_id)
        save_state(batch, "_event_us", state_root, batch_id)
        batch.unpersist()
        if sender is not None:
            pack_batches(spark, log_root, batch_id, DELIVERY_SCHEMA)
            alerts = spark.read.schema(ALERT_SCHEMA).parquet(batch_path(alerts_root, batch_id))
            key = F.sha2(F.concat_ws("/", "customer_id", F.unix_micros("as_of")), 256).alias("key")
            write_batch(post(alerts.select("customer_id", "as_of", payload_json().alias("payload"), key), sender), log_root, batch_id)

    run_available(stream.writeStream.foreachBatch(each_batch), os.path.join(out_dir, "checkpoint"))
    return read_batches(spark, alerts_root, ALERT_SCHEMA)


def alert_deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    """The delivery log of an :func:`alert_stream` with a sender: one row per alert, its last attempt."""
    log = read_batches(spark, os.path.join(out_dir, "deliveries"), DELIVERY_SCHEMA)
    return log.withColumnRenamed("key", "idempotency_key")


def latest_profile_stream(spark: SparkSession, feed_dir: str, out_dir: str) -> DataFrame:
    """Keep the current-profile table up to date from the feed; late snapshots merge too.

    Each micro-batch writes only the newest snapshot of each customer it brought; readers take
    the newest (greatest as_of) over all batches, which are packed as they pile up. A replayed
    batch rewrites its own rows, so restarts neither lose nor double-apply any.
    """
    changes = os.path.join(out_dir, "current")
    schema = SCHEMAS["profile_snapshots"]

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        pack_batches(spark, changes, batch_id, schema, latest_profiles)
        write_batch(latest_profiles(batch), changes, batch_id)

    stream = feed_stream(spark, feed_dir, schema)
    run_available(stream.writeStream.foreachBatch(each_batch), os.path.join(out_dir, "checkpoint"))
    return current_profiles(spark, changes)


def current_profiles(spark: SparkSession, changes: str) -> DataFrame:
    """The current-profile table that :func:`latest_profile_stream` keeps."""
    return latest_profiles(read_batches(spark, changes, SCHEMAS["profile_snapshots"]))
