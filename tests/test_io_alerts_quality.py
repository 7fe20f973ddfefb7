"""Sinks, alerts and delivery, validation, and the churn model."""

import json
import os
from collections import Counter

import pandas as pd

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.operators import alerts, quality
from churnlens.plans import jobs
from churnlens.plans.inputs import Inputs
from churnlens.sources.warehouse import Warehouse


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_is_lossless(spark, odd_dir):
    back = jobs.ticket_csv_round_trip(spark, odd_dir)
    assert _same(back, Inputs(spark, odd_dir).tickets)


def test_csv_rewrite_equals_sync(spark, data_dir):
    assert _same(jobs.csv_rewrite_in_place(spark, data_dir), jobs.sync_reviewed_scores(spark, data_dir))


def test_profiles_table_is_created_once(spark, data_dir):
    wh = Warehouse.for_run(spark)
    jobs.feature_profiles(spark, data_dir, warehouse=wh)
    with pytest.raises(Exception):
        jobs.feature_profiles(spark, data_dir, warehouse=wh)


def test_alert_gate_boundaries(spark):
    rows = [(1, "a", 9000, 60.0, 1.0, "Active"), (2, "b", 500, 60.1, None, "Active"),
            (3, "c", 501, 60.1, -5.0, "Churned"), (4, "d", 501, 87.5, None, None), (5, "e", None, 90.0, 0.0, "Active")]
    df = spark.createDataFrame(
        rows, "customer_id bigint, company_name string, mrr bigint, churn_probability double, "
              "login_momentum double, subscription_status string")
    got = sorted((r.customer_id, r.score) for r in alerts.risk_alerts(df).collect())
    assert got == [(3, 39), (4, 12)]
    assert [r.customer_id for r in alerts.risk_alerts(df, active_only=True).collect()] == []


def test_payloads_keep_nulls_and_key_order(spark):
    # Made-up alert rows for the test, one with a non-ASCII company name.
    df = spark.createDataFrame([(1, "Ünïcode 株式会社", 501, 12, None)],
                               "customer_id bigint, company string, mrr bigint, score bigint, momentum double")
    p = alerts.alert_payloads(df).first().payload
    assert list(json.loads(p).items()) == [("company", "Ünïcode 株式会社"), ("mrr", 501), ("score", 12), ("momentum", None)]


def test_delivery_logs_one_row_per_alert(spark, data_dir, tmp_path):
    # Defined here so executors receive the class by value; they cannot import test modules.
    class FileSender:
        """Writes each payload to a file instead of posting it (no port is opened)."""

        def __init__(self, folder):
            self.folder = folder

        def __call__(self, customer_id, payload, key):
            with open(os.path.join(self.folder, key), "w") as f:
                f.write(payload)
            return "sent", 200

    log = jobs.alert_delivery(spark, data_dir, sender=FileSender(str(tmp_path)))
    n = jobs.risk_alerts(spark, data_dir).count()
    assert log.count() == n == len(os.listdir(tmp_path))
    assert log.where(F.col("outcome") != "sent").count() == 0


def test_delivery_keys_repeat_within_a_run_only(spark):
    # Made-up payloads; the first customer has two equal alerts.
    payloads = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (None, "a")], "customer_id bigint, payload string")
    keys = [{r.key for r in alerts.with_delivery_keys(payloads, run).collect()} for run in ("r1", "r1", "r2")]
    assert len(keys[0]) == 4 and keys[0] == keys[1] and not keys[0] & keys[2]


def test_delivery_duplicates(spark):
    # Made-up logs: (row id, key). Attempt 1 is logged twice.
    sent = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (3, 7), (4, 8), (5, 9), (6, 9)], "attempt_id bigint, idempotency_key bigint")
    got = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, 8), (5, None), (6, 5)], "receipt_id bigint, idempotency_key bigint")
    rows = {tuple(r) for r in alerts.delivery_duplicates(sent, got).collect()}
    assert rows == {(7, 3, 2, 1), (8, 1, 2, 0), (9, 2, 0, 0), (5, 0, 1, 0)}


def test_nightly_run_can_be_repeated(spark, data_dir):
    warehouse = Warehouse.for_run(spark)
    send = lambda customer_id, payload, key: ("sent", 200)
    first = sorted(map(tuple, jobs.retention_nightly(spark, data_dir, warehouse, send).collect()), key=str)
    second = sorted(map(tuple, jobs.retention_nightly(spark, data_dir, warehouse, send).collect()), key=str)
    assert first and first == second
    assert warehouse.table("customer_feature_profiles").count() == jobs.profiles_frame(spark, data_dir).count()


def test_stopped_rewrite_keeps_the_table(spark):
    warehouse = Warehouse.for_run(spark)
    warehouse.replace(spark.range(5), "numbers")

    def fail(table):
        return table.where(F.raise_error(F.lit("stopped")).isNull())

    with pytest.raises(Exception, match="stopped"):
        warehouse.rewrite("numbers", fail)
    assert warehouse.table("numbers").count() == 5
    assert warehouse.rewrite("numbers", lambda t: t.where("id > 1")).count() == 3
    assert warehouse.rewrite("numbers", lambda t: t.where("id > 2")).count() == 2


def test_http_sender_reports_failure_without_listener():
    outcome, status = alerts.HttpSender("http://127.0.0.1:9/none", timeout_s=2)(1, "{}", "key")
    assert outcome == "failed" and status is None


def _usage_reasons_by_hand(usage, known):
    eng = usage["feature_engagement_score"]
    later = usage.duplicated(subset=["customer_id", "log_month"], keep="first")
    out = []
    for i, r in usage.iterrows():
        e = eng[i]
        if r.customer_id not in known:
            out.append("unknown_customer")
        elif later[i]:
            out.append("repeat")
        elif pd.isna(r.login_count):
            out.append("missing_logins")
        elif pd.isna(e):
            out.append("missing_engagement")
        elif r.login_count < 0 or e < 0 or e > 100:
            out.append("out_of_range")
        else:
            out.append(None)
    return out


def _ticket_reasons_by_hand(tickets, known):
    later = tickets.duplicated(subset=["ticket_id"], keep="first")
    out = []
    for i, r in tickets.iterrows():
        text = r.ticket_text
        if later[i]:
            out.append("repeat")
        elif pd.isna(r.customer_id):
            out.append("no_customer")
        elif r.customer_id not in known:
            out.append("unknown_customer")
        elif text is None or (isinstance(text, float) and pd.isna(text)) or text.strip() == "":
            out.append("no_text")
        else:
            out.append(None)
    return out


def _reason_counts(rows):
    return sorted(Counter(rows).items(), key=lambda kv: str(kv[0]))


def test_validation_reasons_match_rules_by_hand(spark, odd_dir):
    i = Inputs(spark, odd_dir)
    known = set(i.customers.select("customer_id").toPandas()["customer_id"].dropna())
    usage = i.usage.toPandas()
    u = quality.validate_usage(i.usage, i.customers)
    assert u.count() == len(usage)
    got = [(r.customer_id, r.log_month, r.reason) for r in u.collect()]
    want = list(zip(usage.customer_id, usage.log_month, _usage_reasons_by_hand(usage, known)))
    assert _reason_counts(got) == _reason_counts(want)

    tickets = i.tickets.toPandas()
    t = quality.validate_tickets(i.tickets, i.customers)
    assert t.count() == len(tickets)
    got = [(r.ticket_id, r.reason) for r in t.collect()]
    want = list(zip(tickets.ticket_id, _ticket_reasons_by_hand(tickets, known)))
    assert _reason_counts(got) == _reason_counts(want)


def test_churn_model_beats_chance_on_held_out_accounts(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = jobs.churn_model(spark, folder)
    held = scored.where(F.col("churned").isNotNull() & (F.col("customer_id") % 5 == 0)).select(
        F.col("churned").cast("double").alias("label"), F.col("probability").alias("rawPrediction"))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(held)
    assert auc >= 0.75
    assert scored.count() == Inputs(spark, folder).customers.count()
