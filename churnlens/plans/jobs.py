"""One job per question the retention workload answers.

Each job takes a SparkSession and the folder holding the input tables, and returns a
DataFrame. Jobs whose purpose includes storing a table write it to a ``Warehouse`` (a run
database under the shared folder unless one is given) and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions import rules
from churnlens.operators import alerts, assessment, customers, history, model, quality, reports, sentiment, sentiment_history, tickets, usage
from churnlens.operators.profiles import SNAPSHOT_COLUMNS, latest_profiles
from churnlens.operators.profiles import snapshot_alerts as _snapshot_alerts
from churnlens.operators.profiles import snapshot_risk_matrix as _snapshot_risk_matrix
from churnlens.plans.inputs import Inputs
from churnlens.sources import csv as csv_io
from churnlens.sources.keyed import KeyedTable
from churnlens.sources.tables import SCHEMAS, table_path
from churnlens.sources.warehouse import Warehouse, ingest, scratch_path

SCORED_TABLE = "fact_support_tickets_scored"
MASTER_TABLE = "master_customer_table"
PROFILES_TABLE = "customer_feature_profiles"
EXPORT_TABLE = "master_customer_export"
DELIVERY_LOG_TABLE = "alert_delivery_log"
CURRENT_PROFILES_TABLE = "current_customer_profiles"

ENDPOINT_CONF = "churnlens.alerts.endpoint"
DEFAULT_ENDPOINT = "http://127.0.0.1:5678/webhook/retention-alert"
TIMEOUT_CONF = "churnlens.alerts.timeoutSeconds"


def _wh(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    return warehouse or Warehouse.for_run(spark)


# --------------------------------------------------------------------------- text scoring


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    once = tickets.one_per_ticket(i.tickets.select("ticket_id", "customer_id", "ticket_text"))
    return sentiment.with_score(once, "ticket_text", i.lexicon).select("ticket_id", "customer_id", "sentiment_score")


def token_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    once = tickets.one_per_ticket(i.tickets.select("ticket_id", "ticket_text"))
    return sentiment.token_valences(once, ["ticket_id"], "ticket_text", i.lexicon)


def lexicon_override(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.lexicon_presets(Inputs(spark, data_dir).lexicon)


def phrase_override(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnlens.functions.text import phrase_override as rule

    i = Inputs(spark, data_dir)
    once = tickets.one_per_ticket(i.tickets.select("ticket_id", "ticket_text"))
    v2 = sentiment.lexicon_override(i.lexicon, sentiment.PRESET_V2)
    raw = sentiment.with_score(once, "ticket_text", v2, out="raw_score")
    return raw.select("ticket_id", "raw_score", rule(F.col("ticket_text"), F.col("raw_score")).alias("sentiment_score"))


def _scored_once(i: Inputs) -> DataFrame:
    once = tickets.one_per_ticket(i.tickets.select("ticket_id", "ticket_text", "priority"))
    return sentiment.with_score(once, "ticket_text", i.lexicon)


def sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sentiment_labels(_scored_once(Inputs(spark, data_dir)))


def ticket_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ticket_priorities(_scored_once(Inputs(spark, data_dir)))


def ticket_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return tickets.dedup_tickets(Inputs(spark, data_dir).tickets)


def score_tickets_v1(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Score, realign priority, label and dedup; replaces the scored ticket table."""
    i = Inputs(spark, data_dir)
    return _wh(spark, warehouse).replace(tickets.score_tickets(i.tickets, i.lexicon, "v1"), SCORED_TABLE)


def score_tickets_v2(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The v2 scorer (phrase rules, inclusive labels); replaces the scored ticket table."""
    i = Inputs(spark, data_dir)
    return _wh(spark, warehouse).replace(tickets.score_tickets(i.tickets, i.lexicon, "v2"), SCORED_TABLE)


def sync_reviewed_scores(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Score (v1) into the scored table, then rewrite it in place with reviewed labels."""
    i = Inputs(spark, data_dir)
    wh = _wh(spark, warehouse)
    wh.replace(tickets.score_tickets(i.tickets, i.lexicon, "v1"), SCORED_TABLE)
    return wh.rewrite(SCORED_TABLE, lambda df: tickets.sync_reviewed_scores(df, i.reviews), drop_previous=True)


def review_label_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.review_label_normalize(Inputs(spark, data_dir).reviews)


def review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return reports.review_agreement(tickets.score_tickets(i.tickets, i.lexicon, "v1"), i.reviews)


def scorer_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return reports.scorer_disagreement(tickets.dedup_tickets(i.tickets), i.lexicon)


def ticket_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ticket_category(Inputs(spark, data_dir).tickets)


def ticket_dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ticket_dedup_audit(Inputs(spark, data_dir).tickets)


def ticket_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return reports.ticket_keywords(tickets.score_tickets(i.tickets, i.lexicon, "v1"), i.stop_words)


def category_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return reports.category_sentiment_summary(tickets.score_tickets(i.tickets, i.lexicon, "v1"))


def monthly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return reports.monthly_sentiment_trend(tickets.synced_tickets(i.tickets, i.lexicon, i.reviews))


def approx_ticket_text_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_ticket_text_cardinality(Inputs(spark, data_dir).tickets)


# --------------------------------------------------------------------------- per customer


def usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.usage_summary(Inputs(spark, data_dir).usage)


def latest_login_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.latest_login_momentum(Inputs(spark, data_dir).usage)


def monthly_login_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    m = usage.monthly_momentum(Inputs(spark, data_dir).usage)
    return m.select("customer_id", "log_month", "login_count", "prev_logins", "login_momentum")


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return customers.sentiment_summary(tickets.synced_tickets(i.tickets, i.lexicon, i.reviews))


def churn_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    summary = customers.sentiment_summary(tickets.synced_tickets(i.tickets, i.lexicon, i.reviews))
    return customers.churn_probabilities(summary)


def mrr_class(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Inputs(spark, data_dir).customers
    return c.select("customer_id", "mrr", rules.mrr_class(F.col("mrr")).alias("mrr_class"))


def _base(i: Inputs) -> DataFrame:
    return customers.account_base(
        i.customers, i.subscriptions, i.usage, tickets.synced_tickets(i.tickets, i.lexicon, i.reviews)
    )


def master_table_v1(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return _wh(spark, warehouse).replace(customers.master_table_v1(_base(Inputs(spark, data_dir))), MASTER_TABLE)


def master_table_v2(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return _wh(spark, warehouse).replace(customers.master_table_v2(_base(Inputs(spark, data_dir))), MASTER_TABLE)


def feature_profiles(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Per-customer profiles; creates the profiles table and fails if it already exists."""
    return _wh(spark, warehouse).create(customers.feature_profiles(_base(Inputs(spark, data_dir))), PROFILES_TABLE)


def profiles_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profiles without storing them (input of alerts and dashboard feeds)."""
    return customers.feature_profiles(_base(Inputs(spark, data_dir)))


def master_export(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return _wh(spark, warehouse).replace(customers.master_export(_base(Inputs(spark, data_dir))), EXPORT_TABLE)


def _scores(i: Inputs) -> DataFrame:
    return customers.account_scores(i.customers, i.usage, tickets.synced_tickets(i.tickets, i.lexicon, i.reviews))


def risk_joint(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scores(Inputs(spark, data_dir))
    risk = rules.risk_joint(F.col("avg_sentiment_score"), F.col("avg_logins"))
    return s.select("customer_id", "avg_sentiment_score", "avg_logins", risk.alias("risk_category"))


def risk_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scores(Inputs(spark, data_dir))
    risk = rules.risk_threshold(F.col("avg_sentiment_score"), F.col("avg_logins"))
    return s.select("customer_id", "avg_sentiment_score", "avg_logins", risk.alias("risk_category"))


def health_score_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.health_scores(_scores(Inputs(spark, data_dir))).select(
        "customer_id", F.col("health_master").alias("health_score")
    )


def health_score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.health_scores(_scores(Inputs(spark, data_dir))).select(
        "customer_id", "engagement", "churn_probability", F.col("health_profile").alias("health_score")
    )


def health_score_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    h = customers.health_scores(_scores(Inputs(spark, data_dir)))
    m, p, e = F.col("health_master"), F.col("health_profile"), F.col("health_export")
    differs = F.when(m.isNotNull() & p.isNotNull() & e.isNotNull(), ~((m == p) & (p == e)))
    return h.select("customer_id", "health_master", "health_profile", "health_export", differs.alias("differs"))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_at_risk(profiles_frame(spark, data_dir))


def approx_health_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_health_quantiles(profiles_frame(spark, data_dir))


def usage_decay_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return reports.usage_decay_by_status(i.subscriptions, usage.distinct_months(i.usage))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return history.cohort_retention(i.customers, i.subscriptions)


def churn_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return history.churn_keywords(i.customers, i.subscriptions, i.tickets, i.stop_words)


def risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.risk_history(Inputs(spark, data_dir).snapshots)


def warning_lead_time(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Days of warning before each cancellation; stores the ticket scores that it replays."""
    i = Inputs(spark, data_dir)
    scored = tickets.score_tickets(i.tickets, i.lexicon, "v1").select("customer_id", "ticket_id", "received_at", "sentiment_score")
    return history.warning_lead_time(i.customers, i.subscriptions, _wh(spark, warehouse).replace(scored, "ticket_scores"))


def sentiment_as_known(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Dated history of each customer's sentiment; stores the daily changes that it adds up."""
    i = Inputs(spark, data_dir)
    changes = sentiment_history.sentiment_changes(i.tickets, i.lexicon, i.reviews)
    return sentiment_history.sentiment_as_known(_wh(spark, warehouse).replace(changes, "sentiment_changes"))


def silent_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valuable accounts whose logins keep falling, but whose tickets raise no alert."""
    i = Inputs(spark, data_dir)
    return assessment.silent_churn(i.customers, i.subscriptions, i.usage, risk_alerts(spark, data_dir))


def risk_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three risk rules side by side: churned and active accounts in each of their categories."""
    i = Inputs(spark, data_dir)
    return assessment.risk_rule_backtest(i.customers, i.subscriptions, i.usage, tickets.synced_tickets(i.tickets, i.lexicon, i.reviews))


# --------------------------------------------------------------------------- alerts


def alert_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_candidates(profiles_frame(spark, data_dir))


def risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.risk_alerts(profiles_frame(spark, data_dir))


def risk_alerts_active(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.risk_alerts(profiles_frame(spark, data_dir), active_only=True)


def alert_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_payloads(alerts.risk_alerts(profiles_frame(spark, data_dir)))


def alert_reasons(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every alert with its grounds; the tickets are scored once and stored, since alerts and grounds both need them."""
    i = Inputs(spark, data_dir)
    synced = _wh(spark, warehouse).replace(tickets.synced_tickets(i.tickets, i.lexicon, i.reviews), SCORED_TABLE)
    profiles = customers.feature_profiles(customers.account_base(i.customers, i.subscriptions, i.usage, synced))
    return assessment.alert_reasons(alerts.risk_alerts(profiles), synced)


def configured_sender(spark: SparkSession) -> alerts.HttpSender:
    url = spark.conf.get(ENDPOINT_CONF, DEFAULT_ENDPOINT)
    timeout = float(spark.conf.get(TIMEOUT_CONF, "5"))
    return alerts.HttpSender(url, timeout)


def alert_delivery(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, sender=None
) -> DataFrame:
    """POST every alert to the configured hook; writes and returns the delivery log."""
    payloads = alerts.alert_payloads(alerts.risk_alerts(profiles_frame(spark, data_dir)))
    log = alerts.deliver(payloads, sender or configured_sender(spark))
    return _wh(spark, warehouse).replace(log, DELIVERY_LOG_TABLE)


def alert_delivery_idempotency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries against what the receiver logged: which retries produced duplicates."""
    attempts, receipts = (spark.read.parquet(table_path(data_dir, t)) for t in ("webhook_attempts", "webhook_receipts"))
    return alerts.delivery_duplicates(attempts, receipts)


def snapshot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _snapshot_alerts(Inputs(spark, data_dir).snapshots)


def snapshot_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _snapshot_risk_matrix(Inputs(spark, data_dir).snapshots)


def latest_profile_upsert(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge all snapshots into the current-profile table (created if absent), bucket by bucket."""
    current = KeyedTable(_wh(spark, warehouse), CURRENT_PROFILES_TABLE, "customer_id")
    return current.merge(Inputs(spark, data_dir).snapshots.select(*SNAPSHOT_COLUMNS), latest_profiles)


# --------------------------------------------------------------------------- quality and IO


def usage_validation(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Flag usage rows; clean rows go to the usage table, flagged ones to quarantine."""
    i = Inputs(spark, data_dir)
    wh = _wh(spark, warehouse)
    checked = wh.replace(quality.validate_usage(i.usage, i.customers), "usage_checked")
    wh.replace(checked.where(F.col("reason").isNull()).drop("reason"), "usage_clean")
    wh.replace(checked.where(F.col("reason").isNotNull()), "usage_quarantine")
    return checked


def ticket_validation(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Flag ticket rows; clean rows go to the ticket table, flagged ones to quarantine."""
    i = Inputs(spark, data_dir)
    wh = _wh(spark, warehouse)
    checked = wh.replace(quality.validate_tickets(i.tickets, i.customers), "tickets_checked")
    wh.replace(checked.where(F.col("reason").isNull()).drop("reason"), "tickets_clean")
    wh.replace(checked.where(F.col("reason").isNotNull()), "tickets_quarantine")
    return checked


def referential_check(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    facts = {
        "fact_subscriptions": i.subscriptions,
        "fact_usage_logs": i.usage,
        "fact_support_tickets": i.tickets,
        "profile_snapshots": i.snapshots,
    }
    return quality.referential_counts(i.customers, facts, i.tickets, i.reviews)


def subscription_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return quality.subscription_conflicts(i.customers, i.subscriptions)


def warehouse_ingest(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return ingest(spark, data_dir, _wh(spark, warehouse))


def ticket_csv_round_trip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write tickets as headed CSV and read them back with the declared schema."""
    path = path or scratch_path(spark, "csv", "tickets")
    csv_io.write_csv(Inputs(spark, data_dir).tickets, path)
    return csv_io.read_csv(spark, path, SCHEMAS["fact_support_tickets"])


def load_ticket_export(spark: SparkSession, path: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load a ticket CSV export with malformed records: good ones to the ticket table, bad ones to quarantine.

    Returns every record once, with a reason and its own text where it is bad.
    """
    wh = _wh(spark, warehouse)
    records = wh.replace(csv_io.read_csv_records(spark, path, SCHEMAS["fact_support_tickets"], "ticket_id"), "ticket_records")
    wh.replace(records.where(F.col("reason").isNull()).drop("reason", "bad_record"), "fact_support_tickets")
    wh.replace(records.where(F.col("reason").isNotNull()).select("ticket_id", "reason", "bad_record"), "tickets_quarantine")
    return records


def csv_rewrite_in_place(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write v1-scored tickets as CSV, then apply the review sync by rewriting that path."""
    from pyspark.sql import types as T

    i = Inputs(spark, data_dir)
    path = path or scratch_path(spark, "csv", "scored_tickets")
    scored = tickets.score_tickets(i.tickets, i.lexicon, "v1")
    csv_io.write_csv(scored, path)
    schema = T.StructType(
        SCHEMAS["fact_support_tickets"].fields
        + [T.StructField("sentiment_score", T.DoubleType()), T.StructField("sentiment_label", T.StringType())]
    )
    return csv_io.rewrite_in_place(spark, path, schema, lambda df: tickets.sync_reviewed_scores(df, i.reviews))


# --------------------------------------------------------------------------- shared text


def document_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    docs = i.documents.select("doc_id", "lang", "text")
    return sentiment.with_score(docs, "text", i.lexicon).select("doc_id", "lang", "sentiment_score")


def conversation_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnlens.functions.numeric import finish_mean, mean_aggs

    i = Inputs(spark, data_dir)
    user = F.col("role") == "user"
    turns = i.conversations.distinct().withColumn("said", F.when(user, F.col("text")))
    scored = sentiment.with_score(turns, "said", i.lexicon)
    s = F.when(user, F.col("sentiment_score"))
    agg = scored.groupBy("conv_id").agg(
        F.countDistinct("turn").alias("turns"),
        F.count_if(user).alias("user_turns"),
        *mean_aggs(s, 4, "u"),
        F.min(s).alias("min_user_sentiment"),
    )
    return agg.select(
        "conv_id", "turns", "user_turns", finish_mean("u", 4).alias("avg_user_sentiment"), "min_user_sentiment"
    )


def churn_model(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Churn probability of every account; stores the features that the model is trained on."""
    i = Inputs(spark, data_dir)
    synced = tickets.synced_tickets(i.tickets, i.lexicon, i.reviews)
    features = model.labelled_features(i.customers, i.subscriptions, i.usage, synced)
    return model.churn_model(_wh(spark, warehouse).replace(features, "churn_features"))


def retention_nightly(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, sender=None
) -> DataFrame:
    """Scored tickets, review sync, master table, profiles, alerts and delivery, in order."""
    from churnlens.plans import nightly

    return nightly.run(Inputs(spark, data_dir), _wh(spark, warehouse), sender or configured_sender(spark))
