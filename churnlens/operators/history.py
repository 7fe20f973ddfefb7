"""How accounts develop: sign-up cohorts, risk spells, warning time and words of churned accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import rules
from churnlens.functions.numeric import exact_mean, mean_aggs, scaled_long
from churnlens.functions.text import tokens
from churnlens.operators.alerts import ALERT_MRR_ABOVE, ALERT_PROBABILITY_ABOVE
from churnlens.operators.customers import SCORE_DIGITS
from churnlens.operators.profiles import snapshot_risk_matrix

DAY_US = 86_400_000_000


def subscription_states(subscriptions: DataFrame) -> DataFrame:
    """Per customer: ``churned`` (every row says so), ``active`` (any row does), latest ``churn_date`` if churned."""
    churned = F.bool_and(F.col("status").eqNullSafe(F.lit(rules.CHURNED)))
    return subscriptions.groupBy("customer_id").agg(
        churned.alias("churned"),
        F.bool_or(F.col("status").eqNullSafe(F.lit(rules.ACTIVE))).alias("active"),
        F.when(churned, F.max("churn_date")).alias("churn_date"),
    )


def cohort_retention(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Accounts and revenue that each sign-up month loses at, and keeps after, each age in months.

    Only ages at which an account cancelled have a row, besides age 0.
    """
    accounts = customers.where(F.col("setup_date").isNotNull()).join(subscription_states(subscriptions), "customer_id", "left")
    month = lambda c: F.year(c) * 12 + F.month(c)
    by_age = (
        accounts.select(
            F.trunc("setup_date", "month").alias("cohort_month"),
            F.when(F.col("churn_date").isNotNull(), F.greatest(month("churn_date") - month("setup_date"), F.lit(0))).alias("age_months"),
            F.coalesce("mrr", F.lit(0)).alias("mrr"),
        )
        .groupBy("cohort_month", "age_months")
        .agg(F.count("*").alias("accounts"), F.sum("mrr").alias("mrr"))
    )
    zero = F.lit(0).cast("long")
    births = by_age.select("cohort_month").distinct().select("cohort_month", F.lit(0).alias("age_months"), zero.alias("accounts"), zero.alias("mrr"))
    by_age = by_age.unionByName(births).groupBy("cohort_month", "age_months").agg(F.sum("accounts").alias("accounts"), F.sum("mrr").alias("mrr"))
    # Accounts that never cancelled have no age and come first, then those that cancelled later.
    longer = Window.partitionBy("cohort_month").orderBy(F.desc_nulls_first("age_months")).rowsBetween(Window.unboundedPreceding, -1)
    kept = [F.coalesce(F.sum(c).over(longer), F.lit(0)).alias(f"retained_{c}") for c in ("accounts", "mrr")]
    return by_age.select("*", *kept).where(F.col("age_months").isNotNull()).select(
        "cohort_month", "age_months", F.col("accounts").alias("cancelled_accounts"), F.col("mrr").alias("cancelled_mrr"),
        "retained_accounts", "retained_mrr",
    )


def churn_keywords(customers: DataFrame, subscriptions: DataFrame, tickets: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Ticket words by how much more often churned accounts use them than active ones.

    ``lift`` compares the shares of accounts, so an account that writes many tickets counts once.
    """
    groups = subscription_states(subscriptions).where("churned OR active").select("customer_id", "churned")
    members = customers.select("customer_id").join(groups, "customer_id")
    writers = members.join(tickets.select("customer_id").distinct(), "customer_id", "left_semi")
    churned, active = writers.agg(F.count_if("churned"), F.count_if(~F.col("churned"))).first()
    used = tickets.select("customer_id", F.explode(F.array_distinct(tokens(F.lower("ticket_text")))).alias("token")).distinct()
    used = used.join(stop_words.select(F.col("word").alias("token")), "token", "left_anti")
    counts = used.join(members, "customer_id").groupBy("token").agg(
        F.count_if("churned").alias("churned_accounts"), F.count_if(~F.col("churned")).alias("active_accounts")
    )
    share = lambda c, size: F.try_divide(F.col(c).cast("double"), F.lit(float(size)))
    return counts.withColumn("lift", F.try_divide(share("churned_accounts", churned), share("active_accounts", active)))


def risk_history(snapshots: DataFrame) -> DataFrame:
    """Spells of unchanged risk category per customer, in order of snapshot time."""
    by_time = Window.partitionBy("customer_id").orderBy("as_of")
    before = F.lag(F.struct("risk_category")).over(by_time)
    begins = before.isNull() | ~before["risk_category"].eqNullSafe(F.col("risk_category"))
    spells = (
        snapshot_risk_matrix(snapshots)
        .withColumn("begins", begins.cast("int"))
        .withColumn("spell", F.sum("begins").over(by_time))
        .groupBy("customer_id", "spell")
        .agg(F.min("as_of").alias("valid_from"), F.max("risk_category").alias("risk_category"), F.count("*").alias("snapshots"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("spell"))
    return spells.withColumn("valid_to", following).select("customer_id", "valid_from", "valid_to", "risk_category", "snapshots")


def warning_lead_time(customers: DataFrame, subscriptions: DataFrame, scored: DataFrame) -> DataFrame:
    """Days between the first ticket that would have raised an alert and the cancellation.

    ``scored`` is a stored table of scored tickets. Running means add up whole days first and then
    the tickets of each day, so an account with very many tickets is not one task's work.
    """
    rows = scored.where(F.col("customer_id").isNotNull()).withColumn("day", F.floor(F.unix_micros("received_at") / F.lit(DAY_US)))
    days = rows.groupBy("customer_id", "day").agg(*mean_aggs("sentiment_score", SCORE_DIGITS, "day"))
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "customer_id", "day", *(F.coalesce(F.sum(f"_day_{c}").over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("sum", "n"))
    )
    so_far = Window.partitionBy("customer_id", "day").orderBy("received_at", "ticket_id").rowsBetween(Window.unboundedPreceding, 0)
    total, n = F.sum(scaled_long("sentiment_score", SCORE_DIGITS)).over(so_far), F.count("sentiment_score").over(so_far)
    mean = exact_mean(F.col("sum_before") + F.coalesce("total", F.lit(0)), F.col("n_before") + F.col("n"), SCORE_DIGITS)
    alerts = (
        rows.join(days, ["customer_id", "day"])
        .select("*", total.alias("total"), n.alias("n"))
        .withColumn("probability", rules.churn_probability(mean))
        .where(F.col("probability") > ALERT_PROBABILITY_ABOVE)
        .groupBy("customer_id").agg(F.min("received_at").alias("alert_at"))
    )
    states = subscription_states(subscriptions).select("customer_id", "churn_date")
    known = customers.select("customer_id", "mrr").join(alerts, "customer_id", "left").join(states, "customer_id", "left")
    known = known.withColumn("first_alert_at", F.when(F.col("mrr") > ALERT_MRR_ABOVE, F.col("alert_at")))
    lead = F.unix_date("churn_date") - F.floor(F.unix_micros("first_alert_at") / F.lit(DAY_US))
    return known.select("customer_id", "first_alert_at", "churn_date", lead.cast("int").alias("lead_days"))
