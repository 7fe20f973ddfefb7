"""How well the alerts and risk rules do: grounds of each alert, accounts they miss, and a backtest of the rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import rules
from churnlens.operators.alerts import ALERT_MRR_ABOVE
from churnlens.operators.customers import account_scores
from churnlens.operators.history import subscription_states
from churnlens.operators.usage import monthly_momentum

#: Percent change in logins that counts as a decline, and how many months in a row make a warning.
DECLINE_TO = -15.0
LEAST_DECLINES = 2
NEGATIVE_BELOW = -0.1


def alert_reasons(alerts: DataFrame, synced: DataFrame) -> DataFrame:
    """Each alerted account with its numbers of tickets and its most negative one.

    Only tickets of alerted accounts are aggregated, and tasks keep one text an account before the shuffle.
    """
    alerts = alerts.distinct()
    score = F.col("sentiment_score")
    # The lowest score comes first; among equals the latest ticket, then the largest id.
    order = F.struct(score.alias("score"), (-F.unix_micros("received_at")).alias("age"), (-F.col("ticket_id")).alias("id"), "ticket_id", "ticket_text")
    grounds = (
        synced.join(alerts.select("customer_id"), "customer_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.count("*").alias("tickets"), F.count_if(score < NEGATIVE_BELOW).alias("negative_tickets"), F.min(F.when(score.isNotNull(), order)).alias("worst"))
    )
    return alerts.join(grounds, "customer_id", "left").select(
        *alerts.columns, "tickets", "negative_tickets", F.col("worst.ticket_id").alias("worst_ticket_id"),
        F.col("worst.ticket_text").alias("worst_text"), F.col("worst.score").alias("worst_score"),
    )


def login_declines(usage: DataFrame) -> DataFrame:
    """Per customer: ``decline_months``, the declining months in a row up to the latest, and logins before and after them.

    A month without logins after another one goes on declining. Customers whose latest month is no decline have no row.
    """
    nothing_left = (F.col("login_count") == 0) & (F.col("prev_logins") == 0)
    declines = F.coalesce((F.col("login_momentum") <= DECLINE_TO) | nothing_left, F.lit(False))
    since = Window.partitionBy("customer_id").orderBy(F.desc("log_month")).rowsBetween(Window.unboundedPreceding, 0)
    months = monthly_momentum(usage).withColumn("unbroken", F.bool_and(declines).over(since)).where("unbroken")
    return months.groupBy("customer_id").agg(
        F.count("*").alias("decline_months"),
        F.min_by("prev_logins", "log_month").alias("logins_before"),
        F.max_by("login_count", "log_month").alias("logins_now"),
    )


def silent_churn(customers: DataFrame, subscriptions: DataFrame, usage: DataFrame, alerts: DataFrame) -> DataFrame:
    """Valuable accounts that are not lost yet, whose logins keep falling and that have no alert."""
    falling = login_declines(usage).where((F.col("decline_months") >= LEAST_DECLINES) & (F.col("logins_before") > 0))
    lost = subscription_states(subscriptions).where("churned")
    return (
        customers.where(F.col("mrr") > ALERT_MRR_ABOVE).select("customer_id", "company_name", "mrr")
        .join(falling, "customer_id")
        .join(lost, "customer_id", "left_anti")
        .join(alerts, "customer_id", "left_anti")
    )


def risk_rule_backtest(customers: DataFrame, subscriptions: DataFrame, usage: DataFrame, synced: DataFrame) -> DataFrame:
    """How many churned and active accounts each risk rule puts into each category.

    The matrix rule is applied as if no account had churned yet. All counts come from one aggregate, so
    categories without accounts have a row too.
    """
    groups = subscription_states(subscriptions).where("churned OR active").select("customer_id", "churned")
    mood, logins = F.col("avg_sentiment_score"), F.col("avg_logins")
    categories = {
        "joint": rules.risk_joint(mood, logins),
        "threshold": rules.risk_threshold(mood, logins),
        "matrix": rules.risk_matrix(F.lit(None).cast("string"), rules.churn_probability(mood), rules.mrr_class(F.col("mrr"))),
    }
    judged = (
        account_scores(customers, usage, synced)
        .join(customers.select("customer_id", "mrr"), "customer_id")
        .join(groups, "customer_id")
        .select("churned", F.coalesce("mrr", F.lit(0)).alias("mrr"), *(c.alias(rule) for rule, c in categories.items()))
    )
    cells = [(rule, category) for rule in categories for category in (rules.HIGH_RISK, rules.MEDIUM_RISK, rules.LOW_RISK)]
    counts = []
    for k, (rule, category) in enumerate(cells):
        here = F.col(rule) == category
        lost = here & F.col("churned")
        counts += [F.count_if(here).alias(f"n{k}"), F.count_if(lost).alias(f"lost{k}"), F.coalesce(F.sum(F.when(lost, F.col("mrr"))), F.lit(0)).alias(f"mrr{k}")]
    rows = F.array(*(
        F.struct(
            F.lit(rule).alias("rule"), F.lit(category).alias("risk_category"), F.col(f"n{k}").alias("accounts"),
            F.col(f"lost{k}").alias("churned_accounts"), F.col(f"mrr{k}").alias("churned_mrr"),
        )
        for k, (rule, category) in enumerate(cells)
    ))
    return judged.agg(*counts).select(F.inline(rows)).withColumn("churn_rate", F.try_divide(F.col("churned_accounts").cast("double"), F.col("accounts").cast("double")))
