"""Data-quality operators: validation with quarantine reasons and referential counts.

The left joins of the master tables silently drop facts of unknown accounts and multiply
accounts with several subscriptions; these jobs make both visible. Account membership is
a left-semi style lookup: the accounts' key column is joined, not collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.text import strip_whitespace
from churnlens.sources.tables import TICKET_COLUMNS

USAGE_COLUMNS = ["customer_id", "log_month", "login_count", "feature_engagement_score"]


def _flag_known(facts: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    # Account keys are unique. Without a further aggregate, Spark can split an account that holds many facts.
    known = customers.select(F.col("customer_id").alias("_k"), F.lit(True).alias("_known"))
    joined = facts.join(known, facts[key] == known["_k"], "left").drop("_k")
    return joined.withColumn("_known", F.coalesce(F.col("_known"), F.lit(False)))


def _later_copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """Adds `_later_copy`: true on every row of a key but one.

    The kept row is the smallest row id of its key, found by a min aggregate that Spark
    combines map-side, and matched back by row id. A key holding a large share of all
    rows is therefore never sorted or gathered in one task, as a window over the key
    would do. Row ids come from the scan's partition and position, so both uses of `df`
    number the rows alike; pass a scan (or narrow projections of one), never the output
    of a shuffle, whose row order is not repeatable.
    """
    with_id = df.withColumn("_rid", F.monotonically_increasing_id())
    firsts = with_id.groupBy(*keys).agg(F.min("_rid").alias("_rid")).withColumn("_first", F.lit(True))
    joined = with_id.join(firsts.select("_rid", "_first"), "_rid", "left")
    return joined.withColumn("_later_copy", F.col("_first").isNull()).drop("_rid", "_first")


def validate_usage(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Every stored usage row with a reason (NULL when clean).

    Rows sharing (customer_id, log_month) are identical copies, so which copy counts as
    first does not matter; see `_later_copies`.
    """
    flagged = _flag_known(_later_copies(usage, ["customer_id", "log_month"]), customers)
    eng = F.col("feature_engagement_score")
    reason = (
        F.when(~F.col("_known"), F.lit("unknown_customer"))
        .when(F.col("_later_copy"), F.lit("repeat"))
        .when(F.col("login_count").isNull(), F.lit("missing_logins"))
        .when(eng.isNull(), F.lit("missing_engagement"))
        .when((F.col("login_count") < 0) | (eng < 0) | (eng > 100), F.lit("out_of_range"))
    )
    return flagged.select(*USAGE_COLUMNS, reason.alias("reason"))


def validate_tickets(tickets: DataFrame, customers: DataFrame) -> DataFrame:
    """Every stored ticket row with a reason (NULL when clean)."""
    flagged = _flag_known(_later_copies(tickets, ["ticket_id"]), customers)
    text = F.col("ticket_text")
    reason = (
        F.when(F.col("_later_copy"), F.lit("repeat"))
        .when(F.col("customer_id").isNull(), F.lit("no_customer"))
        .when(~F.col("_known"), F.lit("unknown_customer"))
        .when(text.isNull() | (F.length(strip_whitespace(text)) == 0), F.lit("no_text"))
    )
    return flagged.select(*TICKET_COLUMNS, reason.alias("reason"))


def referential_counts(
    customers: DataFrame,
    facts: dict[str, DataFrame],
    tickets: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Per fact table: row_count, null_refs, unknown_refs (reviews refer to tickets)."""
    parts = [_ref_counts(name, df, "customer_id", customers) for name, df in facts.items()]
    parts.append(_ref_counts("ticket_label_reviews", reviews, "ticket_id", tickets))
    return reduce(DataFrame.unionByName, parts)


def _ref_counts(name: str, facts: DataFrame, key: str, referred: DataFrame) -> DataFrame:
    """Counts of one table. Facts are counted per key first, so a key joins as one row however many it has."""
    per_key = facts.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    known = referred.select(F.col(key).alias("_k")).distinct()
    joined = per_key.join(known, F.col(key) == F.col("_k"), "left")

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return joined.agg(
        total(F.lit(True)).alias("row_count"),
        total(F.col(key).isNull()).alias("null_refs"),
        total(F.col(key).isNotNull() & F.col("_k").isNull()).alias("unknown_refs"),
    ).select(F.lit(name).alias("table_name"), "row_count", "null_refs", "unknown_refs")


def subscription_conflicts(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Accounts with zero or several distinct subscription rows, with status counts."""
    per = subscriptions.distinct().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("subscription_rows"),
        F.count_if(F.col("status") == "Churned").alias("churned_rows"),
        F.count_if(F.col("status") == "Active").alias("active_rows"),
    )
    joined = customers.select("customer_id").join(per, "customer_id", "left")
    out = joined.select(
        "customer_id",
        F.coalesce(F.col("subscription_rows"), F.lit(0).cast("long")).alias("subscription_rows"),
        F.coalesce(F.col("churned_rows"), F.lit(0).cast("long")).alias("churned_rows"),
        F.coalesce(F.col("active_rows"), F.lit(0).cast("long")).alias("active_rows"),
    )
    return out.where(F.col("subscription_rows") != 1)
