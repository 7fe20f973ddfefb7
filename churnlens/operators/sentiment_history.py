"""Customer sentiment as it was known at the end of each day, and totals that grow by such days.

What a day brings is written as changes to three whole numbers per customer: the sum of the ticket scores (in
ten-thousandths), the number of scores and the number of tickets. A ticket adds its score on the day it
was received; a review takes the old score back and adds the new one. Whole numbers add up exactly in any
order, so running sums give every day's mean, and stored totals can be carried on from night to night.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import rules
from churnlens.functions.numeric import exact_mean, scaled_long
from churnlens.functions.text import label_normalize
from churnlens.operators.customers import SCORE_DIGITS
from churnlens.operators.tickets import dedup_tickets, score_v1
from churnlens.sources.keyed import KeyedTable
from churnlens.sources.warehouse import Warehouse

PARTS = ["score_sum", "scores", "tickets"]
TOTALS_TABLE = "sentiment_totals"


def utc_day(time: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def sentiment_changes(tickets: DataFrame, lexicon: DataFrame, reviews: DataFrame, after: date | None = None, until: date | None = None) -> DataFrame:
    """Changes of :data:`PARTS` per ``customer_id`` and day ``known_on``, for days later than ``after`` and up to ``until``.

    Of equal texts of a customer the first one received counts, so a ticket that counts once is never displaced
    by a later one. With ``after``, only tickets that are new or newly reviewed are scored.
    """
    reviewed = reviews.withColumn("day", utc_day("reviewed_at"))
    tickets = tickets.where(F.lit(True) if until is None else utc_day("received_at") <= until)
    last = F.max(F.struct("reviewed_at", "review_id", "reviewed_label"))["reviewed_label"].alias("label")
    daily = reviewed.where(F.lit(True) if until is None else F.col("day") <= until).groupBy("ticket_id", "day").agg(last)
    verdicts = daily.groupBy("ticket_id").agg(F.array_sort(F.collect_list(F.struct("day", "label"))).alias("verdicts"))  # one a day at most
    kept = dedup_tickets(tickets).join(verdicts, "ticket_id", "left").withColumn("received_on", utc_day("received_at"))
    if after is not None:
        kept = kept.where((F.col("received_on") > after) | (F.element_at("verdicts", -1)["day"] > after))

    # Verdicts from before a ticket's arrival take effect with it. Without a label, the ticket's own score stands.
    verdicts = F.coalesce("verdicts", F.array().cast("array<struct<day: date, label: string>>"))
    first = F.get(F.reverse(F.filter(verdicts, lambda v: v["day"] <= F.col("received_on"))), F.lit(0))["label"]
    states = F.concat(F.array(F.struct(F.col("received_on").alias("day"), first.alias("label"))), F.filter(verdicts, lambda v: v["day"] > F.col("received_on")))
    scored = score_v1(kept.withColumn("states", states).drop("verdicts"), lexicon)
    scores = F.transform("states", lambda v: rules.synced_score(label_normalize(v["label"]), F.col("sentiment_score")))
    each = scored.withColumn("scores", scores).select("customer_id", "scores", F.posexplode("states").alias("at", "state"))
    now, before = F.get("scores", F.col("at")), F.when(F.col("at") > 0, F.get("scores", F.col("at") - 1))
    units = lambda score: F.coalesce(scaled_long(score, SCORE_DIGITS), F.lit(0))
    known = lambda score: score.isNotNull().cast("long")
    changes = each.select(
        "customer_id", F.col("state.day").alias("known_on"), (units(now) - units(before)).alias("score_sum"),
        (known(now) - known(before)).alias("scores"), (F.col("at") == 0).cast("long").alias("tickets"),
    )
    if after is not None:
        changes = changes.where(F.col("known_on") > after)
    return changes.groupBy("customer_id", "known_on").agg(*(F.sum(c).alias(c) for c in PARTS))


def _summary(score_sum: Column, scores: Column, tickets: Column) -> list[Column]:
    return [exact_mean(score_sum, scores, SCORE_DIGITS).alias("avg_sentiment_score"), tickets.alias("ticket_volume")]


def sentiment_as_known(changes: DataFrame) -> DataFrame:
    """Mean score and ticket volume of each customer on every day at whose end either differs from the day before."""
    days = Window.partitionBy("customer_id").orderBy("known_on")
    so_far = [F.sum(c).over(days.rowsBetween(Window.unboundedPreceding, 0)) for c in PARTS]
    figures = F.struct("avg_sentiment_score", "ticket_volume")
    history = changes.select("customer_id", "known_on", *_summary(*so_far)).withColumn("before", F.lag(figures).over(days))
    return history.where(F.col("before").isNull() | ~F.col("before").eqNullSafe(figures)).drop("before")


def _add_up(rows: DataFrame) -> DataFrame:
    """Add to each stored total the changes of later days; those it already holds are left out."""
    through = F.max(F.when(F.col("total"), F.col("known_on"))).over(Window.partitionBy("customer_id"))
    fresh = rows.withColumn("through", through).where(F.col("total") | F.col("through").isNull() | (F.col("known_on") > F.col("through")))
    return fresh.groupBy("customer_id").agg(F.max("known_on").alias("known_on"), *(F.sum(c).alias(c) for c in PARTS)).withColumn("total", F.lit(True))


def update_totals(warehouse: Warehouse, tickets: DataFrame, lexicon: DataFrame, reviews: DataFrame, until: date) -> DataFrame:
    """Bring the stored sentiment totals up to the end of day ``until``; returns the summary of every customer.

    Only tickets that arrived or were reviewed since the last update are scored, and only buckets with changed customers
    are rewritten. An update that was stopped is completed by running it again.
    """
    totals = KeyedTable(warehouse, TOTALS_TABLE, "customer_id")
    marker = warehouse.name(f"{TOTALS_TABLE}_through")
    spark = warehouse.spark
    after = spark.table(marker).agg(F.max("through")).first()[0] if spark.catalog.tableExists(marker) else None
    changes = warehouse.replace(sentiment_changes(tickets, lexicon, reviews, after, until).withColumn("total", F.lit(False)), "sentiment_changes")
    rows = totals.merge(changes, _add_up)
    warehouse.append(spark.range(1).select(F.lit(until).alias("through")), f"{TOTALS_TABLE}_through")
    return rows.select("customer_id", *_summary(*(F.col(c) for c in PARTS)))
