"""Ticket operators: text deduplication, the two scorers, review sync and audits.

Deduplication keeps, per (customer_id, ticket_text), the row with the earliest received_at,
then the smallest ticket_id. It is an aggregate of ``min(struct(received_at, ticket_id,
...))``, not a window: Spark combines it map-side, so a customer who sends the same text
thousands of times is reduced before the shuffle instead of landing whole in one task.
Scoring is row-local, so it runs after deduplication, on fewer rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions import rules
from churnlens.functions.text import label_normalize, phrase_override
from churnlens.operators import sentiment
from churnlens.sources.tables import TICKET_COLUMNS

SCORED_COLUMNS = TICKET_COLUMNS + ["sentiment_score", "sentiment_label"]


def first_ticket() -> Column:
    """Aggregate: the earliest ticket of a group, the smallest id among equally early ones."""
    return F.min(F.struct("received_at", "ticket_id", "ticket_category", "priority", "created_at"))


def unpack_first(kept: DataFrame, first: str) -> DataFrame:
    """Ticket columns of groups (customer_id, ticket_text) whose :func:`first_ticket` is in ``first``."""
    own = ("customer_id", "ticket_text")
    return kept.select(*(c if c in own else F.col(f"{first}.{c}").alias(c) for c in TICKET_COLUMNS))


def dedup_tickets(tickets: DataFrame) -> DataFrame:
    """First ticket per (customer_id, exact ticket_text); NULL equals NULL in both keys."""
    return unpack_first(tickets.groupBy("customer_id", "ticket_text").agg(first_ticket().alias("w")), "w")


def one_per_ticket(tickets: DataFrame) -> DataFrame:
    """Rows sharing ticket_id are identical copies; keep one (map-side combined)."""
    return tickets.dropDuplicates(["ticket_id"])


def score_v1(tickets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score with the v1 lexicon, realign priority by score bands, label with strict bounds."""
    scored = sentiment.with_score(
        tickets, "ticket_text", sentiment.lexicon_override(lexicon, sentiment.PRESET_V1)
    )
    s = F.col("sentiment_score")
    return scored.withColumn("priority", rules.priority_from_score(s, F.col("priority"))).withColumn(
        "sentiment_label", rules.sentiment_label_v1(s)
    )


def score_v2(tickets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score with the v2 lexicon and phrase rules, inclusive labels, label-driven priority."""
    scored = sentiment.with_score(
        tickets, "ticket_text", sentiment.lexicon_override(lexicon, sentiment.PRESET_V2), out="_raw"
    )
    scored = scored.withColumn("sentiment_score", phrase_override(F.col("ticket_text"), F.col("_raw")))
    label = rules.sentiment_label_v2(F.col("sentiment_score"))
    return (
        scored.withColumn("sentiment_label", label)
        .withColumn("priority", rules.priority_from_label(F.col("sentiment_label")))
        .drop("_raw")
    )


def score_tickets(tickets: DataFrame, lexicon: DataFrame, version: str = "v1") -> DataFrame:
    """Deduplicate, then score (``v1`` or ``v2``); the scored ticket table."""
    kept = dedup_tickets(tickets)
    scored = score_v1(kept, lexicon) if version == "v1" else score_v2(kept, lexicon)
    return scored.select(*SCORED_COLUMNS)


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Per ticket_id the review with the latest reviewed_at, then the largest review_id."""
    last = F.max(F.struct("reviewed_at", "review_id", "reviewed_label")).alias("r")
    return reviews.groupBy("ticket_id").agg(last).select(
        "ticket_id",
        F.col("r.review_id").alias("review_id"),
        F.col("r.reviewed_label").alias("reviewed_label"),
    )


def sync_reviewed_scores(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Apply each ticket's latest review: label as typed, contradicting scores forced.

    Reviews of absent tickets fall away in the left join. Idempotent.
    """
    latest = latest_reviews(reviews).select("ticket_id", "review_id", "reviewed_label")
    joined = scored.join(latest, "ticket_id", "left")
    reviewed = F.col("review_id").isNotNull()
    norm = label_normalize(F.col("reviewed_label"))
    return joined.select(
        "customer_id",
        "ticket_id",
        "ticket_category",
        "ticket_text",
        "priority",
        "created_at",
        "received_at",
        F.when(reviewed, rules.synced_score(norm, F.col("sentiment_score")))
        .otherwise(F.col("sentiment_score"))
        .alias("sentiment_score"),
        F.when(reviewed, F.col("reviewed_label")).otherwise(F.col("sentiment_label")).alias("sentiment_label"),
    )


def synced_tickets(tickets: DataFrame, lexicon: DataFrame, reviews: DataFrame) -> DataFrame:
    """Scored (v1) and review-synced tickets: the input of every customer summary."""
    return sync_reviewed_scores(score_tickets(tickets, lexicon, "v1"), reviews)
