"""churnlens: customer-retention analytics on Spark.

Scores support tickets for sentiment, joins the scores to usage, subscription and revenue
tables, and builds per-customer master tables, feature profiles, risk categories and
retention alerts, in batch and as Structured Streaming jobs.

Layout:
    sources/    declared schemas, table loading, CSV and warehouse sinks
    functions/  Column -> Column rules (rounding, labels, risk, health, text helpers)
    operators/  DataFrame -> DataFrame building blocks (scoring, dedup, summaries, ...)
    plans/      whole jobs over a folder of input tables, and the nightly run
    streaming/  Structured Streaming jobs over arriving tickets and profile snapshots
"""

__version__ = "0.1.0"
