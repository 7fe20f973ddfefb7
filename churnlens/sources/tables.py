"""Declared schemas of the retention tables and a strict loader.

Every job reads its inputs through ``load``: the stored schema must match the declared one
(names and types, in order), NaN in floating columns becomes NULL, and nothing else changes.
Reading with a declared schema keeps the scan's column pruning and filter pushdown: later
``select``/``filter`` calls reach the Parquet reader as ``ReadSchema``/``PushedFilters``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, S, D, DT, TS = T.LongType(), T.StringType(), T.DoubleType(), T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "dim_customers": _schema(
        ("customer_id", L), ("company_name", S), ("segment", S), ("mrr", L), ("setup_date", DT)
    ),
    "fact_subscriptions": _schema(("customer_id", L), ("status", S), ("churn_date", DT)),
    "fact_usage_logs": _schema(
        ("customer_id", L), ("log_month", L), ("login_count", L), ("feature_engagement_score", D)
    ),
    "fact_support_tickets": _schema(
        ("customer_id", L),
        ("ticket_id", L),
        ("ticket_category", S),
        ("ticket_text", S),
        ("priority", S),
        ("created_at", DT),
        ("received_at", TS),
    ),
    "ticket_label_reviews": _schema(
        ("review_id", L), ("ticket_id", L), ("reviewed_label", S), ("reviewer", S), ("reviewed_at", TS)
    ),
    "sentiment_lexicon": _schema(("token", S), ("valence", D), ("kind", S)),
    "stop_words": _schema(("word", S)),
    "profile_snapshots": _schema(
        ("customer_id", L),
        ("as_of", TS),
        ("arrived_at", TS),
        ("company_name", S),
        ("mrr", L),
        ("subscription_status", S),
        ("churn_probability", D),
        ("login_momentum", D),
    ),
    "documents": _schema(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)),
    "conversations": _schema(("conv_id", L), ("turn", L), ("role", S), ("text", S)),
}

RETENTION_TABLES = (
    "dim_customers",
    "fact_subscriptions",
    "fact_usage_logs",
    "fact_support_tickets",
    "ticket_label_reviews",
    "sentiment_lexicon",
    "stop_words",
    "profile_snapshots",
)

TICKET_COLUMNS = [f.name for f in SCHEMAS["fact_support_tickets"].fields]


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def check_schema(name: str, actual: T.StructType, expected: T.StructType) -> None:
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: stored columns {got} differ from declared {want}")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column; other columns pass through."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def read_declared(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema, failing on a mismatch.

    The footer schema is checked first (a metadata read, no data scan); the data is then
    read with the declared schema so Parquet never infers or widens a type.
    """
    schema = SCHEMAS[name]
    check_schema(name, spark.read.parquet(path).schema, schema)
    return spark.read.schema(schema).parquet(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema, NaN turned into NULL."""
    return nan_to_null(read_declared(spark, table_path(data_dir, name), name))
