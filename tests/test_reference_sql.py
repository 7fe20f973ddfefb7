"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import datetime
import math
import os

import duckdb
import pytest

from churnlens.plans import jobs, reference_sql

TABLES = [
    "dim_customers", "fact_subscriptions", "fact_usage_logs", "fact_support_tickets",
    "ticket_label_reviews", "sentiment_lexicon", "stop_words", "profile_snapshots",
]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def spark_rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, name, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = spark_rows(getattr(jobs, name)(spark, path))
    want = duck_rows(path, reference_sql.QUERIES[name])
    assert len(got) == len(want)
    assert got == want
