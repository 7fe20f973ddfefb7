"""Packed batch folders and keyed tables: what they cost must follow the changes, not the history. Rows are made up."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.sources.keyed import KeyedTable
from churnlens.sources.warehouse import Warehouse

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])


def newest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def test_merge_rewrites_only_buckets_of_changed_keys(spark):
    table = KeyedTable(Warehouse.for_run(spark), "newest", "k", buckets=8)
    rows = [(k, 1) for k in range(200)] + [(None, 1)]
    assert table.merge(spark.createDataFrame(rows, SCHEMA), newest).count() == 201
    places = table.places()
    assert len(places) == 8
    changes = spark.createDataFrame([(7, 5), (7, 4), (None, 3)], SCHEMA)
    for _ in range(2):  # merging the same changes again alters nothing
        got = {r.k: r.v for r in table.merge(changes, newest).collect()}
        assert got == {**dict(rows), 7: 5, None: 3}
        moved = [b for b, place in table.places().items() if place != places[b]]
        assert 1 <= len(moved) <= 2
    assert table.merge(changes.limit(0), newest).count() == 201
