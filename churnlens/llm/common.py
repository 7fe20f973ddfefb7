"""Small helpers that several corpus operators share."""

from __future__ import annotations

import ctypes
import math
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.sources.warehouse import scratch_path

#: Regular expression of a word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Tables of up to this many rows may be broadcast; beyond it, they are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

#: Texts go to Python workers in Arrow batches of about this size, which both sides hold in memory.
BATCH_BYTES = "4m"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: computed once, safe from lost executors."""
    path = scratch_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """Hint a broadcast when ``df`` (a stored table) is small enough; else leave a shuffle join."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def bound_batches(spark: SparkSession) -> None:
    """Set the session's limit on the bytes of an Arrow batch to ``BATCH_BYTES``, unless it has one.

    It holds for the rest of the session, since results are computed only when the caller asks for them.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, BATCH_BYTES)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unit_hash(*columns: Column, seed: str) -> Column:
    """A reproducible pseudo-random number in [0, 1) for each row."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def buckets_for(rows: int, rows_per_bucket: int) -> int:
    return max(1, math.ceil(rows / rows_per_bucket))


def release_memory() -> None:
    """Give freed memory back to the system: Spark keeps Python workers for later tasks, and allocators keep what they once had."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)


def frugal_batches(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``function`` for ``mapInArrow``, leaving no freed memory behind in its worker."""

    def run(batches):
        try:
            yield from function(batches)
        finally:
            release_memory()

    return run


def frugal_group(function: Callable[[pd.DataFrame], pd.DataFrame]):
    """``function`` for ``applyInPandas``, leaving no freed memory behind in its worker."""

    def run(frame):
        try:
            return function(frame)
        finally:
            release_memory()

    return run
