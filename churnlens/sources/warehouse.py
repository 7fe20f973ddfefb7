"""Warehouse tables: replace, create-once, and loading of the raw retention files.

A ``Warehouse`` is a catalog database. Jobs write their results there with
``saveAsTable`` (replace) or create-if-absent semantics; a run without a named database
gets its own, placed under the cluster's shared checkpoint folder, so reruns never collide.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.sources.tables import RETENTION_TABLES, read_declared, table_path

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder from ``spark.checkpoint.dir``; error when unset."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; jobs need a shared folder for their outputs")
    return root


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path under the shared folder for one run of a job."""
    return os.path.join(shared_root(spark), "churnlens", *parts, uuid.uuid4().hex)


class Warehouse:
    """A catalog database for job outputs."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    @classmethod
    def for_run(cls, spark: SparkSession) -> "Warehouse":
        name = f"churnlens_run_{uuid.uuid4().hex[:12]}"
        location = os.path.join(shared_root(spark), "churnlens", "warehouse", name)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
        return cls(spark, name)

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def fresh_folder(self, table: str) -> str:
        """A new folder for rows of ``table``, beside the database's own."""
        return f"{self.spark.catalog.getDatabase(self.database).locationUri.rstrip('/')}/{table}-{uuid.uuid4().hex}"

    def replace(self, df: DataFrame, table: str) -> DataFrame:
        """Materialise ``df`` as ``table``, replacing an old one; returns the stored table.

        The rows are written in full before the catalog changes, so a write that fails leaves the old table.
        """
        name, folder = self.name(table), self.fresh_folder(table)
        df.write.parquet(folder)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.catalog.createTable(name, path=folder, source="parquet")
        return self.spark.table(name)

    def create(self, df: DataFrame, table: str) -> DataFrame:
        """Materialise ``df`` as ``table``; fails if the table already exists."""
        df.write.mode("errorifexists").format("parquet").saveAsTable(self.name(table))
        return self.spark.table(self.name(table))

    def append(self, df: DataFrame, table: str) -> DataFrame:
        df.write.mode("append").format("parquet").saveAsTable(self.name(table))
        return self.spark.table(self.name(table))

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def rewrite(self, table: str, transform, drop_previous: bool = False) -> DataFrame:
        """Replace ``table`` by ``transform(table)`` without ever leaving it incomplete.

        Spark cannot overwrite a table it is reading. The result is written in full to a new
        folder, and then one catalog operation points the table at it: stopped at any moment,
        the job leaves the complete old or the complete new rows under the table's name. The old
        folder stays unless ``drop_previous`` (for tables this run created itself).
        """
        name, folder = self.name(table), self.fresh_folder(table)
        detail = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        previous = detail.where("col_name = 'Location'").first()["data_type"]
        transform(self.table(table)).write.parquet(folder)
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        self.spark.catalog.refreshTable(name)
        if drop_previous:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(previous)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        return self.table(table)


def ingest(spark: SparkSession, data_dir: str, warehouse: Warehouse, tables=RETENTION_TABLES) -> DataFrame:
    """Load raw tables into the warehouse with declared schemas, NaN turned into NULL.

    Returns (table_name, rows_read, rows_loaded, nan_to_null). Counts come from one
    aggregate per table over the raw rows and one over the stored table.
    """
    reports = []
    for name in tables:
        raw = read_declared(spark, table_path(data_dir, name), name)
        floats = [f.name for f in raw.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
        nan_count = sum((F.isnan(F.col(c)).cast("long") for c in floats), F.lit(0).cast("long"))
        stats = raw.agg(F.count(F.lit(1)).alias("n"), F.sum(nan_count).alias("nan")).first()
        cleaned = raw.select(
            *[F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name) if f.name in floats else F.col(f.name)
              for f in raw.schema.fields]
        )
        stored = warehouse.replace(cleaned, name)
        loaded = stored.count()
        reports.append((name, int(stats["n"]), int(loaded), int(stats["nan"] or 0)))
    schema = "table_name string, rows_read bigint, rows_loaded bigint, nan_to_null bigint"
    return spark.createDataFrame(reports, schema)
