"""Keyed warehouse tables that are merged into, bucket by bucket.

The rows of a table are dealt into buckets by a hash of their key. A merge reads and rewrites only the
buckets that its changes touch: their new rows are written to a new folder, and the catalog then points
each of these buckets at its new place. The catalog's list of buckets is the only thing that changes, so
the cost of a merge follows the changes, and no bucket is ever seen half written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.sources.warehouse import Warehouse

BUCKET = "key_bucket"


class KeyedTable:
    """A table of ``warehouse`` with one row for each value of ``key``.

    ``buckets`` counts only when the table is created; more of them make a merge of few changes
    cheaper. A null key is a key like any other.
    """

    def __init__(self, warehouse: Warehouse, table: str, key: str, buckets: int = 64):
        self.warehouse, self.table, self.key, self.buckets = warehouse, table, key, buckets
        self.name = warehouse.name(table)

    def rows(self) -> DataFrame:
        return self.warehouse.table(self.table).drop(BUCKET)

    def places(self) -> dict[int, str]:
        """Folder of each bucket that has been written."""
        found = {}
        for (spec,) in self.warehouse.spark.sql(f"SHOW PARTITIONS {self.name}").collect():
            number = int(spec.split("=")[1])
            detail = self.warehouse.spark.sql(f"DESCRIBE EXTENDED {self.name} PARTITION ({BUCKET} = {number})")
            found[number] = detail.where("col_name = 'Location'").first()["data_type"]
        return found

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Merge ``changes`` into the table, which is created if absent; returns all rows.

        ``combine`` makes one row per key from the old rows and the changes together. Where it can
        take the same changes twice, a merge that stopped part way is finished by running it again.
        Folders that buckets have left stay beside the table.
        """
        spark = self.warehouse.spark
        if not spark.catalog.tableExists(self.name):
            changes.limit(0).withColumn(BUCKET, F.lit(0)).write.format("parquet").partitionBy(BUCKET).saveAsTable(self.name)
            spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ('churnlens.buckets' = '{self.buckets}')")
        buckets = self._stored_buckets()
        bucket = F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")
        touched = [r[0] for r in changes.select(bucket).distinct().collect()]  # at most one number for each bucket
        if not touched:
            return self.rows()
        current = self.warehouse.table(self.table).where(F.col(BUCKET).isin(touched)).drop(BUCKET)
        merged = combine(current.unionByName(changes)).withColumn(BUCKET, bucket)
        folder = self.warehouse.fresh_folder(self.table)
        merged.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(folder)
        known = {int(spec.split("=")[1]) for (spec,) in spark.sql(f"SHOW PARTITIONS {self.name}").collect()}
        for number in touched:
            part, place = f"PARTITION ({BUCKET} = {number})", f"LOCATION '{folder}/{BUCKET}={number}'"
            spark.sql(f"ALTER TABLE {self.name} {part} SET {place}" if number in known else f"ALTER TABLE {self.name} ADD {part} {place}")
        spark.catalog.refreshTable(self.name)
        return self.rows()

    def _stored_buckets(self) -> int:
        properties = self.warehouse.spark.sql(f"SHOW TBLPROPERTIES {self.name}")
        return int(properties.where("key = 'churnlens.buckets'").first()["value"])
