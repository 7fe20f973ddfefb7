"""Input tables of a job, loaded lazily from one folder with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from churnlens.sources.csv import read_csv
from churnlens.sources.tables import SCHEMAS, load, nan_to_null


class Inputs:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _t(self, name: str) -> DataFrame:
        return load(self.spark, self.data_dir, name)

    @cached_property
    def customers(self) -> DataFrame:
        return self._t("dim_customers")

    @cached_property
    def subscriptions(self) -> DataFrame:
        return self._t("fact_subscriptions")

    @cached_property
    def usage(self) -> DataFrame:
        return self._t("fact_usage_logs")

    @cached_property
    def tickets(self) -> DataFrame:
        return self._t("fact_support_tickets")

    @cached_property
    def reviews(self) -> DataFrame:
        return self._t("ticket_label_reviews")

    @cached_property
    def lexicon(self) -> DataFrame:
        return self._t("sentiment_lexicon")

    @cached_property
    def stop_words(self) -> DataFrame:
        return self._t("stop_words")

    @cached_property
    def snapshots(self) -> DataFrame:
        return self._t("profile_snapshots")

    @cached_property
    def documents(self) -> DataFrame:
        return self._t("documents")

    @cached_property
    def conversations(self) -> DataFrame:
        return self._t("conversations")


class CsvInputs(Inputs):
    """The same tables as headed CSV exports, ``<table>.csv`` each."""

    def _t(self, name: str) -> DataFrame:
        return nan_to_null(read_csv(self.spark, f"{self.data_dir.rstrip('/')}/{name}.csv", SCHEMAS[name]))
