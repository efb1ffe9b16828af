"""The input tables of a job, read once per job from one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clientlens.sources.lookups import Lookups
from clientlens.sources.tables import (
    parse_customer_dates,
    read_customer_records,
    read_lookup_files,
    read_sales_facts,
    table_path,
)


class Inputs:
    """Lazily read tables of a folder: raw and date-parsed customers, sales and lookups."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    @cached_property
    def raw_customers(self) -> DataFrame:
        return read_customer_records(self.spark, self.path("customer_records"))

    @cached_property
    def customers(self) -> DataFrame:
        return parse_customer_dates(self.raw_customers)

    @cached_property
    def sales(self) -> DataFrame:
        return read_sales_facts(self.spark, self.path("sales_facts"))

    @cached_property
    def lookup_files(self) -> DataFrame:
        return read_lookup_files(self.spark, self.path("lookup_files"))

    @cached_property
    def lookups(self) -> Lookups:
        return Lookups(self.lookup_files)
