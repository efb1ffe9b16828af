"""Batch readers with declared column types.

A location may be one file, a folder of part files or a glob; Parquet is the
default format and gzip CSV with a header is accepted as well. Types are never
inferred from values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clientlens import schemas
from clientlens.functions.dates import parse_birth_date


# Quotes are doubled inside quoted text, nulls are \\N, and only \\n ends a line.
CSV_OPTIONS = {"header": True, "nullValue": "\\N", "escape": '"', "lineSep": "\n"}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", **options) -> DataFrame:
    """Read one table with a declared schema, selecting its columns in schema order.

    CSV columns are found by their header names, in any order and case, read as text and
    then cast; further columns are ignored."""
    if fmt == "csv":
        text = spark.read.options(**{**CSV_OPTIONS, "multiLine": True, **options}).csv(path)
        found = {name.strip().lower(): name for name in reversed(text.columns)}
        missing = [f.name for f in schema.fields if f.name.lower() not in found]
        if missing:
            raise ValueError(f"{path} has no column {', '.join(missing)}; its header names {', '.join(text.columns)}")
        return text.select([F.col(f"`{found[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema.fields])
    df = spark.read.schema(schema).options(**options).load(path, format=fmt)
    return df.select([f.name for f in schema.fields])


def read_customer_records(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The raw customer export, DateOfBirth still text."""
    return read_table(spark, path, schemas.CUSTOMER_RECORDS, fmt, **options)


def load_customer_records(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The customer export with DateOfBirth parsed into a date; nothing filtered."""
    return parse_customer_dates(read_customer_records(spark, path, fmt, **options))


def parse_customer_dates(raw: DataFrame) -> DataFrame:
    """Turn the DateOfBirth text of raw customer rows into a date."""
    return raw.withColumn("DateOfBirth", parse_birth_date("DateOfBirth"))


def read_sales_facts(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Sales facts as stored, re-sent copies included."""
    return read_table(spark, path, schemas.SALES_FACTS, fmt, **options)


def with_sales_year(sales: DataFrame) -> DataFrame:
    """Add ``year``, the calendar year of each sale, as an integer."""
    return sales.withColumn("year", F.year("transaction_datetime").cast("int"))


def load_sales_facts(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Sales facts with each sale's calendar year; nothing filtered."""
    return with_sales_year(read_sales_facts(spark, path, fmt, **options))


def read_lookup_files(spark: SparkSession, path: str) -> DataFrame:
    """The lookup files table: one row per file, its whole text in ``body``."""
    return read_table(spark, path, schemas.LOOKUP_FILES)
