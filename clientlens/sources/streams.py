"""Streaming readers: tables read as files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clientlens import schemas


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read Parquet files arriving under ``path`` as a stream.

    ``path`` is a folder that receives files, or a single file, which is then
    watched in its folder by name.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).load(folder or "/")
    return reader.load(path)


def customer_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_file_stream(spark, path, schemas.CUSTOMER_RECORDS, max_files_per_trigger)


def sales_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_file_stream(spark, path, schemas.SALES_FACTS, max_files_per_trigger)
