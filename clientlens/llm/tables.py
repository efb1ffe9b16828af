"""Reading a corpus folder, fixed splits of rows by id, and places of rows in an order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientlens.session import Scratch


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def id_remainder(column: str, divisor: int):
    """CRC-32 of the id as text modulo ``divisor``: a fixed split of rows by id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def numbered(df: DataFrame, order: Sequence[Column], scratch: Scratch, table: str) -> DataFrame:
    """``df`` with ``place``, from 0: where each row stands when all are sorted by ``order``.

    Rows are dealt to tasks by range, so none sorts more than its share, and are written to
    ``table`` of ``scratch``. Only row counts by task are brought together. The order should
    tell apart all rows, or else equal ones meet in one task.
    """
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the task's number above 33 bits of the row's place in it.
    stored = scratch.write(dealt.withColumn("place", F.monotonically_increasing_id()), table)
    part = F.shiftright("place", 33)
    sizes = stored.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    before = sizes.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"))
    at = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)
    return stored.join(F.broadcast(before), part == F.col("part")).select(*df.columns, at.alias("place"))
