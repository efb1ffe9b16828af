"""Percentiles of a numeric column, exact or approximate, without gathering
all values into one task.

The exact discrete percentile is found by refinement over values persisted
once. Each round takes two values near the answer from a mergeable quantile
sketch and counts the values around them. Either one of the two is the answer,
or the search goes on strictly between, below or above them, until few values
are left to sort. Only counts and these few values reach the driver.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientlens.session import Scratch

DEFAULT_ACCURACY = 10_000


def exact_percentile_value(values: DataFrame, col: str, q: float, accuracy: int = DEFAULT_ACCURACY, few: int = 10_000):
    """The smallest value v with at least ``q`` of all values <= v, or None without values.

    Runs now; at most ``few`` values are sorted in the end, however often each occurs."""
    if not 0.0 <= q <= 1.0:
        raise ValueError("q must lie between 0 and 1")
    v = F.col("_v")
    present = values.where(F.col(col).isNotNull()).select(F.col(col).alias("_v")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        part, n = present, present.count()
        k = max(1, math.ceil(Decimal(repr(q)) * n))
        while n > few:
            at, margin = k / n, min(0.1, 3.0 / accuracy)
            a, b = part.agg(F.percentile_approx("_v", [max(0.0, at - margin), min(1.0, at + margin)], accuracy)).first()[0]
            ends = [v < F.lit(a), v <= F.lit(a), v < F.lit(b), v <= F.lit(b)]
            below_a, upto_a, below_b, upto_b = part.agg(*[F.count_if(e) for e in ends]).first()
            if below_a < k <= upto_a:
                return a
            if below_b < k <= upto_b:
                return b
            if k <= below_a:
                part, n = part.where(ends[0]), below_a
            elif k <= below_b:
                part, n, k = part.where(~ends[1] & ends[2]), below_b - upto_a, k - upto_a
            else:
                part, n, k = part.where(~ends[3]), n - upto_b, k - upto_b
        return sorted(r[0] for r in part.collect())[k - 1] if n else None
    finally:
        present.unpersist()


def exact_percentile(values: DataFrame, col: str, q: float, accuracy: int = DEFAULT_ACCURACY, out: str = "value") -> DataFrame:
    """``exact_percentile_value`` as a table of one row ``out``, null when there are no
    values; the column keeps its type."""
    schema = T.StructType([T.StructField(out, values.schema[col].dataType)])
    return values.sparkSession.createDataFrame([(exact_percentile_value(values, col, q, accuracy),)], schema)


def exact_percentile_by(values: DataFrame, col: str, by: str, q: float, scratch: Scratch) -> DataFrame:
    """``by, rows, value``: the exact discrete percentile of each group, whatever its size.

    Distinct values with their counts are written in sorted ranges. Running totals over the
    ranges show which one holds a group's percentile, and only that range is searched. Rows
    without a value are ignored; a null group counts as a group.
    """
    counts = values.where(F.col(col).isNotNull()).groupBy(by, F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranges = scratch.write(counts.repartitionByRange(by, "value").withColumn("part", F.spark_partition_id()), "ranges")
    group = Window.partitionBy(by)
    target = F.ceil(F.lit(Decimal(repr(q))) * F.col("rows"))
    holding = (
        ranges.groupBy(by, "part").agg(F.sum("n").alias("in_part"))
        .withColumns({"upto": F.sum("in_part").over(group.orderBy("part")), "rows": F.sum("in_part").over(group)})
        .withColumns({"before": F.col("upto") - F.col("in_part"), "k": F.greatest(F.lit(1), target)})
        .where((F.col("before") < F.col("k")) & (F.col("k") <= F.col("upto")))
        .select(F.col(by).alias("_by"), F.col("part").alias("_part"), "rows", "before", "k")
    )
    found = ranges.join(holding, (F.col("part") == F.col("_part")) & F.col(by).eqNullSafe(F.col("_by")))
    running = F.col("before") + F.sum("n").over(group.orderBy("value"))
    return (
        found.withColumn("_reached", running >= F.col("k")).where("_reached")
        .groupBy(by).agg(F.first("rows").alias("rows"), F.min("value").alias("value"))
    )


def approx_accuracy(relative_error: float) -> int:
    """Sketch accuracy that keeps rank errors within ``relative_error`` with room to spare."""
    return max(1, math.ceil(2.0 / relative_error))


def approx_percentiles(values: DataFrame, col: str, quantiles, relative_error: float) -> DataFrame:
    """Rows ``quantile, value`` (double), each value within ``relative_error`` in rank."""
    quantiles = [float(x) for x in quantiles]
    if relative_error <= 0:
        parts = [
            exact_percentile(values, col, x).select(F.lit(x).alias("quantile"), F.col("value").cast("double"))
            for x in quantiles
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    est = values.where(F.col(col).isNotNull()).agg(
        F.percentile_approx(col, quantiles, approx_accuracy(relative_error)).alias("vals")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in quantiles]).alias("quantile"), F.col("vals").alias("value"))
    return est.select(F.inline(pairs)).select(F.col("quantile"), F.col("value").cast("double"))


def approx_percentile_by(values: DataFrame, col: str, by: str, q: float, relative_error: float, out: str) -> DataFrame:
    """One row per ``by`` value with ``out`` within ``relative_error`` in rank of the q-th percentile."""
    return (
        values.where(F.col(col).isNotNull())
        .groupBy(by)
        .agg(F.percentile_approx(col, q, approx_accuracy(relative_error)).cast("double").alias(out))
    )
