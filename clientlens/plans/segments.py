"""Marketing segments of buyers by how recently, how often and how much they buy."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientlens.plans.inputs import Inputs
from clientlens.plans.profiles import profiles
from clientlens.session import Scratch
from clientlens.sources.lookups import Lookups
from clientlens.sources.sinks import write_parquet
from clientlens.sources.tables import read_customer_records, read_sales_facts

SEGMENTS = 5
AS_OF = "2018-07-01"
#: Searches from different starts; the best one counts.
STARTS = 6
_AXES = ("x", "y", "z")

Centres = list[tuple[float, ...]]


def _buyers(profile_rows: DataFrame, as_of: str) -> DataFrame:
    days = F.greatest(F.datediff(F.lit(as_of).cast("date"), F.to_date("last_purchase")), F.lit(0)).cast("bigint")
    return profile_rows.where(F.col("purchases") > 0).select("CustomerID", days.alias("recency_days"), "purchases", "total_spend")


def _with_position(buyers: DataFrame) -> DataFrame:
    """Add the axes: logarithms of the three measures, each with mean 0 and deviation 1."""
    logs = [F.log1p("recency_days"), F.log("purchases"), F.log(F.col("total_spend").cast("double"))]
    stats = buyers.agg(*[f(c) for c in logs for f in (F.mean, F.stddev_pop)]).first()
    axes = {}
    for i, (axis, log) in enumerate(zip(_AXES, logs)):
        mean, deviation = stats[2 * i], stats[2 * i + 1]
        # Sums of equal logarithms may leave a deviation of almost 0.
        axes[axis] = (log - F.lit(mean)) / F.lit(deviation) if deviation and deviation > 1e-9 else F.lit(0.0)
    return buyers.withColumns(axes)


def _nearest(centres: Centres) -> Column:
    """``d, centre``: squared distance and number of the nearest centre."""
    def distance(centre):
        return sum(((F.col(axis) - F.lit(at)) ** 2 for axis, at in zip(_AXES, centre)), F.lit(0.0))

    return F.array_min(F.array(*[F.struct(distance(c).alias("d"), F.lit(i).alias("centre")) for i, c in enumerate(centres)]))


def _search(placed: DataFrame, k: int) -> Centres:
    """Centres found on a grid of hundredths of a deviation, which bounds the table that all
    starts go over; a small grid gives way to the positions themselves."""
    def counted(*axes):
        return placed.groupBy(*axes).agg(F.count(F.lit(1)).cast("double").alias("n"))

    cells = counted(*[F.round(axis, 2).alias(axis) for axis in _AXES]).persist()
    try:
        if cells.count() < 1000:
            positions = counted(*_AXES).select(*_AXES).limit(k + 1).collect()
            if len(positions) <= k:
                return [tuple(p) for p in positions]
            points = counted(*_AXES)
        else:
            points = cells
        points = points.select(array_to_vector(F.array(*_AXES)).alias("features"), "n").persist()
        try:
            models = [KMeans(k=k, seed=seed, maxIter=40, weightCol="n").fit(points) for seed in range(STARTS)]
            best = min(models, key=lambda m: m.summary.trainingCost)
            return [tuple(map(float, c)) for c in best.clusterCenters()]
        finally:
            points.unpersist()
    finally:
        cells.unpersist()


def segment_buyers(profile_rows: DataFrame, k: int = SEGMENTS, as_of: str = AS_OF) -> DataFrame:
    """``CustomerID, recency_days, purchases, total_spend, segment`` of all customers who bought.

    Customers near each other on the three logarithmic scales share a segment (k-means).
    Segments are numbered from 1 by falling mean spend. With fewer than ``k`` different
    positions each is a segment. Runs the search when called.
    """
    buyers = Scratch(profile_rows.sparkSession, "segments").write(_buyers(profile_rows, as_of), "buyers")
    placed = _with_position(buyers)
    centres = _search(placed, k)
    if not centres:
        return buyers.withColumn("segment", F.lit(None).cast("int"))
    found = placed.withColumn("_centre", _nearest(centres)["centre"])
    spend = found.groupBy("_centre").agg(F.avg("total_spend").alias("mean"))
    order = spend.select("_centre", F.row_number().over(Window.orderBy(F.desc("mean"), "_centre")).alias("segment"))
    return found.join(F.broadcast(order), "_centre").select(*buyers.columns, "segment")


def segment_report(segments: DataFrame) -> DataFrame:
    """Size and mean recency, purchases and spend of each segment."""
    means = [F.avg(c).alias(f"mean_{c}") for c in ("recency_days", "purchases", "total_spend")]
    return segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"), *means).orderBy("segment")


def segment_customers(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return segment_buyers(profiles(inp.raw_customers, inp.sales, inp.lookups))


def run_segment_customers(
    spark: SparkSession, customers_path: str, sales_path: str, lookups_path: str, out_path: str,
    k: int = SEGMENTS, as_of: str = AS_OF, num_files: int | None = None,
) -> DataFrame:
    """Overwrite ``out_path`` with the segments as Parquet; returns their ``segment_report``."""
    rows = profiles(read_customer_records(spark, customers_path), read_sales_facts(spark, sales_path), Lookups.read(spark, lookups_path))
    write_parquet(segment_buyers(rows, k, as_of), out_path, num_files)
    return segment_report(spark.read.parquet(out_path))
