"""Running yearly and peak spend over arriving sales.

Running totals per (customer, year) are kept in the stream's state store, so
a sale counts toward its transaction's year however late it arrives; there is
no watermark and nothing is dropped for lateness. Each micro-batch emits the
totals it changed, and the sink records them by batch id. The current total
of a key is its value from the latest batch that changed it. Every so many
batches all current totals are written as well, so a reader needs these and the
few batches since, however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clientlens.operators.filters import positive_sales
from clientlens.operators.spend import peak_spend
from clientlens.session import work_dir
from clientlens.sources.folders import numbered_folders
from clientlens.sources.streams import sales_stream
from clientlens.sources.tables import table_path

TOTALS = T.StructType(
    [
        T.StructField("SalesCustomerID", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("spend_per_year", T.DecimalType(28, 2)),
    ]
)
CHANGES = T.StructType([*TOTALS.fields, T.StructField("batch_id", T.LongType())])


def start_yearly_spend_stream(
    spark: SparkSession,
    source_path: str,
    changes_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = 100,
) -> StreamingQuery:
    """Start maintaining yearly positive spend of sales files arriving under ``source_path``.

    All current totals are written after every ``compact_every`` batches."""
    sales = sales_stream(spark, source_path, max_files_per_trigger)
    totals = positive_sales(sales).groupBy(
        "SalesCustomerID", F.year("transaction_datetime").cast("int").alias("year")
    ).agg(F.sum("sales_amt").alias("spend_per_year"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes_path}/batch_id={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            # A batch that runs again after a failure must not read the totals it overwrites.
            totals_now = current_yearly_spend(batch.sparkSession, changes_path, before=batch_id)
            totals_now.write.mode("overwrite").parquet(f"{changes_path}/upto={batch_id}")

    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_yearly_spend(spark: SparkSession, changes_path: str, before: int | None = None) -> DataFrame:
    """``SalesCustomerID, year, spend_per_year``: the latest total of every key.

    Starts from the newest written totals, or the newest of those of batches ``before`` one."""
    totals = numbered_folders(spark, changes_path, "upto")
    start = max((n for n in totals if before is None or n < before), default=-1)
    recent = [path for n, path in numbered_folders(spark, changes_path, "batch_id").items() if n > start]
    changes = spark.createDataFrame([], CHANGES)
    if recent:
        changes = spark.read.schema(CHANGES).option("basePath", changes_path).parquet(*recent)
    if start >= 0:
        written = spark.read.schema(TOTALS).parquet(totals[start]).withColumn("batch_id", F.lit(start).cast("bigint"))
        changes = changes.unionByName(written)
    return changes.groupBy("SalesCustomerID", "year").agg(
        F.max_by("spend_per_year", "batch_id").alias("spend_per_year")
    )


def _run(spark: SparkSession, root: str, name: str) -> str:
    base = work_dir(spark, name)
    query = start_yearly_spend_stream(spark, table_path(root, "sales_facts"), f"{base}/changes", f"{base}/checkpoint")
    query.awaitTermination()
    return f"{base}/changes"


def stream_yearly_spend(spark: SparkSession, root: str) -> DataFrame:
    """Run the yearly spend stream over the folder's sales until caught up; return the totals."""
    return current_yearly_spend(spark, _run(spark, root, "stream_yearly_spend"))


def stream_peak_spend(spark: SparkSession, root: str) -> DataFrame:
    """Peak yearly spend per buyer from the running yearly totals."""
    return peak_spend(current_yearly_spend(spark, _run(spark, root, "stream_peak_spend")))
