"""Enrich customer export files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clientlens import rules, schemas
from clientlens.plans.enrichment import enrich
from clientlens.session import work_dir
from clientlens.sources.lookups import Lookups
from clientlens.sources.streams import customer_stream
from clientlens.sources.tables import parse_customer_dates, table_path


def start_enrich_stream(
    spark: SparkSession,
    source_path: str,
    lookups_path: str,
    output_path: str,
    checkpoint_path: str,
    list_id: int = rules.MAIN_LIST_ID,
    as_of=rules.AS_OF,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start enriching customer files arriving under ``source_path``.

    Each micro-batch is enriched as a batch DataFrame (lookups are static
    tables) and written as Parquet to ``output_path/batch_id=N``, replacing
    any partial attempt of that batch. Progress lives in ``checkpoint_path``.
    """
    stream = customer_stream(spark, source_path, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = enrich(parse_customer_dates(batch), Lookups.read(session, lookups_path), list_id, as_of)
        rows.write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_enriched(spark: SparkSession, output_path: str) -> DataFrame:
    """All enriched rows written so far by an enrichment stream."""
    schema = schemas_for_enriched(spark)
    return spark.read.schema(schema).parquet(output_path).select(*schemas.ENRICHED_COLUMNS)


def schemas_for_enriched(spark: SparkSession):
    from pyspark.sql import types as T

    types = {
        "CustomerID": T.LongType(),
        "CustomerListID": T.IntegerType(),
        "DateOfBirth": T.DateType(),
        "Age": T.LongType(),
    }
    fields = [T.StructField(c, types.get(c, T.StringType())) for c in schemas.ENRICHED_COLUMNS]
    return T.StructType(fields + [T.StructField("batch_id", T.LongType())])


def stream_enrich_customers(spark: SparkSession, root: str) -> DataFrame:
    """Run the enrichment stream over the folder's customer table until it is caught up."""
    base = work_dir(spark, "stream_enrich_customers")
    query = start_enrich_stream(
        spark, table_path(root, "customer_records"), table_path(root, "lookup_files"), f"{base}/out", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return read_enriched(spark, f"{base}/out")
