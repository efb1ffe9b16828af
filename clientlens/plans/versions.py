"""Customer version jobs: latest versions, version history and the customer master."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens import schemas
from clientlens.operators.hot_keys import key_counts
from clientlens.operators.spend import dedupe_sales
from clientlens.operators.versions import latest_versions, merge_versions, version_history, with_version_in_force
from clientlens.plans.inputs import Inputs
from clientlens.session import work_dir
from clientlens.sources.folders import numbered_folders
from clientlens.sources.sinks import write_parquet


def latest_customer_versions(spark: SparkSession, root: str) -> DataFrame:
    return latest_versions(Inputs(spark, root).raw_customers)


def customer_version_history(spark: SparkSession, root: str) -> DataFrame:
    return version_history(Inputs(spark, root).raw_customers)


SALES_WITH_VERSION_COLUMNS = ["transaction_id", "SalesCustomerID", "transaction_datetime", "sales_amt"]


def sales_with_version(sales: DataFrame, customers: DataFrame) -> DataFrame:
    sales = sales.select(*SALES_WITH_VERSION_COLUMNS)
    return with_version_in_force(dedupe_sales(sales).drop("copies"), customers, counts=key_counts(sales, "SalesCustomerID"))


def sales_with_customer_version(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction once, with the customer record version in force when it was made."""
    inp = Inputs(spark, root)
    return sales_with_version(inp.sales, inp.raw_customers)


def write_sales_with_version(spark: SparkSession, sales_path: str, customers_path: str, out_path: str, num_files: int | None = None) -> None:
    """Overwrite ``out_path`` with the sales fact table keyed by transaction."""
    from clientlens.sources.tables import read_customer_records, read_sales_facts

    facts = sales_with_version(read_sales_facts(spark, sales_path), read_customer_records(spark, customers_path))
    write_parquet(facts, out_path, num_files)


def write_version_history(spark: SparkSession, customers_path: str, out_path: str) -> None:
    """Overwrite ``out_path`` with the version history keyed by (CustomerID, version).

    The output is a function of the input rows only, so a re-run on the same
    input writes the same table.
    """
    from clientlens.sources.tables import read_customer_records

    history = version_history(read_customer_records(spark, customers_path))
    write_parquet(history.repartition("CustomerID").sortWithinPartitions("CustomerID", "version"), out_path)


@dataclass
class MergeReport:
    version: int
    path: str
    skipped_null_ids: int


class CustomerMaster:
    """A customer master table keyed by CustomerID, stored in hash buckets of that id.

    Each merge writes a numbered version under ``root`` that holds only the buckets its batch
    touches, so its cost follows the batch, not the master. Readers take every bucket
    from the newest finished version that has it. A merge keeps, per id, the version that the
    latest-version order prefers, so merging batches in any order, or a batch twice, gives the
    same master. Older versions stay readable; ``superseded`` names the folders that the newest
    one no longer needs.

    ``buckets`` counts only for a new master: choose it so that one bucket fits a task. One merge
    may run at a time.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        made = numbered_folders(spark, root.rstrip("/"), "buckets", complete=False)
        self.buckets = next(iter(made), buckets)
        self.root = f"{root.rstrip('/')}/buckets={self.buckets}"

    def versions(self) -> list[int]:
        return list(numbered_folders(self.spark, self.root, "v"))

    def _folders(self, version: int | None = None) -> tuple[dict[int, str], list[str]]:
        """The folder of every bucket as of ``version``, and the older folders they replace."""
        current: dict[int, str] = {}
        replaced = []
        for number, path in numbered_folders(self.spark, self.root, "v").items():
            if version is None or number <= version:
                written = numbered_folders(self.spark, path, "bucket", complete=False)
                replaced += [current[b] for b in written if b in current]
                current.update(written)
        return current, replaced

    def superseded(self) -> list[str]:
        return self._folders()[1]

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schemas.CUSTOMER_RECORDS)
        return self.spark.read.schema(schemas.CUSTOMER_RECORDS).parquet(*folders)

    def read(self, version: int | None = None) -> DataFrame:
        """The master as of ``version``, by default the newest."""
        return self._read(list(self._folders(version)[0].values()))

    def merge(self, batch: DataFrame) -> MergeReport:
        bucket = F.when(F.col("CustomerID").isNotNull(), F.pmod(F.hash("CustomerID"), F.lit(self.buckets)))
        rows = {r["bucket"]: r["count"] for r in batch.groupBy(bucket.alias("bucket")).count().collect()}
        skipped = rows.pop(None, 0)
        stored = self._read([path for b, path in self._folders()[0].items() if b in rows])
        version = max(self.versions(), default=0) + 1
        path = f"{self.root}/v={version:08d}"
        merged = merge_versions(stored, batch).withColumn("bucket", bucket)
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        return MergeReport(version, path, skipped)


def upsert_customer_master(spark: SparkSession, root: str) -> DataFrame:
    """Merge the customer export into a fresh master table and return the master."""
    master = CustomerMaster(spark, work_dir(spark, "customer_master"))
    master.merge(Inputs(spark, root).raw_customers)
    return master.read()


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the version jobs return, used by the tests to check the Spark plans.

_COLUMNS = ", ".join(schemas.CUSTOMER_COLUMNS)
_NEWEST_FIRST = ", ".join(["ModifiedDate DESC NULLS LAST"] + [f"{c} DESC NULLS LAST" for c in schemas.CUSTOMER_COLUMNS])
_OLDEST_FIRST = ", ".join(["ModifiedDate ASC NULLS FIRST"] + [f"{c} ASC NULLS FIRST" for c in schemas.CUSTOMER_COLUMNS])

LATEST_CUSTOMER_VERSIONS_SQL = f"""
SELECT * FROM customer_records WHERE CustomerID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY {_NEWEST_FIRST}) = 1
"""

CUSTOMER_VERSION_HISTORY_SQL = f"""
SELECT CustomerID, CAST(row_number() OVER w AS INTEGER) AS version, ModifiedDate,
       lead(ModifiedDate) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current,
       EmailAddress, MobilePhone, Postcode
FROM (SELECT DISTINCT {_COLUMNS} FROM customer_records WHERE CustomerID IS NOT NULL) d
WINDOW w AS (PARTITION BY CustomerID ORDER BY {_OLDEST_FIRST})
"""

SALES_WITH_CUSTOMER_VERSION_SQL = f"""
WITH v AS (SELECT *, CAST(row_number() OVER (PARTITION BY CustomerID ORDER BY {_OLDEST_FIRST}) AS INTEGER) AS version
           FROM (SELECT DISTINCT {_COLUMNS} FROM customer_records WHERE CustomerID IS NOT NULL) d),
     s AS (SELECT DISTINCT transaction_id, SalesCustomerID, transaction_datetime, sales_amt FROM sales_facts)
SELECT s.*, v.version, v.CustomerListID, v.Postcode, v.State
FROM s LEFT JOIN v ON v.CustomerID = s.SalesCustomerID
  AND (v.version = 1 OR v.ModifiedDate IS NULL OR v.ModifiedDate <= s.transaction_datetime)
QUALIFY row_number() OVER (PARTITION BY s.transaction_id ORDER BY v.version DESC) = 1
"""
