"""Predict next year's top spenders from past sales.

A logistic regression on a buyer's total spend and number of purchases so far, learned from
how earlier years turned out. Likelihoods rank buyers; they are estimates, not facts.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens import rules
from clientlens.operators import spend
from clientlens.operators.filters import positive_sales
from clientlens.operators.quantiles import exact_percentile_by, exact_percentile_value
from clientlens.plans.inputs import Inputs
from clientlens.session import Scratch
from clientlens.sources.sinks import write_parquet
from clientlens.sources.tables import read_sales_facts

FEATURES = ["log_spend", "log_purchases"]


def _standing(history: DataFrame, year: int) -> DataFrame:
    """Each buyer's features at the start of every year after its first sale, up to ``year``."""
    known = history.select("*", F.explode(F.sequence(F.col("year") + 1, F.lit(year))).alias("outcome_year"))
    return known.groupBy("SalesCustomerID", "outcome_year").agg(
        F.log1p(F.sum("spend_per_year").cast("double")).alias("log_spend"),
        F.log1p(F.sum("purchases").cast("double")).alias("log_purchases"),
    )


def _fit(examples: DataFrame) -> tuple[float, list[float]]:
    """Intercept and weights learned from ``top`` of the examples.

    Features are rounded to tenths and equal examples counted, so however many buyers there
    are, the regression sees a small table, in a fixed order: the same sales always give the
    same likelihoods. Without examples of both outcomes, buyers rank by past spend alone.
    """
    cells = examples.groupBy("top", *[F.round(c, 1).alias(c) for c in FEATURES]).agg(F.count(F.lit(1)).cast("double").alias("n"))
    cells = cells.repartition(1).sortWithinPartitions("top", *FEATURES)
    if cells.select("top").distinct().count() < 2:
        return 0.0, [1.0, 0.0]
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(cells.withColumn("top", F.col("top").cast("double")))
    model = LogisticRegression(labelCol="top", weightCol="n").fit(rows)
    return float(model.intercept), [float(w) for w in model.coefficients]


def top_spender_likelihood(sales: DataFrame, year: int, q: float = rules.THRESHOLD_QUANTILE) -> DataFrame:
    """``SalesCustomerID, likelihood`` of every buyer with a sale before ``year``.

    Sales from ``year`` on are never read."""
    start = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    scratch = Scratch(sales.sparkSession, "top_spenders")
    history = scratch.write(
        positive_sales(sales.where(F.col("transaction_datetime") < start))
        .groupBy("SalesCustomerID", F.year("transaction_datetime").alias("year"))
        .agg(F.sum("sales_amt").alias("spend_per_year"), F.count_distinct("transaction_id").alias("purchases")),
        "history",
    )
    thresholds = exact_percentile_by(history, "spend_per_year", "year", q, scratch).select(F.col("year").alias("outcome_year"), "value")
    outcomes = history.select("SalesCustomerID", F.col("year").alias("outcome_year"), "spend_per_year")
    standing = _standing(history, year)
    examples = (
        standing.join(thresholds, "outcome_year")
        .join(outcomes, ["SalesCustomerID", "outcome_year"], "left")
        .withColumn("top", F.coalesce(F.col("spend_per_year") >= F.col("value"), F.lit(False)))
    )
    intercept, weights = _fit(examples)
    logit = F.lit(intercept)
    for name, weight in zip(FEATURES, weights):
        logit = logit + F.col(name) * F.lit(weight)
    now = standing.where(F.col("outcome_year") == F.lit(year))
    return now.select("SalesCustomerID", (1 / (1 + F.exp(-logit))).alias("likelihood"))


def predict(sales: DataFrame, year: int = rules.THRESHOLD_YEAR, q: float = rules.THRESHOLD_QUANTILE) -> DataFrame:
    """``SalesCustomerID, likelihood, top_spender``: the prediction beside what happened.

    A buyer without a sale in the year is no top spender; nor is anyone while it has no sales."""
    actual = spend.yearly_spend(spend.sales_in_year(sales, year))
    threshold = exact_percentile_value(actual, "spend_per_year", q)
    top = actual.where(F.col("spend_per_year") >= F.lit(threshold)).select("SalesCustomerID", F.lit(True).alias("_top"))
    return top_spender_likelihood(sales, year, q).join(top, "SalesCustomerID", "left").select(
        "SalesCustomerID", "likelihood", F.coalesce("_top", F.lit(False)).alias("top_spender")
    )


def predict_top_spenders(spark: SparkSession, root: str) -> DataFrame:
    return predict(Inputs(spark, root).sales)


def area_under_roc(predictions: DataFrame) -> float:
    """How well ``likelihood`` ranks top spenders first: 1 is perfect, 0.5 is chance."""
    rows = predictions.select("likelihood", F.col("top_spender").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="likelihood").evaluate(rows)


def run_predict_top_spenders(
    spark: SparkSession, sales_path: str, out_path: str, year: int = rules.THRESHOLD_YEAR, q: float = rules.THRESHOLD_QUANTILE, num_files: int | None = None
) -> float:
    """Overwrite ``out_path`` with the predictions; return their area under the ROC curve."""
    write_parquet(predict(read_sales_facts(spark, sales_path), year, q), out_path, num_files)
    return area_under_roc(spark.read.parquet(out_path))
