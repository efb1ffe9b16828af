"""Mixing rates: totals against their targets, and odd rows."""

import pytest
from pyspark.sql import functions as F

from clientlens.llm import mixing
from tests.conftest import sample_dir


@pytest.mark.parametrize("total", [None, 100_000])
def test_token_totals_meet_their_targets(spark, total):
    docs = spark.read.parquet(f"{sample_dir('sf0.01')}/documents.parquet")
    chosen = mixing.rates(docs, mixing.by_language(docs), mixing.LANGUAGE_WEIGHTS, total)
    size = chosen.agg(F.sum(F.col("rate") * F.col("tokens"))).first()[0]
    assert total is None or size == pytest.approx(total, rel=1e-3)
    soft = chosen.select(F.explode("membership").alias("domain", "p"), (F.col("rate") * F.col("tokens") / size).alias("share"))
    assert {r.domain: r.s for r in soft.groupBy("domain").agg(F.sum(F.col("p") * F.col("share")).alias("s")).collect()} == pytest.approx(mixing.LANGUAGE_WEIGHTS, abs=1e-3)
    hard = chosen.join(docs.select("doc_id", "lang"), "doc_id").groupBy("lang").agg((F.sum(F.col("rate") * F.col("tokens")) / size).alias("s"))
    assert {r.lang: r.s for r in hard.collect()} == pytest.approx(mixing.LANGUAGE_WEIGHTS, abs=0.03)
    assert chosen.where("rate < 0").isEmpty() and chosen.count() == docs.count()


def test_odd_rows(spark):
    rows = [(1, None, "en"), (2, "", None), (3, "the the", "en"), (3, "the the", "en"), (4, "zzz " * 20000, "xx"), (5, "der die", "de"), (None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 tokens", "2 p", "3 rate")
    chosen = mixing.rates(docs, mixing.by_language(docs), {"en": 0.5, "de": 0.5, "none": 0.2})
    assert chosen.count() == len(rows) and chosen.where("isnan(rate) or rate is null or rate < 0").isEmpty()
    mixed = mixing.mix(docs, mixing.by_language(docs), {"en": 0.2, "de": 0.8})
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() == 6
    assert {r.rate for r in mixing.rates(docs, mixing.by_language(docs), {"none": 1.0}).collect()} == {1.0}
    assert mixing.mix(docs.limit(0), mixing.by_language(docs.limit(0)), {"en": 1.0}).count() == 0
