"""Joins with hot keys give what a plain join gives, and spread the rows of those keys."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from clientlens.operators.hot_keys import hot_results, join_results, left_join_spread


@pytest.fixture
def shuffled_joins(spark):
    """No broadcasts, no adaptive changes: every join deals its rows by key."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_hot_keys_join_like_others(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["hot", None, f"k{rng.randrange(4000)}"])) for i in range(9000)]
    df = spark.createDataFrame(rows, "id long, key string")
    results = df.where("key is not null and key != 'k7'").groupBy("key").agg(F.min("id").alias("least"), F.count("id").alias("n"))
    hot = hot_results(results, "n", df.count())
    assert [r.key for r in hot] == ["hot"]
    joined = join_results(df, results, "key", hot)
    assert joined.columns == ["key", "id", "least", "n"]
    assert sorted(joined.collect()) == sorted(df.join(results, "key").collect())
    assert sorted(join_results(df, results, "key", []).collect()) == sorted(joined.collect())


def test_left_join_spreads_hot_and_missing_keys(spark, shuffled_joins):
    rng = random.Random(2)
    keys = ["noemail@mailpost.example", "", None, *[f"k{i}" for i in range(3000)]]
    rows = [(i, rng.choices(keys, [900, 900, 900, *[1] * 3000])[0]) for i in range(20_000)]
    df = spark.createDataFrame(rows, "id long, address string")
    known = spark.createDataFrame([(k, f"{k}!") for k in keys if k != "" and k is not None and not k.endswith("7")], "_key string, found string")
    joined = left_join_spread(df, known, "address")
    assert joined.columns == ["id", "address", "found"]
    plain = df.join(known, F.col("address") == F.col("_key"), "left").select("id", "address", "found")
    assert sorted(joined.collect()) == sorted(plain.collect())

    def largest_task(result):
        sizes = [r["count"] for r in result.groupBy(F.spark_partition_id()).count().collect()]
        return max(sizes) / statistics.median(sizes)

    assert largest_task(plain) > 2 and largest_task(joined) < 1.5


def test_left_join_with_a_condition(spark, shuffled_joins):
    df = spark.createDataFrame([(1, 5), (1, 9), (2, 5), (None, 5)], "id long, at long")
    spans = spark.createDataFrame([(1, 0, 6, "a"), (1, 6, 9, "b"), (2, 6, 7, "c")], "_key long, low long, high long, name string")
    joined = left_join_spread(df, spans, "id", met=(F.col("low") <= F.col("at")) & (F.col("at") < F.col("high")))
    assert sorted(((r.id or 0, r.at, r.name) for r in joined.collect())) == [(0, 5, None), (1, 5, "a"), (1, 9, None), (2, 5, None)]
