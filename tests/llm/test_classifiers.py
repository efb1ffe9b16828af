"""Language and toxicity on held-out documents, and on odd rows."""

import zlib

import pytest

from clientlens.llm import language, toxicity
from tests.conftest import sample_dir

ODD = [(1, None), (2, ""), (3, "12 %% 34"), (4, "x" * 300_000), (5, "a"), (5, "a"), (None, "der die das")]


@pytest.fixture(scope="module")
def corpus():
    return sample_dir("sf0.1")


def test_languages_of_held_out_documents(spark, corpus):
    truth = spark.read.parquet(f"{corpus}/documents.parquet").where("lang is not null and length(text) > 200").select("doc_id", "lang")
    found = language.document_languages(spark, corpus).join(truth, "doc_id").where("held_out")
    right = found.selectExpr("avg(cast(lang = lang_pred as double)) right", "min(score) low", "max(score) high").first()
    assert right.right > 0.97 and 0 <= right.low <= right.high <= 1


def test_toxicity_ranks_held_out_documents(spark, corpus):
    labels = spark.read.parquet(f"{corpus}/labels.parquet").where("toxic is not null")
    rows = toxicity.document_toxicity(spark, corpus).join(labels, "doc_id").where("held_out").select("score", "toxic").collect()
    toxic, clean = [r.score for r in rows if r.toxic], [r.score for r in rows if not r.toxic]
    assert sum(a > b for a in toxic for b in clean) > 0.95 * len(toxic) * len(clean)


def test_held_out_documents_follow_the_checksum_of_their_id(spark):
    folder = sample_dir("sf0.001")
    ids = sorted(r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect())
    for job, held_out in ((language.document_languages, lambda crc: crc % 3 == 1), (toxicity.document_toxicity, lambda crc: crc % 5 == 0)):
        found = sorted((r.doc_id, r.held_out) for r in job(spark, folder).collect())
        assert found == [(i, held_out(zlib.crc32(str(i).encode()))) for i in ids]


def test_odd_texts(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string").selectExpr("*", "1 score", "2 lang_pred")
    known = language.learn(spark.createDataFrame([("the and of", "en"), ("der die das", "de"), (None, "fr"), ("x", None)], "text string, lang string"))
    assert set(known) == {"en", "de"}
    found = [(r.doc_id, r.lang_pred) for r in language.predict(docs, known).collect()]
    assert found[:3] == [(1, "und"), (2, "und"), (3, "und")] and found[6] == (None, "de") and len(found) == len(ODD)
    assert {r.lang_pred for r in language.predict(docs, {}).collect()} == {"und"}
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert {(r.score, r.predicted) for r in toxicity.score(docs, toxicity.learn(none, none)).collect()} == {(0.0, 0)}
    one = spark.createDataFrame([(1, "", 1), (2, "", 0), (3, None, 1), (4, "abc", None)], "doc_id long, text string, toxic int")
    assert toxicity.score(docs, toxicity.learn(one, one)).count() == len(ODD)
    assert toxicity.score(none, toxicity.learn(one, one)).count() == language.predict(none, known).count() == 0
