"""The corpus pipeline from raw documents to packed sequences."""

import tempfile

import corpus_pipeline
from tests.conftest import sample_dir


def test_stages_keep_columns_and_clean_documents(spark):
    docs = spark.read.parquet(f"{sample_dir('sf0.001')}/documents.parquet")
    left, counts = docs, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, sample_dir("sf0.001"))
        assert left.schema.names == docs.schema.names
        counts.append(left.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] <= counts[4]
    assert counts[2] > 0.7 * counts[0]


def test_run_packs_what_is_left(spark):
    packed = corpus_pipeline.run(spark, sample_dir("sf0.001"))
    rows = packed.groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert rows and max(r[1] for r in rows) <= 4096
    assert packed.where("ids IS NULL OR octet_length(ids) != 4 * length").count() == 0


def test_null_empty_and_very_long_texts(spark):
    words = [f"w{i}" for i in range(60_000)]
    plain = " ".join(words[:40])
    rows = [
        (1, None, None, None, None), (2, "", "en", "a", 0), (None, plain, "en", None, 1), (3, " ".join(words), "de", "a", 2), (4, "x" * 400_000, "en", "a", 3),
        (5, plain, "en", "b", 4), (5, plain, "en", "b", 4), (6, " ".join(words[100:160]), None, "b", None),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for docs, kept in ((rows, 3), ([], 0)):
        folder = tempfile.mkdtemp(prefix="corpus-")
        spark.createDataFrame(docs, schema).write.parquet(f"{folder}/documents.parquet")
        left = spark.read.parquet(f"{folder}/documents.parquet")
        for _, stage in corpus_pipeline.STAGES[:3]:
            left = stage(spark, left, folder)
        texts = [r.text for r in left.select("text").collect()]
        assert len(texts) == len(set(texts)) == kept
        packed = corpus_pipeline.run(spark, folder)
        assert packed.isEmpty() == (not docs)
