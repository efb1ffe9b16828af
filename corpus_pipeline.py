"""Turn a folder of raw documents into packed training sequences.

Each stage reads what the stage before it wrote, so a lost executor costs one stage's
work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientlens.llm import mixing, near_texts, packing, quality, secrets
from clientlens.llm.tables import read
from clientlens.session import Scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and boilerplate documents, and boilerplate lines of the rest."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    return near_texts.drop_copies(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, tokens and keys in the texts."""
    return secrets.redact(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that token totals of the languages meet their target weights."""
    return mixing.mix(docs, mixing.by_language(docs), mixing.LANGUAGE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and place them in sequences of 4096 tokens."""
    return packing.pack(packing.pieces(docs, packing.default_tokenizer()))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicate removal", drop_near_copies),
    ("secret redaction", redact_secrets),
    ("language mixing", mix_languages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces."""
    scratch = Scratch(spark, "corpus")
    docs, before = read(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        table = name.replace(" ", "-")
        docs = scratch.write(stage(spark, docs, sf_dir), table)
        if before:
            scratch.remove(before)
        before = table
    return docs
