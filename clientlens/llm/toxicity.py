"""Toxicity scores from a linear classifier on character n-grams.

Features are the distinct hashed n-grams of a whole text. Each is scaled by its naive
Bayes log-count ratio, the log of how much more often toxic texts have it than clean
ones, and a logistic regression weighs the scaled features. The fit takes at most
``FIT_ROWS`` labelled rows, chosen by a hash of their ids, in one task; its result is
an array of fixed size. Scoring covers every row where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens.llm.tables import id_remainder, read
from clientlens.llm.words import mix

FIT_ROWS = 8000
LENGTHS = (4, 5)
BUCKET_BITS = 18
STEPS = 60
#: Pull of each weight towards 0, in labelled rows.
PENALTY = 0.3

_FOLD = np.arange(256, dtype=np.uint64) + np.uint64(1)
_FOLD[ord("A") : ord("Z") + 1] += np.uint64(32)
_FOLD[0x09:0x0E] = _FOLD[0x20]
_CODES = np.random.default_rng(1).integers(1, 2**63, max(LENGTHS), dtype=np.uint64) | np.uint64(1)


def features(text: str | None) -> np.ndarray:
    """Buckets of the text's distinct n-grams."""
    raw = _FOLD[np.frombuffer(f" {text or ''} ".encode("utf-8", "replace"), np.uint8)]
    seen = np.zeros(1 << BUCKET_BITS, bool)
    for at in range(0, len(raw), 1 << 18):
        part = raw[at : at + (1 << 18) + max(LENGTHS) - 1]
        for n in LENGTHS:
            grams = sum(part[i : max(i, len(part) - n + 1 + i)] * _CODES[i] for i in range(n)) if len(part) >= n else part[:0]
            seen[(mix(grams) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)] = True
    return np.flatnonzero(seen).astype(np.int32)


def fit(found: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weight of each bucket and the intercept, from the features of texts with labels 1 (toxic) and 0."""
    sizes = np.array([len(f) for f in found])
    places, starts = np.concatenate(found), np.concatenate([[0], np.cumsum(sizes)[:-1]])
    size, empty = 1 << BUCKET_BITS, sizes == 0
    scale = 1 / np.sqrt(np.maximum(sizes, 1))
    toxic = np.bincount(places, np.repeat(labels, sizes), size)
    clean = np.bincount(places, minlength=size) - toxic
    ratio = np.log((toxic + 1) / (labels.sum() + 2)) - np.log((clean + 1) / (len(labels) - labels.sum() + 2))
    weights, slopes = np.zeros(size), np.full(size, 1e-8)
    intercept = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    for _ in range(STEPS if len(places) else 0):
        sums = np.add.reduceat((weights * ratio)[places], np.minimum(starts, len(places) - 1))
        error = 1 / (1 + np.exp(-(np.where(empty, 0, sums) * scale + intercept))) - labels
        slope = ratio * np.bincount(places, np.repeat(error * scale, sizes), size) / len(labels) + PENALTY / len(labels) * weights
        slopes += slope**2
        weights -= 0.5 * slope / np.sqrt(slopes)
        intercept -= 0.5 * error.mean()
    return weights * ratio, float(intercept)


def learn(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit on texts of ``docs(doc_id, text)`` that ``labels(doc_id, toxic)`` names; rows without
    a label or text don't count. Without any, every text scores 0."""
    chosen = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("double")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)
    # The chosen ids are few by FIT_ROWS, so only their texts leave the tasks that read them.
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"buckets": [features(t).tobytes() for t in batch["text"]], "toxic": batch["toxic"]})

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = list(batches)
        if sum(map(len, rows)):
            rows = pd.concat(rows)
            weights, intercept = fit([np.frombuffer(b, np.int32) for b in rows["buckets"]], rows["toxic"].to_numpy())
            yield pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()], "intercept": [intercept]})

    # The task that fits gets bucket numbers, of which a text has a bounded number, not texts.
    model = sample.mapInPandas(found, "buckets binary, toxic double").repartition(1).mapInPandas(fitted, "weights binary, intercept double").collect()
    if not model:
        return np.zeros(1 << BUCKET_BITS, np.float32), -np.inf
    return np.frombuffer(model[0].weights, np.float32), model[0].intercept


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``doc_id, score, predicted`` for each row of ``docs(doc_id, text)``; a null text
    counts as empty and scores by the intercept alone. Repeated rows are scored each."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, intercept = shared.value
        for batch in batches:
            found = (features(t) for t in batch["text"])
            with np.errstate(over="ignore"):
                likely = [1 / (1 + np.exp(-(weights[f].sum(dtype=float) / np.sqrt(max(len(f), 1)) + intercept))) for f in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": likely})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scores = docs.select("doc_id", "text").mapInPandas(scored, f"doc_id {id_type}, score double")
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of ``folder``; a fifth of the ids is held out from learning."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    out = score(docs, learn(docs, labels.where(id_remainder("doc_id", 5) != 0)))
    return out.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
