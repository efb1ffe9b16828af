"""Drawing documents that resemble a target text collection.

Texts are cut into words by a tokenizer's pre-tokenisation, a fixed split that needs no
training, with A-Z in lower case. Features are all runs of one to three words. Each falls
into one of ``BUCKETS`` by its CRC-32. A bucket's gain tells how much more often the target
has its features than the documents do, and a document's weight is the sum of its gains.
The documents with the highest weights, blurred by fixed Gumbel noise, are drawn, which is
a sample without replacement that follows the target's distribution.

Texts are split once; the buckets of their features are kept in a working table, as large as
the texts at most, since splitting costs more than reading it again. Only histograms of fixed
size are brought together. Very long texts are split in parts that share their border words.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens.llm.tables import numbered, read
from clientlens.session import Scratch

BUCKETS = 10_000
LONGEST = 3
MIN_WORDS = 20
PERCENT = 5
SEED = 42
PART_BYTES = 1 << 18

#: All ASCII signs but letters and digits; capitals count as signs, as texts are lower-cased first.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_SIGN = re.compile(_BETWEEN.encode())


@cache
def _splitter():
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    return Split(Regex(_BETWEEN), "removed")


@cache
def _zeros(power: int) -> np.ndarray:
    """What 2**``power`` zero bytes turn a CRC-32 into, for each value of each of its bytes."""
    values = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    if power:
        return _zeros_after(_zeros_after(values, power - 1), power - 1)
    return np.array([[crc32(b"\0", v) ^ crc32(b"\0") for v in row] for row in values.tolist()], np.uint32)


def _zeros_after(codes: np.ndarray, power: int) -> np.ndarray:
    table = _zeros(power)
    return table[0][codes & 255] ^ table[1][codes >> 8 & 255] ^ table[2][codes >> 16 & 255] ^ table[3][codes >> 24]


def _joined(left: np.ndarray, right: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of two byte strings in a row from those of each; ``sizes`` are the lengths of the right ones."""
    for power in range(int(sizes.max(initial=0)).bit_length()):
        left = np.where(sizes >> power & 1, _zeros_after(left, power), left)
    return left ^ right


def _parts(text: bytes) -> Iterator[bytes]:
    """The text in parts of ``PART_BYTES`` or, where that would cut a word, some more."""
    at = 0
    while at < len(text):
        cut = _SIGN.search(text, at + PART_BYTES)
        end = cut.end() if cut else len(text)
        yield text[at:end]
        at = end


def feature_buckets(texts: Iterable[str | None]) -> Iterator[tuple[int, int, np.ndarray]]:
    """``place, n_words, buckets``: the text's place, its words, and the buckets of all its features.
    A text of several parts comes as often, each time with the features that end in that part."""
    words, parts, size = [], [], 0  # of the parts: place of the text, words taken over, first word
    for place, text in enumerate(texts):
        before: list[bytes] = []
        for part in _parts((text or "").encode("utf-8", "replace").translate(_LOWER)):
            parts.append((place, len(before), len(words)))
            words += before
            # As Latin-1 every byte is one sign, so the offsets are those of bytes.
            words += [part[a:b] for _, (a, b) in _splitter().pre_tokenize_str(part.decode("latin-1"))]
            before = words[max(parts[-1][2], len(words) - LONGEST + 1) :]
            size += len(part)
        if size >= PART_BYTES:
            yield from _buckets(words, parts)
            words, parts, size = [], [], 0
    yield from _buckets(words, parts)


def _buckets(words: list[bytes], parts: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, np.ndarray]]:
    codes, sizes = np.array([*map(crc32, words)], np.uint32), np.array([*map(len, words)], np.int64)
    found = np.zeros((len(words), LONGEST), np.uint32)
    found[:, 0] = last = codes
    for n in range(1, min(LONGEST, len(words))):
        spaced = _joined(last[:-1], np.uint32(crc32(b" ")), np.ones(len(last) - 1, np.int64))
        found[n:, n] = last = _joined(spaced, codes[n:], sizes[n:])
    places, taken, first = np.array(parts, np.int64).reshape(-1, 3).T
    many = np.diff(np.append(first, len(words)))
    place = np.arange(len(words)) - np.repeat(first, many)
    # A feature counts where it ends; words taken over from the part before end none again.
    real = (place[:, None] >= np.arange(LONGEST)) & (place >= np.repeat(taken, many))[:, None]
    ends = np.append(0, np.cumsum(real.sum(axis=1)))
    buckets = found[real] % BUCKETS
    for text, new, a, b in zip(places.tolist(), (many - taken).tolist(), first.tolist(), (first + many).tolist()):
        yield text, new, buckets[ends[a] : ends[b]]


def features(docs: DataFrame) -> DataFrame:
    """``doc_id, row, n_words, buckets`` for each row of ``docs(doc_id, row, text)``; buckets are the
    numbers of all its features' buckets as 16-bit integers."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n_words, buckets = np.zeros(len(batch), np.int64), [b""] * len(batch)
            for text, new, numbers in feature_buckets(batch["text"]):
                n_words[text] += new
                buckets[text] += numbers.astype("<u2").tobytes()
            yield batch[["doc_id", "row"]].assign(n_words=n_words, buckets=buckets)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "row", "text").mapInPandas(found, f"doc_id {id_type}, row long, n_words long, buckets binary")


def histogram(found: DataFrame) -> np.ndarray:
    """How many features of all rows of ``found(buckets)`` fall into each bucket. Runs now."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in batch["buckets"]:
                total += np.bincount(np.frombuffer(buckets, "<u2"), minlength=BUCKETS)
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": filled, "features": total[filled]})

    sums = found.select("buckets").mapInPandas(counted, "bucket int, features long").groupBy("bucket").agg(F.sum("features").alias("features"))
    out = np.zeros(BUCKETS, np.int64)
    for row in sums.collect():
        out[row.bucket] = row.features
    return out


def gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Gain of each bucket in thousandths, from feature counts; both sides start at one a bucket."""
    ours, theirs = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * ours / ((s + 1.0) * theirs))) for t, s in zip(target.tolist(), source.tolist())], np.int64)


def weigh(found: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id, row, n_words, n_features, weight`` for each row of ``features``."""
    shared = found.sparkSession.sparkContext.broadcast(gain)

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            buckets = batch.pop("buckets")
            sums = [shared.value[np.frombuffer(b, "<u2")].sum() for b in buckets]
            yield batch.assign(n_features=buckets.map(len) // 2, weight=sums)

    id_type = found.schema["doc_id"].dataType.simpleString()
    return found.mapInPandas(weighed, f"doc_id {id_type}, row long, n_words long, n_features long, weight long")


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the id; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def rank(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """``doc_id, row, n_features, weight, score, rank`` for each row of ``docs(doc_id, row, text)``;
    ``row`` is a number of its own.

    ``rank``, from 1, is set for the ``percent`` of the documents of at least ``MIN_WORDS`` words
    whose score is highest, ties going to the smaller doc_id, null first. Null texts have no
    words and weigh 0. Rows that repeat a doc_id are scored and drawn each. Empty tables on
    either side are allowed. Runs its passes when called.
    """
    scratch = Scratch(docs.sparkSession, "resampling")
    goal = histogram(features(target.select("text", F.lit(0).alias("doc_id"), F.lit(0).cast("long").alias("row"))))
    found = scratch.write(features(docs), "features")
    weighed = weigh(found, gains(goal, histogram(found)))
    scored = scratch.write(weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)), "scores")
    scratch.remove("features")
    drawn = scored.where(F.col("n_words") >= MIN_WORDS).count() * percent // 100
    order = [(F.col("n_words") < MIN_WORDS).asc(), F.col("score").desc(), F.col("doc_id").asc(), F.col("row").asc()]
    ranked = numbered(scored, order, scratch, "order")
    return ranked.select("doc_id", "row", "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))


def draw(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """The rows of ``docs(doc_id, text)`` that ``rank`` draws for ``target(text)``, all columns as they are."""
    scratch = Scratch(docs.sparkSession, "drawing")
    stored = scratch.write(docs.select(F.struct("*").alias("item"), "doc_id", "text", F.monotonically_increasing_id().alias("row")), "documents")
    chosen = rank(stored, target, percent, seed).where("rank is not null").select("row")
    return stored.join(chosen, "row").select("item.*")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents of ``folder`` by their likeness to its ``benchmark`` texts and rank
    the twentieth that is drawn."""
    docs = read(spark, folder, "documents").withColumn("row", F.monotonically_increasing_id())
    return rank(docs, read(spark, folder, "benchmark")).drop("row")
