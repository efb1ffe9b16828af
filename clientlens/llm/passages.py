"""Passages that repeat within or across documents.

Texts are cut into units: sentences, ended by ``.``, ``!`` or ``?`` before white space, or
by a line break. Units are normalised (A-Z lower-cased, white space collapsed) and hashed.
Of equal units in the whole corpus the earliest, by doc_id and place, stays. A run of
repeated units in a text is extended word by word into the unit before and the unit after
it, as far as they agree with those around the earliest copy, since a passage may begin or
end inside a sentence. It is a repeated passage if it then has at least ``MIN_WORDS``
words; a shorter one, such as a common short sentence, is left alone.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from itertools import takewhile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientlens.llm import words
from clientlens.llm.tables import read
from clientlens.operators.hot_keys import hot_results, join_results
from clientlens.session import Scratch

MIN_WORDS = 25

_UNIT = ("text", "place", "digest", "words", "start", "end")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_STOP = np.isin(np.arange(256), list(b".!?"))


def units(texts: pd.Series) -> pd.DataFrame:
    """``text, place, digest, words, start, end`` of each unit: place of its text and its place
    in it, hash, number of words, and offsets in code points, end exclusive."""
    parts = []
    for chunk in words.chunks(texts, lower=True):
        starts, ends, owner = chunk.words()
        if not len(starts):
            continue
        newlines = np.concatenate([[0], np.cumsum(chunk.data == 10)])
        last = _STOP[chunk.data[ends - 1]]
        last[:-1] |= newlines[starts[1:]] > newlines[ends[:-1]]
        last[-1] = True
        after = np.flatnonzero(last) + 1
        first = np.concatenate([[0], after[:-1]])
        points = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])
        base = points[chunk.bounds[owner[first]]]
        digest = words.runs(chunk.spans(starts, ends), first, after).view(np.int64)
        place = np.arange(len(first)) - np.searchsorted(owner[first], owner[first])
        columns = [chunk.first + owner[first], place, digest, after - first, points[starts[first]] - base, points[ends[after - 1]] - base]
        parts.append(pd.DataFrame(dict(zip(_UNIT, columns))))
    return pd.concat(parts) if parts else pd.DataFrame({c: np.zeros(0, np.int64) for c in _UNIT})


def agreement(unit: str, other: str, side: int) -> tuple[int, int]:
    """How many words two units share at their ends (side -1) or beginnings (side 1), and
    where in ``unit`` these words begin or end."""
    found = list(_WORD.finditer(unit.translate(_LOWER)))[::side]
    pairs = zip(found, _WORD.findall(other.translate(_LOWER))[::side])
    same = [m for m, _ in takewhile(lambda pair: pair[0][0] == pair[1], pairs)]
    return len(same), (same[-1].start() if side < 0 else same[-1].end()) if same else 0


def find(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, start, end, n_words, first_doc_id``: one row per repeated passage to remove
    from a row of ``docs(doc_id, text)``.

    Offsets are code points of the original text. first_doc_id is the document that keeps
    the passage's first unit. Texts without repeats, null and empty ones have no row. Of
    rows that share a doc_id one counts as the earlier, null ids as the earliest.
    """
    scratch = Scratch(docs.sparkSession, "passages")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = units(batch["text"])
            row, texts = found.pop("text").to_numpy(), batch["text"].tolist()
            unit = [texts[r][a:b] for r, a, b in zip(row.tolist(), found["start"].tolist(), found["end"].tolist())]
            yield found.assign(doc_id=batch["doc_id"].to_numpy()[row], row=batch["row"].to_numpy()[row], unit=np.array(unit, object))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    cuts = scratch.write(keyed.mapInPandas(cut, f"doc_id {id_type}, row long, place int, digest long, words int, start int, end int, unit string"), "units")
    total = cuts.count()
    at = F.struct("doc_id", "row", "place")
    first = scratch.write(
        cuts.groupBy("digest").agg(F.min(at).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1"), "repeated"
    )
    repeated = join_results(cuts.drop("unit"), first, "digest", hot_results(first, "copies", total)).where(
        (F.col("row") != F.col("first.row")) | (F.col("place") != F.col("first.place"))
    )
    run = F.col("place") - F.row_number().over(Window.partitionBy("row").orderBy("place"))
    here = F.when(F.col("first.row") == F.col("row"), F.col("first.place"))
    runs = scratch.write(
        repeated.withColumn("run", run)
        .groupBy("row", "run")
        .agg(
            F.first("doc_id").alias("doc_id"), F.min("start").alias("start"), F.max("end").alias("end"),
            F.sum("words").alias("n_words"), F.min_by("first.doc_id", "place").alias("first_doc_id"),
            F.min(F.struct("place", "digest")).alias("low"), F.max(F.struct("place", "digest")).alias("high"),
            F.coalesce(F.max(here), F.lit(-1)).alias("kept_place"),
        ),
        "runs",
    )
    grown = _grown(runs, first, cuts, total, scratch)
    return (
        runs.select("row", "run", "doc_id", "start", "end", "n_words", "first_doc_id").unionByName(grown, allowMissingColumns=True)
        .groupBy("row", "run")
        .agg(
            F.first("doc_id", ignorenulls=True).alias("doc_id"), F.min("start").alias("start"), F.max("end").alias("end"),
            F.sum("n_words").alias("n_words"), F.first("first_doc_id", ignorenulls=True).alias("first_doc_id"),
        )
        .where(F.col("n_words") >= min_words)
        .select("doc_id", "start", "end", "n_words", "first_doc_id")
    )


def _grown(runs: DataFrame, first: DataFrame, cuts: DataFrame, total: int, scratch: Scratch) -> DataFrame:
    """``row, run, n_words`` and the new ``start`` or ``end`` of runs whose unit before or after
    agrees in some words with the one beside the earliest copy."""

    def beside(rows: DataFrame, at: str, digest: str, side: int) -> DataFrame:
        # Side -1 is the unit before, 1 the one after; a key stands for a digest and a side.
        return rows.withColumns({"place": F.col(at) + side, "side": F.lit(side), "key": F.xxhash64(digest, F.lit(side))}).select("row", "place", "side", "key", "run", "copies")

    own = runs.withColumn("copies", F.lit(None).cast("long"))
    theirs = first.select("digest", "copies", F.col("first.row").alias("row"), F.col("first.place").alias("at"), F.lit(None).cast("int").alias("run"))
    ends = {-1: runs.select("low.digest"), 1: runs.select("high.digest")}
    wanted = (
        # A run never grows back into the copy in its own text that stays.
        beside(own.where("kept_place < low.place - 1"), "low.place", "low.digest", -1)
        .unionByName(beside(own, "high.place", "high.digest", 1))
        .unionByName(beside(theirs.join(ends[-1], "digest", "left_semi"), "at", "digest", -1))
        .unionByName(beside(theirs.join(ends[1], "digest", "left_semi"), "at", "digest", 1))
    )
    # The units' texts are dealt by place once for all four.
    near = scratch.write(wanted.join(cuts.select("row", "place", "unit", F.col("start").alias("base")), ["row", "place"]), "near")
    others = near.where("run is null").select("key", "copies", F.col("unit").alias("other"))

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([agreement(u, o, s) for u, o, s in zip(batch["unit"], batch["other"], batch["side"])], np.int64).reshape(-1, 2)
            bound = batch["base"] + found[:, 1]
            grown = batch[["row", "run"]].assign(n_words=found[:, 0], start=bound.where(batch["side"] < 0), end=bound.where(batch["side"] > 0))
            yield grown[found[:, 0] > 0].astype({"start": "Int64", "end": "Int64"})

    mine = near.where("run is not null").select("key", "row", "run", "side", "unit", "base")
    pairs = join_results(mine, others, "key", hot_results(others, "copies", total))
    return pairs.select("row", "run", "side", "unit", "base", "other").mapInPandas(compared, "row long, run int, n_words long, start int, end int")


def remove(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without its repeated passages, in the same rows and columns. Rows that share
    a doc_id lose the passages found in any of them."""
    spans = find(docs, min_words).groupBy(F.col("doc_id").alias("cut_id")).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cut_spans"))

    def kept(text, cuts):
        done = F.aggregate(
            cuts, F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
            lambda a, c: F.struct(
                F.concat(a["text"], F.substring(text, a["at"] + 1, F.greatest(c["start"] - a["at"], F.lit(0)))).alias("text"),
                F.greatest(a["at"], c["end"]).alias("at"),
            ),
        )
        return F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))

    joined = docs.join(spans, docs["doc_id"].eqNullSafe(F.col("cut_id")), "left")
    text = F.when(F.col("cut_spans").isNull(), docs["text"]).otherwise(kept(docs["text"], F.col("cut_spans")))
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of all documents of ``folder``."""
    return find(read(spark, folder, "documents"))
