"""Language of whole texts by hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The vectors of three neighbouring
characters, rotated by their place, are multiplied into the vector of that run
(binding); a text is the sum of its runs' vectors (bundling), and a language the sum
of its texts. A text's language is the one whose vector has the greatest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens.llm.tables import id_remainder, read

SIZE = 512
#: 0 stands for a break between words, 1 to 26 for a to z; other letters share the rest.
SYMBOLS = 40
UNKNOWN = "und"


@cache
def _symbols() -> np.ndarray:
    """Symbol of every code point, in either case."""
    out = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = ord(char.lower()[0])
            out[code] = low - 96 if 97 <= low <= 122 else 27 + low * 7919 % (SYMBOLS - 27)
    return out


@cache
def _runs() -> np.ndarray:
    """Vector of every run of three symbols."""
    letters = np.random.default_rng(2024).choice(np.array([-1, 1], np.int8), (SYMBOLS, SIZE))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    return (first[:, None, None] * second[None, :, None] * letters[None, None]).reshape(-1, SIZE)


def run_counts(text: str | None) -> np.ndarray:
    """How often each run occurs in the text; all zero if it has no letter."""
    symbols = _symbols()[np.frombuffer(f" {text or ''} ".encode("utf-32-le", "replace"), np.uint32)].astype(np.int32)
    symbols = symbols[np.concatenate([[True], (symbols[1:] > 0) | (symbols[:-1] > 0)])]
    if len(symbols) < 3:
        return np.zeros(SYMBOLS**3, np.int64)
    return np.bincount((symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:], minlength=SYMBOLS**3)


def bundle(counts: np.ndarray) -> np.ndarray:
    """The vector of a text with these runs."""
    found = np.flatnonzero(counts)
    return counts[found].astype(np.float64) @ _runs()[found]


def learn(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Vector of each non-null ``lang`` over all rows of ``labelled(text, lang)``."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                counts[lang] = counts.get(lang, 0) + run_counts(text)
        if counts:
            yield pd.DataFrame({"lang": list(counts), "sums": [bundle(c).astype(np.int64) for c in counts.values()]})

    parts = labelled.where("lang is not null and text is not null").select("text", "lang").mapInPandas(summed, "lang string, sums array<bigint>")
    totals = parts.select("lang", F.posexplode("sums").alias("place", "part")).groupBy("lang", "place").agg(F.sum("part").alias("total"))
    rows = totals.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "total"))).alias("sums")).orderBy("lang").collect()
    vectors = {r.lang: np.array([s.total for s in r.sums], float) for r in rows}
    return {lang: v / np.linalg.norm(v) for lang, v in vectors.items() if v.any()}


def predict(docs: DataFrame, languages: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs(doc_id, text)``; score is the
    cosine with the predicted language, 0 at least. Texts that are null or have no letter
    get ``und`` and 0, as all do when no language is known. Repeated rows are judged each."""
    names, vectors = list(languages), np.array(list(languages.values()))

    def named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                counts = run_counts(text)
                if not names or not counts.any():
                    out.append((UNKNOWN, 0.0))
                    continue
                vector = bundle(counts)
                near = vectors @ vector / max(np.linalg.norm(vector), 1e-9)
                out.append((names[near.argmax()], float(np.clip(near.max(), 0, 1))))
            yield pd.DataFrame(out, columns=["lang_pred", "score"]).assign(doc_id=batch["doc_id"].to_numpy())[["doc_id", "lang_pred", "score"]]

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(named, f"doc_id {id_type}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of ``folder``; a third of the ids is held out from learning."""
    docs = read(spark, folder, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    return predict(docs, learn(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
