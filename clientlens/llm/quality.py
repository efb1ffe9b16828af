"""Quality rules for documents: repetition inside a text, and lines shared across texts.

Per text, counts of words, symbols, repeated lines and repeated five-word runs
reject very short and very repetitive documents. Across texts, normalised lines
(A-Z lower-cased, white space collapsed) are hashed and counted once per document
and host. A line in more than a given share of its host's documents is boilerplate:
it goes from every document but the first that has it, and a document left with too
few of its words is rejected. The first document keeps its lines, so text that is
copied often survives once.

The share, not a count, sets the limit, so the rule behaves alike at every size of host,
and a host can have only so many frequent lines: lines per document / share. Only lines
in fewer than ``SHARED_DOCS`` documents never count as shared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens.llm import words
from clientlens.llm.tables import read
from clientlens.operators.hot_keys import hot_results, join_results
from clientlens.session import Scratch

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SHARED_DOCS = 3
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
#: First bytes of the characters that words are made of.
_IN_WORD = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)])
_LINES = "line_hashes array<bigint>, line_words array<int>, line_new array<boolean>"


def measure(texts: pd.Series) -> pd.DataFrame:
    """Counts of each text, and of each of its lines the hash, words, and whether no
    earlier line of the text normalises to the same."""
    parts = []
    for chunk in words.chunks(texts):
        starts, ends, owner = chunk.words()
        hashes, lowered = chunk.spans(starts, ends), chunk.lowered().spans(starts, ends)
        line_start, line_end, line_owner = chunk.lines()
        exact = chunk.spans(line_start, line_end)
        first_word, after_word = np.searchsorted(starts, line_start), np.searchsorted(starts, line_end)
        normal = words.runs(lowered, first_word, after_word).view(np.int64)
        n_words = (after_word - first_word).astype(np.int32)
        chars = np.add.reduceat(_IN_WORD[chunk.data], chunk.bounds[:-1], dtype=np.int64)
        symbols = np.add.reduceat(_SYMBOL[chunk.data], chunk.bounds[:-1], dtype=np.int64)
        texts_here = np.arange(len(chunk.bounds))
        word_cuts, line_cuts = np.searchsorted(owner, texts_here), np.searchsorted(line_owner, texts_here)
        for i in range(len(texts_here) - 1):
            a, b = word_cuts[i : i + 2]
            lines = slice(*line_cuts[i : i + 2])
            filled = exact[lines][n_words[lines] > 0]
            parts.append(
                (b - a, chars[i], symbols[i], len(filled) - len(np.unique(filled)),
                 repeated_words(hashes[a:b]), normal[lines], n_words[lines], _first_seen(normal[lines]))
            )
    return pd.DataFrame(parts, columns=[*COUNTS, "line_hashes", "line_words", "line_new"])


def repeated_words(hashes: np.ndarray) -> int:
    """Words inside five-word runs that occur at least twice in the text."""
    runs = words.windows(hashes, WINDOW)
    _, inverse, counts = np.unique(runs, return_inverse=True, return_counts=True)
    at = np.flatnonzero(counts[inverse] > 1)
    covered = np.zeros(len(hashes), bool)
    for i in range(WINDOW):
        covered[at + i] = True
    return int(covered.sum())


def _first_seen(values: np.ndarray) -> np.ndarray:
    new = np.zeros(len(values), bool)
    new[np.unique(values, return_index=True)[1]] = True
    return new


def judge(docs: DataFrame, host: str = "source", max_line_share: float = 0.02, min_line_docs: int = SHARED_DOCS, min_left: float = 0.3) -> DataFrame:
    """One row per row of ``docs(doc_id, text, host)``: its counts, ``base_failed``,
    ``kept``, and ``drop_lines``, the places (from 0) of lines to remove.

    Of the documents with a shared line the one with the smallest doc_id keeps it, null
    first. Null and empty texts have no words and fail. Null hosts count as one host. Rows
    that repeat a doc_id are judged each by itself. Other columns are ignored. An
    empty table gives an empty result.
    """
    return _judged(docs, host, max_line_share, min_line_docs, min_left).drop("mark")


def _judged(docs: DataFrame, host: str, max_line_share: float, min_line_docs: int, min_left: float) -> DataFrame:
    """``judge`` with a hash of each text as ``mark``."""

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat([batch[["doc_id", "host", "mark"]].reset_index(drop=True), measure(batch["text"])], axis=1)

    scratch = Scratch(docs.sparkSession, "quality")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    texts = scratch.write(
        docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.xxhash64("text").alias("mark"), "text")
        .mapInPandas(measured, f"doc_id {id_type}, host string, mark long, {counts}, {_LINES}")
        .withColumn("row", F.monotonically_increasing_id()),
        "texts",
    )
    line = F.posexplode(F.arrays_zip("line_hashes", "line_words", "line_new")).alias("place", "line")
    # A key stands for a line of one host.
    lines = texts.select("row", "doc_id", "host", line).where("line.line_words > 0").select(
        F.xxhash64("host", "line.line_hashes").alias("key"), "host", "row", "doc_id", "place", F.col("line.line_words").alias("words"), F.col("line.line_new").alias("new")
    )
    sizes = texts.groupBy("host").agg(F.count(F.lit(1)).alias("host_docs"))
    frequent = scratch.write(
        lines.where("new").groupBy("key", "host").agg(F.count(F.lit(1)).alias("line_docs"), F.min(F.struct("doc_id", "row"))["row"].alias("first_row"))
        .where(F.col("line_docs") >= min_line_docs)
        .join(sizes, "host")
        .where(F.col("line_docs") > max_line_share * F.col("host_docs"))
        .select("key", "line_docs", "first_row"),
        "frequent",
    )
    total = frequent.agg(F.sum("line_docs")).first()[0] or 0
    lost = (
        join_results(lines.select("key", "row", "place", "words"), frequent, "key", hot_results(frequent, "line_docs", total))
        .where(F.col("row") != F.col("first_row"))
        .groupBy("row")
        .agg(F.sum("words").alias("lost_words"), F.sort_array(F.collect_list("place")).alias("drop_lines"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("lost_words", F.lit(0))
    return (
        texts.drop("line_hashes", "line_words", "line_new").join(lost, "row", "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (left >= min_left * F.col("n_words")))
        .select("mark", "doc_id", *COUNTS, "base_failed", "kept", F.coalesce("drop_lines", F.array().cast("array<int>")).alias("drop_lines"))
    )


def keep_good(docs: DataFrame, host: str = "source", max_line_share: float = 0.02, min_line_docs: int = SHARED_DOCS, min_left: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, without their boilerplate lines, in the
    same columns. Of rows that share a doc_id, those with equal texts stay or go together,
    and others each by itself."""
    verdicts = (
        _judged(docs, host, max_line_share, min_line_docs, min_left).where("kept")
        .groupBy(F.col("doc_id").alias("judged_id"), F.col("mark").alias("judged_mark"))
        .agg(F.min(F.struct(F.size("drop_lines"), "drop_lines"))["drop_lines"].alias("judged_lines"))
    )
    rest = F.array_join(F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("judged_lines", i)), "\n")
    text = F.when(F.size("judged_lines") > 0, rest).otherwise(F.col("text"))
    same = docs["doc_id"].eqNullSafe(F.col("judged_id")) & (F.xxhash64(docs["text"]) == F.col("judged_mark"))
    return docs.join(verdicts, same).select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of ``folder`` by the quality rules."""
    return judge(read(spark, folder, "documents"))
