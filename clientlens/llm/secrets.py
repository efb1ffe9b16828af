"""Secrets in texts: passwords and tokens in assignments, access keys, long hex strings.

All rules are compiled into one automaton that reads each text once, byte by byte, and
tells whether it may hold a secret: the head of a rule and a first sign of its body, or
the whole least body of a rule without a head. Only such texts are read again for exact
places. Lengths after a head are left to that second step, as counting them for several
rules at once would multiply the automaton's states.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens.llm.automaton import Automaton, compile_patterns
from clientlens.llm.tables import read


class Rule(NamedTuple):
    """A secret is the longest match of ``head``, then at least ``least`` signs of ``body``.

    A shorter body makes no secret, but what it covers can't begin another of its kind.
    ``rest``, a regular expression, adds what follows the body and belongs to the secret."""

    kind: str
    head: str
    body: str
    least: int
    rest: str = ""


def _either_case(pattern: str) -> str:
    return re.sub("[a-z]", lambda m: f"[{m[0]}{m[0].upper()}]", pattern)


_NAMES = _either_case("(password|passwd|secret|token|api_?key)")
#: The rest of a private key: all up to its END line or, without one before the next BEGIN,
#: header lines, lines of base64 signs only, and long base64 words. Line breaks may be
#: escaped, as in JSON, and lines quoted or indented.
_BREAK = r"""(?:[\s"'+,;>#*|]|\\[nrt])*+"""
_KEY_REST = (
    r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_BREAK}(?:[A-Z][A-Za-z]*-[A-Za-z]+: [^\r\n\\]*+|[A-Za-z0-9+/]{{32,}}+=*+|[A-Za-z0-9+/]++=*+(?=[\x20\t\r\"',;]*(?:\n|\\[nr]|\Z))))*+)"
)
RULES = (
    Rule("assign", _NAMES + r"""["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 8),
    Rule("access", "AKIA", "[A-Z0-9]", 12),
    Rule("hex", "", "[0-9a-f]", 32),
    Rule("github", "gh[opsru]_", "[A-Za-z0-9]", 36),
    Rule("slack", "xox[abeoprs]-", "[A-Za-z0-9-]", 10),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY", "-", 5, _KEY_REST),
)
#: Kinds that the digests of a scan cover, in their order.
BASE_KINDS = ("assign", "access", "hex")


@cache
def _compiled(rules: tuple[Rule, ...]) -> tuple[Automaton, list[tuple[Rule, Automaton, re.Pattern]]]:
    any_rule = compile_patterns([f"{r.head}{r.body}{{{1 if r.head else r.least}}}" for r in rules], anywhere=True)
    return any_rule, [(r, compile_patterns([r.head + r.body + "+"]), compile_patterns([r.head])) for r in rules]


def find(text: str | None, rules: tuple[Rule, ...] = RULES) -> list[tuple[str, int, int]]:
    """Kind, start and end (in code points, end exclusive) of each secret, by start, then
    in the order of the rules. Secrets of one kind don't overlap; the leftmost counts."""
    data = (text or "").encode("utf-8", "replace")
    any_rule, exact = _compiled(rules)
    if not any_rule.found_in(data):
        return []
    spans = []
    for order, (rule, whole, head) in enumerate(exact):
        firsts = {b for b in range(256) if whole.table[b] >= 0}
        at, size = 0, len(data)
        while at < size:
            if data[at] in firsts and (end := whole.longest(data, at)) > 0:
                if end - head.longest(data, at) >= rule.least:
                    if rule.rest:
                        end = re.compile(rule.rest.encode()).match(data, end).end()
                    spans.append((at, order, end))
                at = end
            else:
                at += 1
    points = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
    return [(rules[order].kind, int(points[start]), int(points[end])) for start, order, end in sorted(spans)]


def scan(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id, secrets`` for each row of ``docs(doc_id, text)``; secrets is an array of
    (kind, start, end). A null text counts as empty. Repeated rows are scanned each."""
    rules = tuple(rules)

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[{"kind": k, "start": s, "end": e} for k, s, e in find(t, rules)] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "secrets": found})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(scanned, f"doc_id {id_type}, secrets array<struct<kind:string,start:int,end:int>>")


def redact(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by its kind in brackets, overlapping
    ones by that of the first; all rows and other columns stay as they are."""
    rules = tuple(rules)

    def clean(text: str | None) -> str | None:
        parts, done = [], 0
        for kind, start, end in find(text, rules):
            if start >= done:
                parts += [text[done:start], f"[{kind}]"]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return texts.map(clean, na_action="ignore").astype(object)

    return docs.withColumn("text", cleaned("text"))


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count and place the secrets of every document of ``folder``."""

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return scan(read(spark, folder, "documents")).select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
