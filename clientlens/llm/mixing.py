"""Mixing a corpus to target weights of its domains, with soft membership.

A labelled table says which domain some texts belong to. The means and variances of a
few letter shares in each domain make a naive Bayes classifier, which gives every
document its probabilities of the domains. Projected gradient descent then fits one
nonnegative rate per document, by least squares, so that the expected tokens of each
domain (rate x tokens x probability, summed) meet their target.

A step's gradient has one number per domain, so a step is one aggregation over a table
of tokens and probabilities, and a document's rate follows from these numbers alone:
no state of documents is kept between steps. All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens.llm.tables import read
from clientlens.session import Scratch

LETTERS = "acdehilnoqrstuwz"
#: Shares of all tokens that the mixed corpus is to have in each domain.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
STEPS = 100
TOLERANCE = 1e-6


def _shares(text: Column) -> list[Column]:
    """Shares of single letters, spaces and non-ASCII bytes in the text."""
    size = F.greatest(F.length(text), F.lit(1))
    singles = [((F.length(text) - F.length(F.replace(text, F.lit(sign), F.lit("")))) / size) for sign in f"{LETTERS} "]
    return [*singles, (F.octet_length(text) - F.length(text)) / size]


def memberships(docs: DataFrame, labelled: DataFrame, domains: list[str], scratch: Scratch) -> tuple[DataFrame, list[str]]:
    """``doc_id, tokens, p`` with p the probabilities of the domains that ``labelled(doc_id,
    domain)`` has texts of, and those domains."""
    text = F.coalesce("text", F.lit(""))
    shares = [f"share{i}" for i in range(len(LETTERS) + 2)]
    facts = scratch.write(
        docs.select("doc_id", F.regexp_count(text, F.lit("\\S+")).cast("long").alias("tokens"), *[s.alias(n) for s, n in zip(_shares(text), shares)]),
        "facts",
    )
    known = facts.where("tokens > 0").join(labelled.where(F.col("domain").isin(domains)).select("doc_id", "domain").distinct(), "doc_id")
    profiles = known.groupBy("domain").agg(F.count(F.lit(1)).alias("texts"), *[f(n).alias(f"{f.__name__}_{n}") for n in shares for f in (F.avg, F.var_pop)])
    learned = sorted(profiles.collect(), key=lambda r: r.domain)

    def likelihood(profile) -> Column:
        terms = [F.log(F.lit(float(profile.texts)))]
        for n in shares:
            mean, variance = profile[f"avg_{n}"], profile[f"var_pop_{n}"] + 1e-5
            terms.append(-(F.pow(F.col(n) - mean, F.lit(2)) / variance + F.log(F.lit(variance))) / 2)
        return reduce(add, terms)

    if not learned:
        return facts.select("doc_id", "tokens", F.array().cast("array<double>").alias("p")), []
    logs = facts.select("doc_id", "tokens", F.array(*[likelihood(r) for r in learned]).alias("logs"))
    odds = logs.select("doc_id", "tokens", F.transform("logs", lambda x: F.exp(x - F.array_max("logs"))).alias("odds"))
    total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x)
    return odds.select("doc_id", "tokens", F.transform("odds", lambda x: x / total).alias("p")), [r.domain for r in learned]


def rates(docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float], total_tokens: float | None = None) -> DataFrame:
    """``doc_id, tokens, membership, rate`` for each row of ``docs(doc_id, text)``.

    ``membership`` maps each domain to its probability. ``total_tokens`` is the size of
    the mixed corpus; by default the least at which no domain must shrink. Domains of
    ``weights`` without a labelled text are left out and the other weights scaled up;
    without any, every rate is 1. Null and empty texts have no tokens. Fits when called.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    found, domains = memberships(docs, labelled, [d for d, w in weights.items() if w > 0], scratch)
    members = scratch.write(found, "members")
    rate: Column = F.lit(1.0)
    expected = [F.col("tokens") * F.element_at("p", i + 1) for i in range(len(domains))]

    def totals(rate: Column) -> list[float]:
        return [x or 0.0 for x in members.agg(*[F.sum(rate * e) for e in expected]).first()]

    if domains:
        now = natural = [max(x, 1e-9) for x in totals(rate)]
        whole = sum(weights[d] for d in domains)
        shares = [weights[d] / whole for d in domains]
        size = total_tokens or max(n / s for n, s in zip(natural, shares))
        for _ in range(STEPS):
            gaps = [(n - s * size) / own for n, s, own in zip(now, shares, natural)]
            if max(map(abs, gaps)) < TOLERANCE:
                break
            step = reduce(add, [F.element_at("p", i + 1) * g for i, g in enumerate(gaps)])
            rate = F.greatest(F.lit(0.0), rate - step)
            now = totals(rate)
    names = F.array(*[F.lit(d) for d in domains]).cast("array<string>")
    return members.select("doc_id", "tokens", F.map_from_arrays(names, "p").alias("membership"), rate.alias("rate"))


def mix(docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float], total_tokens: float | None = None, least: int = 1) -> DataFrame:
    """``docs`` with each row repeated by its rate, in the same columns.

    The fraction of a rate is rounded up or down by a hash of the doc_id, so totals hold
    over many documents. Every row stays ``least`` times or more."""
    chosen = rates(docs, labelled, weights, total_tokens)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 30)) / (1 << 30)
    copies = chosen.groupBy(F.col("doc_id").alias("rated_id")).agg(
        F.max(F.greatest(F.lit(least), F.floor(F.col("rate") + draw))).cast("int").alias("mixing_copies")
    )
    repeated = docs.join(copies, docs["doc_id"].eqNullSafe(F.col("rated_id")))
    return repeated.where("mixing_copies > 0").withColumn("mixing_copy", F.explode(F.sequence(F.lit(1), "mixing_copies"))).select(*[docs[c] for c in docs.columns])


def by_language(docs: DataFrame) -> DataFrame:
    """The labelled table of documents that name their language: its domains are languages."""
    return docs.where("lang is not null").select("doc_id", F.col("lang").alias("domain"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that mix all documents of ``folder`` to the target weights of their languages."""
    docs = read(spark, folder, "documents")
    return rates(docs, by_language(docs), LANGUAGE_WEIGHTS)
