"""URL filters: rules by host and path, and a list of blocked URLs.

Listed URLs are compared in canonical form. A blocked Bloom filter holds them in 256-bit
blocks of eight words: a URL's hash picks the block and one bit in each word. Only URLs
whose bits are all set go on to an exact hash join with the list, which removes the
false positives. Both steps are DataFrame joins and bit functions. The filter is sent to
all tasks while its known size is under ``MAX_BROADCAST_BYTES``, and joined by block
number beyond that.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_URL = 12
MAX_BROADCAST_BYTES = 64 << 20
WORDS = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that track a visit and do not name content.
TRACKING = "^(utm_[^=]*|gclid|fbclid|ref)(=|$)"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


#: Verdicts for parts of the web; the longest rule that fits a URL wins.
RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """Host without ``www.`` and default port, path without trailing slashes, and the sorted
    query parameters without those that track visits; scheme and fragment are dropped."""
    host = F.regexp_replace(host_of(url), "^www\\.|:(80|443)$", "")
    parameters = F.split(F.regexp_extract(url, "://[^?#]*\\?([^#]*)", 1), "&")
    kept = F.array_join(F.array_sort(F.filter(parameters, lambda p: (p != "") & ~p.rlike(TRACKING))), "&")
    return F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``rule`` and ``verdict`` of the longest rule whose host is this one or a parent of it
    and whose path begins this one; null where none fits."""
    fitting = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    ]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")


def _place(url: Column, blocks: int) -> list[Column]:
    """Block number of a canonical URL, then its bit in each word of the block."""
    bits = F.xxhash64(url, F.lit("bits"))
    return [F.pmod(F.xxhash64(url), F.lit(blocks)).alias("block")] + [
        F.call_function("shiftleft", F.lit(1), F.shiftright(bits, 5 * i).bitwiseAND(F.lit(31)).cast("int")).alias(f"bit{i}") for i in range(WORDS)
    ]


def judge(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, is_listed`` for each row of ``pages(page_id, url)``.

    The longest fitting rule decides; without one, a URL is blocked if its canonical form
    is that of a URL in ``listed(url)``, and else allowed. ``is_listed`` is null where a
    rule has decided. A URL that is null or has no ``://`` has an empty host and path, fits
    no rule and is on no list. Repeated rows are judged each by itself; other columns are
    ignored. Counts the list when called.
    """
    listed = listed.where(host_of(F.col("url")) != "").select(canonical(F.col("url")).alias("listed_url")).distinct()
    blocks = max(1, -(-listed.count() * BITS_PER_URL // (32 * WORDS)))
    bloom = listed.select(*_place(F.col("listed_url"), blocks)).groupBy(F.col("block").alias("filter_block")).agg(
        *[F.bit_or(f"bit{i}").alias(f"word{i}") for i in range(WORDS)]
    )
    if blocks * 8 * (WORDS + 2) <= MAX_BROADCAST_BYTES:
        bloom = F.broadcast(bloom)
    judged = pages.select("page_id", "url").select(
        "page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")
    ).withColumn("by_rule", longest_rule(F.col("host"), F.col("path"), rules))
    out = ["page_id", "host", "path", "by_rule.rule"]
    ruled = judged.where("by_rule is not null").select(*out, "by_rule.verdict", F.lit(None).cast("boolean").alias("is_listed"))
    probed = (
        judged.where("by_rule is null").withColumn("canonical", canonical(F.col("url")))
        .select("*", *_place(F.col("canonical"), blocks))
        .join(bloom, F.col("block") == F.col("filter_block"), "left")
    )
    all_set = (F.col("host") != "") & F.col("filter_block").isNotNull()
    for i in range(WORDS):
        all_set &= F.col(f"word{i}").bitwiseAND(F.col(f"bit{i}")) != 0
    possible = F.coalesce(all_set, F.lit(False))
    clear = probed.where(~possible).select(*out, F.lit("allow").alias("verdict"), F.lit(False).alias("is_listed"))
    exact = probed.where(possible).join(listed, F.col("canonical") == F.col("listed_url"), "left")
    hits = exact.select(
        *out, F.when(F.col("listed_url").isNotNull(), "block").otherwise("allow").alias("verdict"), F.col("listed_url").isNotNull().alias("is_listed")
    )
    return ruled.unionByName(clear).unionByName(hits)
