"""Gender inference from title, first name and email address.

The first-name and email rules pick the longest known token of a value, ties
going to the alphabetically first. Each is computed once per distinct value:
the values are exploded into tokens, joined to the broadcast lexicon and
reduced with ``min_by``; the result is joined back on the value itself, so
repeated customer ids and rows need no special care. Inferred gender is a
heuristic label, not a fact about a person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientlens.functions.text import strip_white_space
from clientlens.functions.text import name_tokens as split_name
from clientlens.operators.hot_keys import key_counts, left_join_spread
from clientlens.sources.lookups import Lookups


def title_genders(titles: DataFrame) -> DataFrame:
    """One row per title: 'm' when listed under m in any tier, else 'f'."""
    return (
        titles.where(F.col("gender").isin("m", "f"))
        .groupBy("title")
        .agg(F.max("gender").alias("title_gender"))
    )


def name_lexicon(names: DataFrame, nicknames: DataFrame) -> DataFrame:
    """One row per known token: whether it is a name and its gender, whether it is a
    nickname and the gender of its longest expansion that is a known name."""
    known = names.select(F.col("key").alias("token"), F.col("value").alias("name_gender"), F.lit(True).alias("is_name"))
    expansions = nicknames.join(
        names.select(F.col("key").alias("name"), F.col("value").alias("gender")), "name"
    )
    best = expansions.groupBy("nickname").agg(
        F.min_by("gender", F.struct(-F.length("name"), F.col("name"))).alias("nick_gender")
    )
    nicks = (
        nicknames.select("nickname").distinct()
        .join(best, "nickname", "left")
        .select(F.col("nickname").alias("token"), "nick_gender", F.lit(True).alias("is_nick"))
    )
    return known.join(nicks, "token", "full").select(
        "token",
        F.coalesce("is_name", F.lit(False)).alias("is_name"),
        "name_gender",
        F.coalesce("is_nick", F.lit(False)).alias("is_nick"),
        "nick_gender",
    )


def _longest(token_col: str = "token"):
    return F.struct(-F.length(token_col), F.col(token_col))


def _join_back(df: DataFrame, counts: DataFrame, result: DataFrame, col: str) -> DataFrame:
    """Left-join per-value results back onto the rows of ``df`` by ``col``. A value in many
    rows, such as a placeholder address, is spread over tasks."""
    return left_join_spread(df, result.withColumnRenamed("_value", "_key"), col, counts)


def gender_from_title(
    df: DataFrame, lookups: Lookups, col: str = "Salutation", out: str = "Gender_Title", default: str | None = None
) -> DataFrame:
    """Gender of the title equal to ``col`` ('m' beats 'f'), else ``default``."""
    genders = title_genders(lookups.titles).select(F.col("title").alias(col), F.col("title_gender").alias(out))
    joined = lookups.left_join(df, genders, col, "titles")
    if default is not None:
        joined = joined.withColumn(out, F.coalesce(F.col(out), F.lit(default)))
    return joined


def first_name_genders(values: DataFrame, lexicon: DataFrame, lookups: Lookups, out: str = "Gender_Name") -> DataFrame:
    """``_value, out`` for distinct first names in ``values._value``.

    The longest token that is a name or nickname wins. A name gives its
    gender, even 'u'; a nickname gives the gender of its longest expansion
    that is a name, or null.
    """
    tokens = values.select("_value", F.explode(split_name("_value")).alias("token"))
    hits = tokens.join(lookups.small(lexicon, "names", "nicknames"), "token")
    best = hits.groupBy("_value").agg(
        F.min_by(F.struct("is_name", "name_gender", "nick_gender"), _longest()).alias("w")
    )
    return best.select("_value", F.when(F.col("w.is_name"), F.col("w.name_gender")).otherwise(F.col("w.nick_gender")).alias(out))


def gender_from_first_name(
    df: DataFrame, lookups: Lookups, col: str = "FirstName", out: str = "Gender_Name",
    lexicon: DataFrame | None = None, rows: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: gender from the longest known name or nickname in ``col``. The distinct
    values are read from ``rows`` if given: the same rows before other joins, or more rows."""
    lexicon = lexicon if lexicon is not None else name_lexicon(lookups.names, lookups.nicknames)
    counts = key_counts(df if rows is None else rows, col)
    return _join_back(df, counts, first_name_genders(counts, lexicon, lookups, out), col)


def email_tokens(c):
    """Pieces of an address split on '_', '.' and '-', stripped, empty ones dropped."""
    pieces = F.transform(F.split(c, "[_.-]"), lambda t: strip_white_space(t))
    return F.filter(pieces, lambda t: t != "")


def email_genders(values: DataFrame, lexicon: DataFrame, lookups: Lookups, out: str = "Gender_Email") -> DataFrame:
    """``_value, out`` for distinct addresses in ``values._value``.

    The longest token that is a name gives its gender unless that is 'u'.
    Otherwise the longest nickname token gives its gender when it is itself a
    name with a gender other than 'u'. Nicknames are never expanded.
    """
    tokens = values.where(F.col("_value") != "").select("_value", F.explode(email_tokens(F.col("_value"))).alias("token"))
    hits = tokens.join(lookups.small(lexicon, "names", "nicknames"), "token")
    best = hits.groupBy("_value").agg(
        F.max("is_name").alias("has_name"),
        F.min_by("name_gender", F.when(F.col("is_name"), _longest())).alias("name_pick"),
        F.min_by(F.struct("is_name", "name_gender"), F.when(F.col("is_nick"), _longest())).alias("nick_pick"),
    )
    name_pick = F.col("name_pick")
    nick_name = F.col("nick_pick.is_name")
    nick_gender = F.col("nick_pick.name_gender")
    gender = (
        F.when(F.col("has_name") & (name_pick.isNull() | (name_pick != "u")), name_pick)
        .when(nick_name & (nick_gender != "u"), nick_gender)
    )
    return best.select("_value", gender.alias(out))


def gender_from_email(
    df: DataFrame, lookups: Lookups, col: str = "EmailAddress", out: str = "Gender_Email",
    lexicon: DataFrame | None = None, rows: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: gender from name tokens of the whole address in ``col``; ``rows`` as in
    ``gender_from_first_name``."""
    lexicon = lexicon if lexicon is not None else name_lexicon(lookups.names, lookups.nicknames)
    counts = key_counts(df if rows is None else rows, col)
    return _join_back(df, counts, email_genders(counts, lexicon, lookups, out), col)


def resolve_gender(df: DataFrame, out: str = "Gender", drop: bool = True) -> DataFrame:
    """First non-null of title, first-name and email gender."""
    df = df.withColumn(out, F.coalesce("Gender_Title", "Gender_Name", "Gender_Email"))
    return df.drop("Gender_Title", "Gender_Name", "Gender_Email") if drop else df


def infer_gender(df: DataFrame, lookups: Lookups, out: str = "Gender", rows: DataFrame | None = None) -> DataFrame:
    """Title, first-name and email gender of cleaned contact columns, resolved into ``out``;
    ``rows`` as in ``gender_from_first_name``."""
    lexicon = name_lexicon(lookups.names, lookups.nicknames)
    rows = df if rows is None else rows
    df = gender_from_title(df, lookups)
    df = gender_from_first_name(df, lookups, lexicon=lexicon, rows=rows)
    df = gender_from_email(df, lookups, lexicon=lexicon, rows=rows)
    return resolve_gender(df, out)
