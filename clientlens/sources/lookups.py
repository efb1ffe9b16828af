"""Lookup files turned into small tables.

Each lookup file is one row of the lookup table: a JSON object or a list with
one entry per line. Parsing runs on the executors with ``from_json`` and
``explode``; nothing is read into the driver. When a JSON object repeats a
key, its last occurrence wins, as it would for a JSON parser filling a dict.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens import rules
from clientlens.functions.text import strip_white_space
from clientlens.operators.hot_keys import left_join_spread

# Which lookup file feeds which table.
DEFAULT_FILES = {
    "names": "first_names.json",
    "titles": "salutations.json",
    "nicknames": "nicknames.json",
    "business_emails": "business_emails.json",
    "business_phones": "business_phones.json",
    "education": "education_domains.json",
    "universities": "university_domains.json",
    "tester_domains": "tester_domains.txt",
    "role_prefixes": "role_prefixes.txt",
    "hotel_domains": "hotel_domains.txt",
    "hotel_emails": "hotel_emails.txt",
    "travel_agent_domains": "travel_agent_domains.txt",
    "travel_agent_emails": "travel_agent_emails.txt",
    "census": "census_weekly_income.json",
}

# A lookup parsed from at most this much file text is broadcast to the
# executors; larger ones are joined with a shuffle.
DEFAULT_BROADCAST_TEXT_BYTES = 64 * 1024 * 1024


def file_body(lookup_files: DataFrame, file_name: str) -> DataFrame:
    """The one-column ``body`` of the named lookup file."""
    return lookup_files.where(F.col("file_name") == F.lit(file_name)).select("body")


def _last_wins(entries: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per key, holding the value at the highest position."""
    return entries.groupBy(*keys).agg(F.max_by(value, "pos").alias(value))


def parse_lookup_map(lookup_files: DataFrame, file_name: str) -> DataFrame:
    """``key, value`` rows of a JSON object with string values; the last repeated key wins."""
    entries = file_body(lookup_files, file_name).select(
        F.posexplode(F.from_json("body", "map<string,string>")).alias("pos", "key", "value")
    )
    return _last_wins(entries, ["key"], "value")


def parse_title_lexicon(lookup_files: DataFrame, file_name: str = DEFAULT_FILES["titles"]) -> DataFrame:
    """``tier, gender, title`` rows of the two-level title object."""
    tiers = file_body(lookup_files, file_name).select(
        F.posexplode(F.from_json("body", "map<string,map<string,array<string>>>")).alias("pos", "tier", "genders")
    )
    tiers = _last_wins(tiers, ["tier"], "genders")
    genders = tiers.select("tier", F.posexplode("genders").alias("pos", "gender", "titles"))
    genders = _last_wins(genders, ["tier", "gender"], "titles")
    return genders.select("tier", "gender", F.explode("titles").alias("title")).distinct()


def parse_nickname_lexicon(lookup_files: DataFrame, file_name: str = DEFAULT_FILES["nicknames"]) -> DataFrame:
    """``nickname, name`` pairs; a repeated nickname keeps the list of its last occurrence."""
    entries = file_body(lookup_files, file_name).select(
        F.posexplode(F.from_json("body", "map<string,array<string>>")).alias("pos", "nickname", "names")
    )
    lists = _last_wins(entries, ["nickname"], "names")
    return lists.select("nickname", F.explode("names").alias("name")).distinct()


def parse_word_list(lookup_files: DataFrame, file_name: str) -> DataFrame:
    """Distinct ``entry`` rows of a one-entry-per-line file, white space stripped, case kept."""
    lines = file_body(lookup_files, file_name).select(F.explode(F.split("body", "\r\n|\r|\n")).alias("line"))
    entries = lines.select(strip_white_space("line").alias("entry"))
    return entries.where(F.col("entry") != "").distinct()


def parse_census_income(lookup_files: DataFrame, file_name: str = DEFAULT_FILES["census"]) -> DataFrame:
    """``gap, income`` rows: census key and weekly income band."""
    return parse_lookup_map(lookup_files, file_name).select(
        F.col("key").alias("gap"), F.col("value").alias("income")
    )


def lookup_duplicate_keys(lookup_files: DataFrame) -> DataFrame:
    """Keys that occur more than once in the top-level object of a .json lookup file."""
    entries = lookup_files.where(F.col("file_name").endswith(".json")).select(
        "file_name", F.explode(F.map_keys(F.from_json("body", "map<string,string>"))).alias("key")
    )
    counts = entries.groupBy("file_name", "key").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") > 1)


class Lookups:
    """All lookup tables of the jobs, parsed once from the lookup files table.

    ``small`` marks a lookup for broadcast, and ``left_join`` joins one to rows. The
    mark is given only if the files that it is parsed from hold at most
    ``broadcast_text_bytes`` of text, which bounds the parsed table. Sizes are read
    once. Larger lookups are joined with a shuffle that spreads common values.
    """

    def __init__(
        self,
        lookup_files: DataFrame,
        files: dict[str, str] | None = None,
        broadcast_text_bytes: int = DEFAULT_BROADCAST_TEXT_BYTES,
    ):
        self.lookup_files = lookup_files
        self.files = {**DEFAULT_FILES, **(files or {})}
        self.broadcast_text_bytes = broadcast_text_bytes

    @classmethod
    def read(cls, spark: SparkSession, path: str, **kwargs) -> "Lookups":
        from clientlens.sources.tables import read_lookup_files

        return cls(read_lookup_files(spark, path), **kwargs)

    @cached_property
    def file_bytes(self) -> dict[str, int]:
        """Text length of each file that feeds a lookup."""
        wanted = self.lookup_files.where(F.col("file_name").isin(*set(self.files.values())))
        sizes = wanted.groupBy("file_name").agg(F.sum(F.octet_length("body")).alias("bytes"))
        return {r["file_name"]: r["bytes"] or 0 for r in sizes.collect()}

    def fits(self, *names: str) -> bool:
        """Whether what is parsed from the files of these lookups may be broadcast."""
        return sum(self.file_bytes.get(self.files[name], 0) for name in names) <= self.broadcast_text_bytes

    def small(self, df: DataFrame, *names: str) -> DataFrame:
        return F.broadcast(df) if self.fits(*names) else df

    def left_join(self, df: DataFrame, table: DataFrame, col: str, *names: str) -> DataFrame:
        """``df`` with the other columns of ``table``, one row per ``col``, parsed from the lookups ``names``."""
        if self.fits(*names):
            return df.join(F.broadcast(table), col, "left")
        return left_join_spread(df, table.withColumnRenamed(col, "_key"), col)

    def _map(self, name: str) -> DataFrame:
        return parse_lookup_map(self.lookup_files, self.files[name])

    def _words(self, name: str) -> DataFrame:
        return parse_word_list(self.lookup_files, self.files[name])

    @property
    def names(self) -> DataFrame:
        return self._map("names")

    @property
    def titles(self) -> DataFrame:
        return parse_title_lexicon(self.lookup_files, self.files["titles"])

    @property
    def nicknames(self) -> DataFrame:
        return parse_nickname_lexicon(self.lookup_files, self.files["nicknames"])

    @property
    def business_emails(self) -> DataFrame:
        return self._map("business_emails")

    @property
    def business_phones(self) -> DataFrame:
        return self._map("business_phones")

    @property
    def education(self) -> DataFrame:
        return self._map("education")

    @property
    def universities(self) -> DataFrame:
        return self._map("universities")

    @property
    def census(self) -> DataFrame:
        return parse_census_income(self.lookup_files, self.files["census"])

    @property
    def tester_domains(self) -> DataFrame:
        return self._words("tester_domains")

    @property
    def role_prefixes(self) -> DataFrame:
        return self._words("role_prefixes")

    @property
    def hotel_domains(self) -> DataFrame:
        return self._words("hotel_domains")

    @property
    def hotel_emails(self) -> DataFrame:
        return self._words("hotel_emails")

    @property
    def travel_agent_domains(self) -> DataFrame:
        return self._words("travel_agent_domains")

    @property
    def travel_agent_emails(self) -> DataFrame:
        return self._words("travel_agent_emails")
