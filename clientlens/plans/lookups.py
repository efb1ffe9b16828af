"""Lookup parsing jobs over the lookup files table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientlens.plans.inputs import Inputs
from clientlens.sources import lookups as lk


def parse_lookup_map(spark: SparkSession, root: str, file_name: str = "first_names.json") -> DataFrame:
    return lk.parse_lookup_map(Inputs(spark, root).lookup_files, file_name)


def parse_title_lexicon(spark: SparkSession, root: str, file_name: str = lk.DEFAULT_FILES["titles"]) -> DataFrame:
    return lk.parse_title_lexicon(Inputs(spark, root).lookup_files, file_name)


def parse_nickname_lexicon(spark: SparkSession, root: str, file_name: str = lk.DEFAULT_FILES["nicknames"]) -> DataFrame:
    return lk.parse_nickname_lexicon(Inputs(spark, root).lookup_files, file_name)


def parse_word_list(spark: SparkSession, root: str, file_name: str = "tester_domains.txt") -> DataFrame:
    return lk.parse_word_list(Inputs(spark, root).lookup_files, file_name)


def parse_census_income(spark: SparkSession, root: str, file_name: str = lk.DEFAULT_FILES["census"]) -> DataFrame:
    return lk.parse_census_income(Inputs(spark, root).lookup_files, file_name)


def lookup_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return lk.lookup_duplicate_keys(Inputs(spark, root).lookup_files)
