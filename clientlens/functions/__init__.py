"""Column expressions: each takes and returns a ``Column`` and stays in the JVM."""

from clientlens.functions.dates import age_group, age_in_years, clean_birth_date, parse_birth_date
from clientlens.functions.scores import census_key, income_score, round_half_even_ratio
from clientlens.functions.text import (
    clean_email,
    clean_first_name,
    clean_last_name,
    clean_location,
    clean_mobile,
    clean_postcode,
    clean_salutation,
    email_domain,
    email_prefix,
    export_email,
    name_tokens,
    strip_white_space,
)

__all__ = [
    "age_group",
    "age_in_years",
    "census_key",
    "clean_birth_date",
    "clean_email",
    "clean_first_name",
    "clean_last_name",
    "clean_location",
    "clean_mobile",
    "clean_postcode",
    "clean_salutation",
    "email_domain",
    "email_prefix",
    "export_email",
    "income_score",
    "name_tokens",
    "parse_birth_date",
    "round_half_even_ratio",
    "strip_white_space",
]
