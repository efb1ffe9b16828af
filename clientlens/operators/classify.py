"""Email and phone classifiers: role addresses, testers, education, business type.

Lookups are exact, case-sensitive equi-joins against de-duplicated lookup
tables, so a join never multiplies rows. Those too large to broadcast are joined
with common values, such as '', spread over tasks. Substring rules run as an existence
join against the broadcast fragment list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientlens import rules
from clientlens.sources.lookups import Lookups


def _flag_join(df: DataFrame, lookups: Lookups, name: str, col: str, flag: str) -> DataFrame:
    table = getattr(lookups, name).select(F.col("entry").alias(col), F.lit(True).alias(flag))
    return lookups.left_join(df, table, col, name)


def _value_join(df: DataFrame, lookups: Lookups, name: str, col: str, out: str) -> DataFrame:
    table = getattr(lookups, name).select(F.col("key").alias(col), F.col("value").alias(out))
    return lookups.left_join(df, table, col, name)


def role_email_type(df: DataFrame, lookups: Lookups, col: str = "EmailPrefix", out: str = "EmailType") -> DataFrame:
    """'role based' when the whole prefix is a listed role prefix, else null."""
    df = _flag_join(df, lookups, "role_prefixes", col, "_role")
    return df.withColumn(out, F.when(F.col("_role"), F.lit(rules.ROLE_BASED))).drop("_role")


def tester_flag(
    df: DataFrame,
    lookups: Lookups,
    first: str = "FirstName",
    last: str = "LastName",
    domain: str = "EmailDomain",
    out: str = "isTester",
    words=rules.TEST_WORDS,
) -> DataFrame:
    """'yes' for a test word in the full name and a tester fragment in the domain, else 'no';
    null when a name part is null or the domain is null or ''."""
    name = F.concat(F.col(first), F.lit(" "), F.col(last))
    ws = rules.WHITE_SPACE_CLASS
    has_word = F.arrays_overlap(F.split(F.lower(name), f"{ws}+"), F.array(*[F.lit(w) for w in words]))
    # One pattern of all fragments, read once; "(?!)" matches nothing where there are none.
    quoted = F.collect_set(F.concat(F.lit("\\Q"), "entry", F.lit("\\E")))
    fragments = lookups.tester_domains.agg(F.coalesce(F.nullif(F.array_join(quoted, "|"), F.lit("")), F.lit("(?!)")).alias("pattern"))
    has_fragment = F.rlike(F.col(domain), fragments.scalar())
    verdict = (
        F.when(name.isNull() | F.col(domain).isNull() | (F.col(domain) == ""), F.lit(None).cast("string"))
        .when(has_word & has_fragment, F.lit("yes"))
        .otherwise(F.lit("no"))
    )
    return df.withColumn(out, verdict)


def education_by_domain(df: DataFrame, lookups: Lookups, col: str = "EmailDomain", out: str = "Education") -> DataFrame:
    """The institution whose domain equals ``col`` exactly, else null."""
    return _value_join(df, lookups, "education", col, out)


def university_by_email(
    df: DataFrame, lookups: Lookups, col: str = "EmailAddress_", out: str = "University", universities: DataFrame | None = None
) -> DataFrame:
    """The university of the address's domain, 'none' when unknown or without a domain."""
    from clientlens.functions.text import email_domain

    table = universities if universities is not None else lookups.universities
    table = table.where(F.col("key") != "").select(F.col("key").alias("_uni_domain"), F.col("value").alias(out))
    df = df.withColumn("_uni_domain", email_domain(col))
    df = lookups.left_join(df, table, "_uni_domain", "universities").drop("_uni_domain")
    return df.withColumn(out, F.coalesce(F.col(out), F.lit(rules.NO_UNIVERSITY)))


def student_or_staff(col: str = "EmailAddress"):
    """'staff' or 'student' by address shape from the first character, else null."""
    email = F.col(col)
    return F.when(email.rlike(rules.STAFF_PATTERN), F.lit("staff")).when(
        email.rlike(rules.STUDENT_PATTERN), F.lit("student")
    )


def student_or_staff_unanchored(col: str = "EmailAddress_"):
    """'student', 'staff' or 'no', matching anywhere in the address; student wins."""
    email = F.col(col)
    return (
        F.when(email.rlike(rules.STUDENT_PATTERN_UNANCHORED), F.lit("student"))
        .when(email.rlike(rules.STAFF_PATTERN_UNANCHORED), F.lit("staff"))
        .otherwise(F.lit("no"))
    )


def business_by_email(df: DataFrame, lookups: Lookups, col: str = "EmailAddress", out: str = "Business1") -> DataFrame:
    """Business type of the exact cleaned address, else null."""
    return _value_join(df, lookups, "business_emails", col, out)


def business_by_phone(df: DataFrame, lookups: Lookups, col: str = "MobilePhone", out: str = "Business2") -> DataFrame:
    """Business type of the exact nine-digit cleaned mobile, else null."""
    return _value_join(df, lookups, "business_phones", col, out)


def _listed(df, lookups, emails, domains, email_col, domain_col, out, label):
    df = _flag_join(df, lookups, emails, email_col, "_by_email")
    df = _flag_join(df, lookups, domains, domain_col, "_by_domain")
    flag = F.when(F.col("_by_email") | F.col("_by_domain"), F.lit(label))
    return df.withColumn(out, flag).drop("_by_email", "_by_domain")


def travel_agent_flag(
    df: DataFrame, lookups: Lookups, email: str = "EmailAddress", domain: str = "EmailDomain", out: str = "isTA"
) -> DataFrame:
    """'travel agents' when the address or its domain is listed, else null."""
    return _listed(
        df, lookups, "travel_agent_emails", "travel_agent_domains", email, domain, out, rules.TRAVEL_AGENTS
    )


def hotel_flag(
    df: DataFrame, lookups: Lookups, email: str = "EmailAddress", domain: str = "EmailDomain", out: str = "isHotel"
) -> DataFrame:
    """'hotels & accommodation' when the address or its domain is listed, else null."""
    return _listed(df, lookups, "hotel_emails", "hotel_domains", email, domain, out, rules.HOTELS)


def resolve_business(df: DataFrame, out: str = "Business", drop: bool = True) -> DataFrame:
    """First non-null of hotel, travel agent, business email and business phone."""
    df = df.withColumn(out, F.coalesce("isHotel", "isTA", "Business1", "Business2"))
    return df.drop("isHotel", "isTA", "Business1", "Business2") if drop else df


def business_type(df: DataFrame, lookups: Lookups, out: str = "Business", drop: bool = True) -> DataFrame:
    """All business classifiers on cleaned email, domain and mobile, resolved into ``out``."""
    df = business_by_email(df, lookups)
    df = business_by_phone(df, lookups)
    df = travel_agent_flag(df, lookups)
    df = hotel_flag(df, lookups)
    return resolve_business(df, out, drop)
