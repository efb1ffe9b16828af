"""Text cleansing rules for customer contact fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the hot path.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientlens import rules


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trim_spaces(c: Column, trim: str) -> Column:
    # F.trim and F.ltrim remove U+0020 only; tabs and other white space stay.
    if trim == "both":
        return F.trim(c)
    if trim == "left":
        return F.ltrim(c)
    if trim in ("none", None):
        return c
    raise ValueError(f"trim must be 'both', 'left' or 'none', not {trim!r}")


def clean_email(c, trim: bool = True) -> Column:
    """Lower-case an address containing '@' (and trim spaces); anything else gives ''."""
    c = _col(c)
    lowered = F.lower(c)
    return F.when(c.contains("@"), F.trim(lowered) if trim else lowered).otherwise(F.lit(""))


def export_email(c) -> Column:
    """The export job's helper address: lower-cased but not trimmed, '' without '@'."""
    return clean_email(c, trim=False)


def email_prefix(c) -> Column:
    """Text before the first '@', or the whole value when there is none."""
    return F.substring_index(_col(c), "@", 1)


def email_domain(c) -> Column:
    """Text between the first and second '@' (or to the end); null without '@'."""
    c = _col(c)
    return F.when(c.contains("@"), F.substring_index(F.substring_index(c, "@", 2), "@", -1))


def clean_postcode(c) -> Column:
    """The leftmost standalone 2000-8999 or 800-999 number; '' when none, null stays null."""
    return F.regexp_extract(_col(c).cast("string"), rules.POSTCODE_PATTERN, 0)


def clean_salutation(c, allowed=rules.ALLOWED_SALUTATIONS) -> Column:
    """The lower-cased raw value when its letters spell an allowed title, else ''."""
    c = _col(c)
    letters = F.lower(F.regexp_replace(c, "[^A-Za-z]", ""))
    return F.when(letters.isin(list(allowed)), F.lower(c)).otherwise(F.lit(""))


def clean_first_name(c, trim: str = "both") -> Column:
    """Hyphens to spaces, lower case, spaces trimmed; apostrophes stay."""
    return _trim_spaces(F.lower(F.translate(_col(c), "-", " ")), trim)


def clean_last_name(c, trim: str = "both") -> Column:
    """Apostrophes and backticks deleted, then as ``clean_first_name``."""
    return clean_first_name(F.translate(_col(c), "'`", ""), trim)


def clean_mobile(c) -> Column:
    """Nine digits starting with 4, without any +61, 61 or 0 prefix; '' when none."""
    no_space = F.regexp_replace(_col(c).cast("string"), r"\s", "")
    return F.regexp_extract(no_space, rules.MOBILE_PATTERN, 0)


def clean_location(c) -> Column:
    """Lower-case, nothing else changed."""
    return F.lower(_col(c))


def strip_white_space(c) -> Column:
    """Remove all white space, Unicode included, from both ends."""
    ws = rules.WHITE_SPACE_CLASS
    return F.regexp_replace(_col(c), f"^{ws}+|{ws}+$", "")


def name_tokens(c) -> Column:
    """Non-empty pieces of a name split on white space and '-'."""
    ws = rules.WHITE_SPACE_CLASS[:-1] + "-]"
    return F.filter(F.split(_col(c), f"{ws}+"), lambda t: t != "")
