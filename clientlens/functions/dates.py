"""Birth dates, ages and census age bands."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientlens import rules

# yyyy-MM-dd, optionally followed by a space and a time of day that is ignored.
_ISO_DATE = r"^(\d{4}-\d{2}-\d{2})(?: ([01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date_lit(as_of) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, dt.date):
        return F.lit(as_of)
    return F.to_date(F.lit(str(as_of)))


def parse_birth_date(c) -> Column:
    """A date only when the text is yyyy-MM-dd naming a real day; anything else is null."""
    day = F.regexp_extract(_col(c), _ISO_DATE, 1)
    return F.try_to_date(day, "yyyy-MM-dd")


def clean_birth_date(dob, min_year: int = rules.MIN_BIRTH_YEAR) -> Column:
    """Null out birth dates before ``min_year``; later and future dates pass."""
    dob = _col(dob)
    return F.when(F.year(dob) >= F.lit(min_year), dob)


def age_in_years(dob, as_of=rules.AS_OF) -> Column:
    """floor(days from birth to ``as_of`` / 365): leap days ignored, negative for future dates."""
    return F.floor(F.datediff(_date_lit(as_of), _col(dob)) / F.lit(365)).cast("bigint")


def age_group(age, bands=rules.AGE_BANDS) -> Column:
    """Census age band of an age in years; null under the youngest band or for null."""
    age = _col(age)
    expr = None
    for lower, label in bands:
        cond = age >= F.lit(lower)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
