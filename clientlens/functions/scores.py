"""Scoring expressions for affluence."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientlens import rules


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def census_key(gender, group, postcode) -> Column:
    """``lower(gender)/age_group/postcode``; null parts are skipped, '' parts kept."""
    return F.concat_ws("/", F.lower(_col(gender)), _col(group), _col(postcode).cast("string"))


def income_score(income, scores=None) -> Column:
    """Score of a census income band; an unknown band gives null."""
    scores = rules.INCOME_SCORES if scores is None else scores
    income = _col(income)
    expr = None
    for band, score in scores.items():
        cond = income == F.lit(band)
        value = F.lit(float(score))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.cast("double")


def round_half_even_ratio(numerator, denominator, places: int = 2) -> Column:
    """numerator / denominator rounded half to even, computed exactly.

    Both inputs are non-negative amounts with at most two decimal places. They
    are scaled to whole cents, and the quotient and remainder are taken in
    integer arithmetic, so no intermediate rounding can tip a tie the wrong
    way. Returns a double.
    """
    scale = 10**places
    a = (_col(numerator) * F.lit(100)).cast("bigint") * F.lit(scale)
    b = (_col(denominator) * F.lit(100)).cast("bigint")
    r = a % b
    q = ((a - r) / b).cast("bigint")
    twice = r * F.lit(2)
    rounded = (
        F.when(twice > b, q + 1)
        .when(twice < b, q)
        .otherwise(F.when(q % 2 == 1, q + 1).otherwise(q))
    )
    return rounded.cast("double") / F.lit(float(scale))
