"""Business rules written as data: word sets, bands, scores and patterns.

Every value here must stay exactly as written for the jobs to give the
established results; callers can pass their own through keyword arguments.
"""

from decimal import Decimal

# Salutations kept by cleansing, compared on their letters alone, lower-cased.
ALLOWED_SALUTATIONS = ("mr", "ms", "mrs", "dr", "mister", "miss")

# Words of a full name that mark a test account.
TEST_WORDS = ("test", "testing")

# Census age bands: lower bound in years and label, oldest first.
AGE_BANDS = (
    (85, "85+"),
    (75, "75_84"),
    (65, "65_74"),
    (55, "55_64"),
    (45, "45_54"),
    (35, "35_44"),
    (25, "25_34"),
    (20, "20_24"),
    (15, "15_19"),
)

# Census weekly personal income band -> income score, lowest band first.
INCOME_SCORES = {
    "$0": Decimal("0.00"),
    "$1_149": Decimal("0.00"),
    "$150_299": Decimal("0.00"),
    "$300_399": Decimal("0.10"),
    "$400_499": Decimal("0.16"),
    "$500_649": Decimal("0.21"),
    "$650_799": Decimal("0.27"),
    "$800_999": Decimal("0.33"),
    "$1000_1249": Decimal("0.39"),
    "$1250_1499": Decimal("0.44"),
    "$1500_1749": Decimal("0.50"),
    "$1750_1999": Decimal("0.67"),
    "$2000_2999": Decimal("0.83"),
    "$3000+": Decimal("1.00"),
}

# Labels the classifiers emit.
ROLE_BASED = "role based"
TRAVEL_AGENTS = "travel agents"
HOTELS = "hotels & accommodation"
NO_UNIVERSITY = "none"

# Patterns, in Java regular expression syntax. Word characters are ASCII
# letters, digits and '_'; Java's own \b also counts other letters, so the
# patterns spell the ASCII word boundary out with look-arounds.
_WORD = "[A-Za-z0-9_]"
ASCII_BOUNDARY = f"(?:(?<={_WORD})(?!{_WORD})|(?<!{_WORD})(?={_WORD}))"


def ascii_boundaries(pattern: str) -> str:
    """``pattern`` with every \\b replaced by the ASCII word boundary."""
    return pattern.replace(r"\b", ASCII_BOUNDARY)


# A postcode: four digits 2000-8999 or three digits 800-999, with no letter of any
# script, digit or underscore beside them.
POSTCODE_PATTERN = r"(?<![\p{L}\p{N}_])([2-8]\d{3}|[89]\d{2})(?![\p{L}\p{N}_])"
# A mobile number without its prefix: 4 and eight digits.
MOBILE_PATTERN = r"4\d{8}"
# University staff and student addresses, anchored at the start of the address;
# [^\n] is any character but a newline.
STAFF_PATTERN = ascii_boundaries(r"^[a-z]+[a-z_.-]+@[a-z.]+\.?edu\.*(au)*\b")
STUDENT_PATTERN = ascii_boundaries(r"^[a-z]+[a-z.]*[0-9]+[^\n]*@[a-z.]+\.?edu\.*(au)*\b")
# The export job's variants, matched anywhere in the address.
STAFF_PATTERN_UNANCHORED = ascii_boundaries(r"\b[a-z-]+\.*[a-z-]+@[a-z]+\.?edu\.*(au)*\b")
STUDENT_PATTERN_UNANCHORED = ascii_boundaries(r"\b\d*\w+\d+\w*@[a-z]+\.?edu\.*(au)*\b")

# White space as Python's str.strip() and str.split() see it: Unicode
# White_Space plus the ASCII file, group, record and unit separators.
WHITE_SPACE_CLASS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"

# Default job parameters.
MAIN_LIST_ID = 2
AS_OF = "2018-01-01"
MIN_BIRTH_YEAR = 1918
THRESHOLD_YEAR = 2017
THRESHOLD_QUANTILE = 0.8
AFFLUENCE_THRESHOLD = 0.5
EXCLUDED_EMAIL_SUBSTRINGS = ("ourco",)
