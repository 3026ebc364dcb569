"""Strict parsing of exported strings into dates and amounts.

Spark's casts also accept padded strings, bare years and exponents, so the format is validated
first. The patterns end in `\\z` because `$` would allow a trailing newline.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
AMOUNT_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

# Imported prices and fines have a maximum absolute value of 9999.99.
AMOUNT_TYPE = "decimal(6,2)"


def parse_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD date, returning null for other formats or invalid dates."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def is_number(text: Column) -> Column:
    """Return whether the text is a plain decimal number of any magnitude."""
    return text.rlike(AMOUNT_PATTERN)


def parse_amount(text: Column) -> Column:
    """Parse an amount, rounding half away from zero to cents; null if malformed or out of range."""
    return F.when(is_number(text), text.try_cast(AMOUNT_TYPE))
