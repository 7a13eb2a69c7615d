"""Numeric parsing and exact arithmetic for sheet cells. Invalid values never raise an error."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    rlike,
    substring_index,
    trim,
    try_divide,
    try_mod,
    when,
)

from ledgerloom.functions.text import digits_only, matches_fully

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
PERCENT = "decimal(5,2)"
ONE_PERCENT = Decimal("0.01")


def loose_integer(text: Column | str) -> Column:
    """Parse free text as an integer by stripping all non-digits: '5 units' becomes 5, and '-2.0' becomes 20."""
    return digits_only(text).try_cast("bigint")


def loose_decimal(text: Column | str, data_type: str = MONEY) -> Column:
    """Parse free text as an unsigned decimal, keeping only digits and decimal points.

    'INR 1,23,456.50' becomes 123456.50. Multiple decimal points, no digits or an overflow yield null.
    """
    numeric_text = regexp_replace(text, "[^0-9.]+", "")
    # try_cast also returns null for malformed values, but each throws an internal exception, which is expensive.
    is_parseable = (numeric_text != "") & (
        substring_index(numeric_text, ".", 2) == numeric_text
    )
    return when(is_parseable, numeric_text.try_cast(data_type))


def looks_negative(text: Column | str) -> Column:
    """Check whether a minus sign or an accounting-style opening parenthesis precedes the first digit."""
    return rlike(text, lit(r"\A[^0-9(-]*+[(-]"))


def signed_decimal(text: Column | str, data_type: str = MONEY) -> Column:
    """Parse like :func:`loose_decimal`, but treat '-5', '(5)' and 'INR -5' as negative."""
    magnitude = loose_decimal(text, data_type)
    return when(looks_negative(text), -magnitude).otherwise(magnitude)


def plain_decimal(text: Column | str, data_type: str = MONEY) -> Column:
    """Strictly parse an optionally signed decimal. Values such as 'TBD' and '1,000' yield null."""
    cell = trim(text)
    return when(
        matches_fully(cell, r"[+-]?[0-9]*+\.?[0-9]*+"), cell.try_cast(data_type)
    )


def plain_integer(text: Column | str) -> Column:
    """Strictly parse a digits-only cell as an integer. Other values yield null."""
    cell = trim(text)
    return when(matches_fully(cell, "[0-9]+"), cell.try_cast("bigint"))


def apply_discount(amount: str, discount_pct: str) -> Column:
    """Return the net amount after a percentage discount, rounded to two decimal places (whole paise)."""
    return F.round(F.col(amount) * (100 - F.col(discount_pct)) * ONE_PERCENT, 2)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio as a double, or null if ``denominator`` is 0."""
    numerator, denominator = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Floor-divide a non-negative decimal by a positive one exactly. Return null if the divisor is 0."""
    return try_divide(dividend - try_mod(dividend, divisor), divisor)


def rounded_percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator`` to one decimal place, or null if ``denominator`` is 0.

    Ties round away from zero. Decimal division already rounds its result, so rounding again can be
    wrong near a tie. Computing tenths by integer division avoids this double rounding.
    """
    tenths = integer_divide(
        F.abs(numerator) * 2000 + F.abs(denominator), F.abs(denominator) * 2
    ).cast("decimal(34,0)")
    magnitude = (tenths * Decimal("0.1")).cast("decimal(34,1)")
    return when((numerator < 0) != (denominator < 0), -magnitude).otherwise(magnitude)
