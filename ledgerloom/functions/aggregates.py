"""Aggregates and labels shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from ledgerloom.functions.numbers import MONEY_TOTAL

ALL = "ALL"
UNKNOWN = "Unknown"


def total(amount: Column | str) -> Column:
    """Sum a monetary column, returning null if it has no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL)


def total_or_zero(amount: Column | str) -> Column:
    """Sum a monetary column, returning 0 if it has no non-null values."""
    return or_zero(total(amount))


def or_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def or_unknown(label: Column | str) -> Column:
    """Replace null with 'Unknown'."""
    return coalesce(label, lit(UNKNOWN))
