"""Column functions for the April-to-March fiscal calendar."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    date_format,
    lit,
    month,
    quarter,
    trunc,
)


def _shift_to_fiscal_year(date_col: Column | str) -> Column:
    """Add nine months, mapping April to January of the year that the fiscal year is named after."""
    return add_months(date_col, 9)


def fiscal_year(date_col: Column | str) -> Column:
    """Return the fiscal year label, e.g. 'FY2025' for April 2024 to March 2025."""
    return concat(lit("FY"), F.year(_shift_to_fiscal_year(date_col)).cast("string"))


def in_fiscal_year(date_col: str, label: str) -> Column:
    """Check whether a date is in a fiscal year such as 'FY2025'. Uses a range to allow Parquet predicate pushdown."""
    year = int(label.removeprefix("FY"))
    return col(date_col).between(
        lit(f"{year - 1:04}-04-01").cast("date"), lit(f"{year:04}-03-31").cast("date")
    )


def fiscal_quarter(date_col: Column | str) -> Column:
    """Return the fiscal quarter label, from 'FQ1' (April to June) to 'FQ4' (January to March)."""
    return concat(lit("FQ"), quarter(_shift_to_fiscal_year(date_col)).cast("string"))


def fiscal_month_num(date_col: Column | str) -> Column:
    """Return the fiscal month number, from 1 (April) to 12 (March)."""
    return month(_shift_to_fiscal_year(date_col))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date like 'Sep-24' to match the targets sheet headers. Dates a century apart share a label."""
    return date_format(date_col, "MMM-yy")


def calendar_labels(date_col: Column | str) -> dict[str, Column]:
    """Return all calendar attributes of a date, keyed by column name."""
    return {
        "month_name": date_format(date_col, "MMM"),
        "month_year": month_label(date_col),
        "fiscal_year": fiscal_year(date_col),
        "fiscal_quarter": fiscal_quarter(date_col),
        "fiscal_month_num": fiscal_month_num(date_col),
    }
