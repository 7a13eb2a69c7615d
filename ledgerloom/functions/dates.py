"""Date parsing for sheet cells. Values that do not fully match a supported format parse to null."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_add, lit, trim, try_to_date, when

from ledgerloom.functions.text import matches_fully

# Spreadsheet serial dates count days from this epoch. The maximum serial is 31 December 9999.
SERIAL_EPOCH = date(1899, 12, 30)
LAST_SERIAL = 2_958_465

_YEAR = "(?!0000)[0-9]{4}"

# Date formats used in the sheets, each mapped to the regex that a value must fully match.
_DATE_PATTERNS = {
    "yyyy-MM-dd": _YEAR + "-[0-9]{2}-[0-9]{2}",
    "yyyy/MM/dd": _YEAR + "/[0-9]{2}/[0-9]{2}",
    "d-MMM-yyyy": "[0-9]{1,2}-[A-Za-z]{3}-" + _YEAR,
    "d MMM yyyy": "[0-9]{1,2} [A-Za-z]{3} " + _YEAR,
    "MMMM d, yyyy": "[A-Za-z]+ [0-9]{1,2}, " + _YEAR,
    "d/M/yyyy": "[0-9]{1,2}/[0-9]{1,2}/" + _YEAR,
    "M/d/yyyy": "[0-9]{1,2}/[0-9]{1,2}/" + _YEAR,
}


def _parse_with_format(text: Column | str, date_format: str) -> Column:
    return when(
        matches_fully(text, _DATE_PATTERNS[date_format]), try_to_date(text, date_format)
    )


def parse_serial_date(text: Column | str) -> Column:
    """Convert a spreadsheet serial number to a date, e.g. '45000' to 15 March 2023."""
    days = trim(text).try_cast("int")
    is_serial = matches_fully(text, "[0-9]+") & (days <= LAST_SERIAL)
    return when(is_serial, date_add(lit(SERIAL_EPOCH.isoformat()), days))


def parse_sale_date(text: Column | str) -> Column:
    """Parse a sale date exported either as a serial number or as text like '5-Aug-2024'."""
    return coalesce(parse_serial_date(text), _parse_with_format(text, "d-MMM-yyyy"))


def parse_onboarding_date(text: Column | str) -> Column:
    """Parse a manually entered date using the first format that yields a valid date.

    Day-first takes precedence, so '05/06/2024' is 5 June. Month-first is used only if day-first fails.
    """
    return coalesce(
        *(_parse_with_format(text, date_format) for date_format in _DATE_PATTERNS)
    )


def is_ambiguous_date(text: Column | str) -> Column:
    """Check whether a slash-separated date parses to different dates as day-first and month-first."""
    return coalesce(
        _parse_with_format(text, "d/M/yyyy") != _parse_with_format(text, "M/d/yyyy"),
        lit(False),
    )
