"""Format validation for Indian tax IDs and contact numbers. Flags are 1 or 0, never null."""

from pyspark.sql import Column
from pyspark.sql.functions import col, substring, upper, when

from ledgerloom.functions.text import matches_fully

# Official formats. A GST number embeds its owner's PAN at characters 3 to 12.
PAN_PATTERN = "[A-Z]{5}[0-9]{4}[A-Z]"
GST_PATTERN = "[0-9]{2}" + PAN_PATTERN + "[0-9A-Z]Z[0-9A-Z]"
PHONE_PATTERN = "[0-9]{10}"
PIN_CODE_PATTERN = "[0-9]{6}"

INVALID_PAN = "Invalid PAN"
INVALID_GST = "Invalid GST"
INVALID_PAN_AND_GST = "Invalid PAN and GST"


def format_flag(
    value: Column | str, shape: str, case_sensitive: bool = False
) -> Column:
    """Return 1 if the value fully matches the regex ``shape``, else 0. Check digits are not validated."""
    return when(
        matches_fully(value, shape if case_sensitive else f"(?i){shape}"), 1
    ).otherwise(0)


def normalize_if_valid(value: str, flag_col: str) -> Column:
    """Return the upper-cased value if its format flag is 1, else null. Only this form is safe for matching."""
    return when(col(flag_col) == 1, upper(value))


def extract_pan_from_gst(gst_no: Column | str) -> Column:
    """Extract the PAN from a well-formed GST number."""
    return substring(gst_no, 3, 10)


def has_tax_exception() -> Column:
    """Check whether a cleaned row's PAN or GST number is missing or malformed."""
    return (col("is_valid_pan") == 0) | (col("is_valid_gst") == 0)


def exception_reason() -> Column:
    """Return a reason naming the invalid tax IDs. Assumes the row has a tax exception."""
    return (
        when(col("is_valid_pan") == 1, INVALID_GST)
        .when(col("is_valid_gst") == 1, INVALID_PAN)
        .otherwise(INVALID_PAN_AND_GST)
    )
