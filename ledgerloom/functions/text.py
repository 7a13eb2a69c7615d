"""String normalization and matching functions shared by all sheets."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_replace,
    rlike,
    substr,
    substring,
    trim,
    upper,
    when,
)


def _null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def trimmed(text: Column | str) -> Column:
    """Trim spaces, returning null if the result is empty. Tabs and non-breaking spaces are preserved."""
    return _null_if_empty(trim(text))


def match_key(text: Column | str) -> Column:
    """Normalize text for comparison by trimming and upper-casing it. Return null if blank."""
    return upper(trimmed(text))


def digits_only(text: Column | str) -> Column:
    """Extract the ASCII digits from the text, or return null if there are none."""
    return _null_if_empty(regexp_replace(text, "[^0-9]+", ""))


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches the regex. Unlike ``$``, this rejects a trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def sentence_case(text: Column | str) -> Column:
    """Upper-case the first character and lower-case the rest, including subsequent words."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))
