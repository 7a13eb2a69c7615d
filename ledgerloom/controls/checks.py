"""Data integrity checks that fail a job when its output is invalid."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


class ControlFailure(RuntimeError):
    """Raised when a table is inconsistent with its source data."""


def require_equal(description: str, left: int, right: int) -> None:
    """Raise ``ControlFailure`` if the two counts differ."""
    if left != right:
        raise ControlFailure(f"{description} differ: {left} and {right}")


def require_unique(df: DataFrame, key: str) -> None:
    """Raise ``ControlFailure`` if ``key`` has duplicate values, since joining on it would fan out rows."""
    duplicate = df.groupBy(key).count().where(col("count") > 1).first()
    if duplicate:
        raise ControlFailure(
            f"{key} {duplicate[key]!r} occurs {duplicate['count']} times"
        )
