"""Binary search over sorted array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, when


def count_below(value: Column, bounds: Column, max_size: int) -> Column:
    """Count bounds below ``value`` (0 if null) by binary search of an ascending array of at most ``max_size`` items."""
    steps = lit([2**power for power in reversed(range(max(max_size, 1).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(bounds, acc + step - 1) < value, acc + step
        ).otherwise(acc),
    )
