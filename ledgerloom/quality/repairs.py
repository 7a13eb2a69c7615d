"""Proposed repairs for values that fail strict parsing. They are for review only and modify no tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    trim,
    when,
)

from ledgerloom.functions.dates import (
    is_ambiguous_date,
    parse_onboarding_date,
    parse_sale_date,
    parse_serial_date,
)
from ledgerloom.functions.numbers import apply_discount, loose_decimal
from ledgerloom.operators.reshaping import stack_cases
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import SALE_RULES


def _first_successful_parse(**candidates: Column) -> Column:
    """Return the first non-null candidate as a struct of its string value and parsing method."""
    attempts = (
        when(
            value.isNotNull(),
            struct(
                value.cast("string").alias("proposed_value"), lit(name).alias("method")
            ),
        )
        for name, value in candidates.items()
    )
    return coalesce(*attempts)


def _propose_date_repair() -> Column:
    text = trim("sale_date")
    return _first_successful_parse(
        padding_removed=parse_sale_date(text),
        time_of_day_removed=parse_serial_date(
            regexp_extract(text, r"\A([0-9]{5})\.[0-9]+\z", 1)
        ),
        century_added=parse_sale_date(regexp_replace(text, r"-(?=[0-9]{2}\z)", "-20")),
        day_first_assumed=when(is_ambiguous_date(text), parse_onboarding_date(text)),
        other_layout=parse_onboarding_date(text),
    )


def _propose_amount_repair() -> Column:
    is_valid_discount = col("discount_pct_clean") <= 100
    return _first_successful_parse(
        currency_mark_removed=loose_decimal(
            regexp_replace("net_amount", r"(?i)rs\.", "")
        ),
        total_less_discount=when(
            is_valid_discount,
            apply_discount("total_amount_clean", "discount_pct_clean"),
        ),
    )


def sales_repair_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List valid sales missing a date or net amount, with values proposed by more lenient parsing.

    These sales are excluded from trends or totals. ``method`` records how each value was derived. It is
    null if no repair was found, in which case the value must come from the source system.
    """
    is_date_missing = col("txn_date").isNull()
    is_amount_missing = col("net_amount_clean").isNull()
    sales = SALE_RULES.valid(
        Layers.open(spark, data_dir).sales_with("sale_date", "net_amount")
    )
    unpivoted_fields = stack_cases(
        ("column_name", "is_missing", "raw_value", "proposal"),
        sale_date=(is_date_missing, "sale_date", _propose_date_repair()),
        net_amount=(is_amount_missing, "net_amount", _propose_amount_repair()),
    )
    return (
        sales.where(is_date_missing | is_amount_missing)
        .select("row_id", "transaction_id", unpivoted_fields)
        .where("is_missing")
        .select("row_id", "transaction_id", "column_name", "raw_value", "proposal.*")
    )
