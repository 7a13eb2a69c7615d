"""Invoice audits: arithmetic, numbering and duplicate bookings."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    length,
    lit,
    rtrim,
    substr,
    upper,
)

from ledgerloom.functions.aggregates import total_or_zero
from ledgerloom.functions.fiscal import month_start
from ledgerloom.functions.numbers import apply_discount
from ledgerloom.operators.ordered import RangePartitionedGroups
from ledgerloom.operators.reshaping import stack_cases
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import customer_key, product_key

_WIDE_MONEY = "decimal(38,2)"
# Maximum number of digits guaranteed to fit in a bigint.
_MAX_NUMBER_DIGITS = 18


def amount_arithmetic_check(
    spark: SparkSession, data_dir: str, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """List valid sales whose total isn't quantity times price, or whose net isn't the total less discount."""
    gross = col("qty").cast("decimal(19,0)") * col("unit_price")
    checks = stack_cases(
        ("test_name", "expected", "reported"),
        total=(gross.cast(_WIDE_MONEY), "total_amount"),
        net=(
            apply_discount("total_amount", "discount_pct").cast(_WIDE_MONEY),
            "net_amount",
        ),
    )
    return (
        Layers.open(spark, data_dir)
        .sale_facts.select("transaction_id", checks)
        .withColumn("difference", col("reported") - col("expected"))
        .where(F.abs("difference") > tolerance)
    )


def invoice_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice numbers used by more than one valid sale, including placeholders such as 'TBA'."""
    facts = Layers.open(spark, data_dir).sale_facts
    return (
        facts.groupBy(upper("invoice_no").alias("invoice_key"))
        .agg(
            count("*").alias("transactions"),
            count_distinct(upper("customer_id")).alias("customers"),
            total_or_zero("net_amount").alias("net_sales"),
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
        )
        .where(col("transactions") > 1)
    )


def _with_series_and_number(sales: DataFrame) -> DataFrame:
    """Parse ``invoice_no`` into a ``series`` prefix and a ``number`` suffix, dropping rows that don't parse."""
    invoice = upper("invoice_no")
    digits = col("digits")
    return (
        sales.withColumn("series", rtrim(invoice, lit("0123456789")))
        .withColumn("digits", substr(invoice, length("series") + 1))
        .where(length(digits).between(1, _MAX_NUMBER_DIGITS))
        .withColumn("number", digits.try_cast("bigint"))
    )


def invoice_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check sales completeness by listing the ranges of missing numbers in each invoice series.

    Rejected sales are included, since their invoices were also issued.
    """
    numbers = (
        _with_series_and_number(Layers.open(spark, data_dir).cleaned_sales)
        .select("series", "number")
        .distinct()
    )
    lagged = (
        RangePartitionedGroups.of(numbers, ["series"], ["number"])
        .with_previous("previous", "number")
        .rows
    )
    number = col("number")
    previous_number = col("previous.number")
    return lagged.where(number - previous_number > 1).select(
        "series",
        (previous_number + 1).alias("gap_start"),
        (number - 1).alias("gap_end"),
        (number - previous_number - 1).alias("missing_count"),
    )


def period_cutoff_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid sales likely booked in the wrong month: the previous and next invoices share a different month.

    Invoices are issued sequentially, so a backdated sale or a mistyped year is an outlier within its series.
    """
    dated_sales = Layers.open(spark, data_dir).sale_facts.where(
        col("txn_date").isNotNull()
    )
    invoices = _with_series_and_number(dated_sales).select(
        "series", "number", "row_id", "transaction_id", "txn_date", "net_amount"
    )
    ordered = RangePartitionedGroups.of(invoices, ["series"], ["number", "row_id"])
    expected_month = month_start("previous.txn_date")
    return (
        ordered.with_previous("previous", "txn_date")
        .with_next("next", "txn_date")
        .rows.where(
            (month_start("next.txn_date") == expected_month)
            & (month_start("txn_date") != expected_month)
        )
        .select(
            "transaction_id",
            "series",
            "number",
            "txn_date",
            expected_month.alias("expected_month"),
            "net_amount",
        )
    )


def suspected_double_bookings(
    spark: SparkSession, data_dir: str, max_days_apart: int = 3
) -> DataFrame:
    """Find likely duplicate sales with different ids: same customer, product and amount within ``max_days_apart``.

    Each sale is compared only with its immediate predecessor, so a run of k sales produces k - 1 rows.
    """
    sales = (
        Layers.open(spark, data_dir)
        .valid_sales.dropna(subset=["txn_date", "product_name"])
        .where(col("net_amount_clean") > 0)
        .select(
            customer_key(),
            product_key(),
            "net_amount_clean",
            "txn_date",
            "row_id",
            "transaction_id",
        )
    )
    ordered = RangePartitionedGroups.of(
        sales,
        ["customer_key", "product_key", "net_amount_clean"],
        ["txn_date", "row_id"],
    )
    return (
        ordered.with_previous("earlier", "transaction_id", "txn_date")
        .rows.select(
            "transaction_id",
            col("earlier.transaction_id").alias("earlier_transaction_id"),
            "customer_key",
            "net_amount_clean",
            datediff("txn_date", "earlier.txn_date").alias("days_apart"),
        )
        .where(col("days_apart") <= max_days_apart)
    )
