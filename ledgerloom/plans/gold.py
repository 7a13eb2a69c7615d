"""Gold layer: reporting tables derived from the silver layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    lit,
    sequence,
    struct,
    upper,
)

from ledgerloom.functions.aggregates import or_zero, total
from ledgerloom.functions.fiscal import calendar_labels, month_label, month_start
from ledgerloom.functions.identifiers import exception_reason, has_tax_exception
from ledgerloom.functions.numbers import rounded_percentage
from ledgerloom.operators.joins import find_hot_keys, lookup_join, salted_lookup_join
from ledgerloom.plans.reps import with_resolved_rep_names
from ledgerloom.plans.silver import (
    CUSTOMER_RULES,
    SALE_RULES,
    RecordRules,
    customer_key,
)
from ledgerloom.sources.sheets import TARGET_MONTHS, TARGET_PERIODS

CUSTOMER_DETAILS = ("customer_name", "city", "state", "risk_rating")
FACT_COLUMNS = (
    *("transaction_id", "txn_date", "customer_id"),
    *CUSTOMER_DETAILS,
    *("region", "branch", "product_category", "product_name"),
    *("qty", "unit_price", "total_amount", "discount_pct", "net_amount"),
    *("payment_mode", "sales_rep", "status"),
)


def to_fact_schema(valid_sales: DataFrame) -> DataFrame:
    """Strip the '_clean' suffix from column names to match the fact table schema."""
    return valid_sales.toDF(
        *(name.removesuffix("_clean") for name in valid_sales.columns)
    )


def find_hot_customer_keys(sales: DataFrame) -> list[int]:
    """Return the key hashes of customers that may have enough sales to skew a join."""
    return find_hot_keys(sales, customer_key())


def with_customer_details(
    sales: DataFrame, valid_customers: DataFrame, hot_keys: Sequence[int]
) -> DataFrame:
    """Add ``customer_key`` and the customer master details, which are null if the customer has no valid record.

    Only valid customer records are joined. They are unique by key, so the join cannot duplicate sales.
    Sales for ``hot_keys`` are salted to spread them across all tasks.
    """
    keyed_sales = sales.drop(*CUSTOMER_DETAILS).withColumn(
        "customer_key", customer_key()
    )
    details = valid_customers.select(customer_key(), *CUSTOMER_DETAILS)
    return salted_lookup_join(
        keyed_sales, details, "customer_key", hot_keys, spread_by="row_id"
    )


def fact_sales(
    valid_sales: DataFrame,
    valid_customers: DataFrame,
    hot_keys: Sequence[int],
    *extra_cols: str
) -> DataFrame:
    """Build the fact table: one row per valid sale, with customer details and any ``extra_cols`` from the sale."""
    return with_customer_details(
        to_fact_schema(valid_sales), valid_customers, hot_keys
    ).select(*FACT_COLUMNS, *extra_cols)


def aggregate_monthly_actuals(facts: DataFrame, targets: DataFrame) -> DataFrame:
    """Sum net sales per resolved rep and month. Pre-aggregating by raw rep name leaves few rows to resolve."""
    sales_by_raw_name = (
        facts.where(col("txn_date").isNotNull())
        .groupBy("sales_rep", month_start("txn_date").alias("month"))
        .agg(F.sum("net_amount").alias("net_amount"))
        .groupBy("sales_rep")
        .agg(collect_list(struct("month", "net_amount")).alias("months"))
    )
    return (
        with_resolved_rep_names(sales_by_raw_name, targets)
        .select("sales_rep_clean", inline("months"))
        .groupBy(
            upper("sales_rep_clean").alias("rep_key"),
            month_label("month").alias("period"),
        )
        .agg(
            F.min("sales_rep_clean").alias("sales_rep_clean"),
            total("net_amount").alias("actual_amount"),
        )
        .select("sales_rep_clean", "period", "actual_amount")
    )


def unpivot_targets(targets: DataFrame) -> DataFrame:
    """Unpivot each row of the targets sheet into twelve monthly rows, keeping null targets."""
    month_cols = [
        col(month).alias(period) for month, period in zip(TARGET_MONTHS, TARGET_PERIODS)
    ]
    return targets.unpivot(
        ["row_id", "sales_rep"], month_cols, "period", "target_amount"
    )


def sales_vs_target(monthly_targets: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compare each monthly target with the rep's actual sales. A rep listed twice gets the full actual on both rows."""
    return with_variance(with_actuals(monthly_targets, actuals))


def with_actuals(monthly_targets: DataFrame, actuals: DataFrame) -> DataFrame:
    """Add the ``actual_amount`` for each row's rep and period, defaulting to 0 if there were no sales."""
    rep_actuals = actuals.where(col("sales_rep_clean").isNotNull()).select(
        upper("sales_rep_clean").alias("rep_key"), "period", "actual_amount"
    )
    joined = lookup_join(
        monthly_targets.withColumn("rep_key", upper("sales_rep")),
        rep_actuals,
        "rep_key",
        "period",
    )
    return joined.drop("rep_key").withColumn("actual_amount", or_zero("actual_amount"))


def with_variance(rows: DataFrame) -> DataFrame:
    """Add the variance of ``actual_amount`` against ``target_amount``, as an amount and a percentage."""
    variance = col("actual_amount") - col("target_amount")
    variance_pct = rounded_percentage(variance, col("target_amount"))
    return rows.withColumns({"variance_amount": variance, "variance_pct": variance_pct})


def compliance_exceptions(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return cleaned sale and customer records with an invalid tax id, including rejected ones. Supports streaming."""
    return _select_tax_exceptions(sales, SALE_RULES).unionByName(
        _select_tax_exceptions(customers, CUSTOMER_RULES)
    )


def _select_tax_exceptions(cleaned: DataFrame, rules: RecordRules) -> DataFrame:
    return cleaned.where(has_tax_exception()).select(
        lit(rules.source_type).alias("source_type"),
        "row_id",
        col(rules.id_column).alias("record_id"),
        "customer_id",
        "pan_raw",
        "gst_no_raw",
        exception_reason().alias("exception_reason"),
    )


def build_fiscal_calendar(facts: DataFrame) -> DataFrame:
    """Build a date dimension with one labelled row per day from the earliest to the latest ``txn_date``."""
    date_range = facts.agg(sequence(F.min("txn_date"), F.max("txn_date")).alias("days"))
    return date_range.select(explode("days").alias("calendar_date")).withColumns(
        calendar_labels("calendar_date")
    )
