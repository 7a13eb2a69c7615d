"""Data quality controls based on the sales load date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    last_day,
    sqrt,
    to_date,
    unix_date,
    when,
)

from ledgerloom.functions.aggregates import or_zero, total_or_zero
from ledgerloom.functions.fiscal import month_start
from ledgerloom.functions.identifiers import has_tax_exception
from ledgerloom.functions.numbers import ratio
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import SALE_RULES


def _sales_with_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers.open(spark, data_dir).sales_with(
        to_date("loaded_at").alias("load_date")
    )


def load_quality_drift(
    spark: SparkSession, data_dir: str, baseline_days: int = 28
) -> DataFrame:
    """Detect bad exports by comparing daily fault rates with those of the preceding ``baseline_days`` days.

    ``z_score`` is the daily rate's deviation from the pooled baseline rate, in binomial standard errors.
    """
    sales = _sales_with_load_date(spark, data_dir)
    load_counts = sales.groupBy("load_date").agg(
        count("*").alias("row_count"),
        count_if(col("txn_date").isNull()).alias("undated"),
        count_if(has_tax_exception()).alias("tax_exception"),
    )
    valid_counts = (
        SALE_RULES.valid(sales).groupBy("load_date").agg(count("*").alias("accepted"))
    )
    daily_faults = (
        load_counts.join(valid_counts, "load_date", "left")
        .withColumn("rejected", col("row_count") - or_zero("accepted"))
        .unpivot(
            ["load_date", "row_count"],
            ["undated", "tax_exception", "rejected"],
            "fault",
            "faulty_rows",
        )
    )
    # The window runs over daily aggregates, not individual sales.
    baseline_window = (
        Window.partitionBy("fault")
        .orderBy(unix_date("load_date"))
        .rangeBetween(-baseline_days, -1)
    )
    pooled_rate = ratio(
        F.sum("faulty_rows").over(baseline_window),
        F.sum("row_count").over(baseline_window),
    )
    baseline_rate = col("baseline_rate")
    standard_error = sqrt(baseline_rate * (1 - baseline_rate) / col("row_count"))
    return daily_faults.select(
        "load_date",
        "fault",
        "row_count",
        "faulty_rows",
        pooled_rate.alias("baseline_rate"),
    ).withColumn(
        "z_score",
        ratio(ratio("faulty_rows", "row_count") - baseline_rate, standard_error),
    )


def actuals_restatement(
    spark: SparkSession, data_dir: str, closing_day: int = 5
) -> DataFrame:
    """Report by region and month how late-arriving sales restate net sales after month-end close.

    A month closes at the end of ``closing_day`` of the following month.
    """
    sales = SALE_RULES.valid(_sales_with_load_date(spark, data_dir)).where(
        col("txn_date").isNotNull()
    )
    is_late = col("is_late")
    amount = col("net_amount_clean")
    return (
        sales.withColumn(
            "is_late", col("load_date") > date_add(last_day("txn_date"), closing_day)
        )
        .groupBy(
            col("region_clean").alias("region"),
            month_start("txn_date").alias("month_start"),
        )
        .agg(
            total_or_zero(when(~is_late, amount)).alias("net_at_close"),
            total_or_zero(when(is_late, amount)).alias("late_net"),
            total_or_zero(amount).alias("restated_net"),
            count_if(is_late).alias("late_transactions"),
            F.max(when(is_late, col("load_date"))).alias("last_restated_on"),
        )
    )
