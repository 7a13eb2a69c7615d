"""Branch reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    lag,
    lead,
    lit,
    unix_date,
    when,
)

from ledgerloom.functions.aggregates import or_zero, total_or_zero
from ledgerloom.functions.numbers import MONEY_TOTAL
from ledgerloom.operators.reshaping import stack_cases
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import customer_key


def branch_rolling_sales(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Return daily net sales per branch, with rolling sales and distinct customers over the trailing ``days``.

    Avoids collecting customer sets. A customer adds 1 to the count on a purchase after an inactive period
    and subtracts 1 ``days`` after the last purchase before the next one, so the exact distinct count is a
    running sum of these deltas. Both window partitionings have at most one row per calendar day.
    """
    customer_daily_sales = (
        Layers.open(spark, data_dir)
        .sale_facts.where(col("txn_date").isNotNull())
        .groupBy("branch", customer_key(), unix_date("txn_date").alias("day"))
        .agg(count("*").alias("transactions"), F.sum("net_amount").alias("net_sales"))
    )
    day = col("day")
    customer_window = Window.partitionBy("branch", "customer_key").orderBy(day)
    customer_deltas = {
        "enters": when(day - lag(day).over(customer_window) <= days, 0).otherwise(1),
        "leaves": when(lead(day).over(customer_window) - day <= days, 0).otherwise(-1),
    }
    events = stack_cases(
        ("event", "day", "customers", "transactions", "net_sales"),
        purchase=(day, "enters", "transactions", "net_sales"),
        expiry=(day + days, "leaves", lit(None), lit(None)),
    )
    daily_totals = (
        customer_daily_sales.withColumns(customer_deltas)
        .select("branch", events)
        .groupBy("branch", "day")
        .agg(
            F.sum("customers").alias("customers"),
            or_zero(F.sum("transactions")).alias("transactions"),
            total_or_zero("net_sales").alias("net_sales"),
        )
    )
    cumulative_window = Window.partitionBy("branch").orderBy(day)
    rolling_window = cumulative_window.rangeBetween(1 - days, 0)
    rolling_metrics = {
        f"transactions_{days}d": F.sum("transactions").over(rolling_window),
        f"net_sales_{days}d": F.sum("net_sales").over(rolling_window).cast(MONEY_TOTAL),
        f"customers_{days}d": F.sum("customers").over(cumulative_window),
    }
    return (
        daily_totals.withColumns(rolling_metrics)
        .where(col("transactions") > 0)
        .select(
            "branch",
            date_from_unix_date(day).alias("txn_date"),
            "net_sales",
            *rolling_metrics,
        )
    )
