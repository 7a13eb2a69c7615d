"""Customer reports. Sales are aggregated per customer before any join to avoid skew from high-volume customers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    months_between,
    row_number,
    when,
)

from ledgerloom.functions.aggregates import total, total_or_zero
from ledgerloom.functions.fiscal import fiscal_year, month_start
from ledgerloom.functions.numbers import MONEY_TOTAL, ratio
from ledgerloom.operators.ordered import RangePartitionedGroups
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import customer_key


def _aggregate_net_sales_by_customer(layers: Layers) -> DataFrame:
    return layers.sale_facts.groupBy(customer_key()).agg(
        total_or_zero("net_amount").alias("net_sales")
    )


def credit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise credit limits, balances, limit breaches and sales by risk rating and KYC status."""
    layers = Layers.open(spark, data_dir)
    excess = when(
        col("outstanding") > col("credit_limit"),
        col("outstanding") - col("credit_limit"),
    )
    return (
        layers.valid_customers.withColumn("customer_key", customer_key())
        .join(_aggregate_net_sales_by_customer(layers), "customer_key", "left")
        .groupBy("risk_rating", "kyc_status_clean")
        .agg(
            count("*").alias("customers"),
            total_or_zero("credit_limit").alias("total_limit"),
            total_or_zero("outstanding").alias("total_outstanding"),
            count(excess).alias("over_limit_customers"),
            total_or_zero(excess).alias("over_limit_amount"),
            total_or_zero("net_sales").alias("net_sales"),
        )
    )


def top_customers_by_region(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top customers by net sales in each region and fiscal year, with their risk rating."""
    layers = Layers.open(spark, data_dir)
    # The rank filter is pushed down as a window group limit, so each task emits only its local top N.
    rank_window = Window.partitionBy("region", "fiscal_year").orderBy(
        desc("net_sales"), "customer_key"
    )
    top_customers = (
        layers.sale_facts.dropna(subset=["region", "txn_date", "net_amount"])
        .groupBy("region", fiscal_year("txn_date").alias("fiscal_year"), customer_key())
        .agg(count("*").alias("transactions"), total("net_amount").alias("net_sales"))
        .withColumn("sales_rank", row_number().over(rank_window))
        .where(col("sales_rank") <= top)
    )
    customer_master = layers.valid_customers.select(
        customer_key(), "customer_name", "risk_rating"
    )
    return top_customers.join(customer_master, "customer_key", "left").select(
        "region",
        "fiscal_year",
        col("sales_rank").cast("bigint"),
        "customer_key",
        "customer_name",
        "risk_rating",
        "transactions",
        "net_sales",
    )


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by net sales with their cumulative share, to measure revenue concentration."""
    customers = _aggregate_net_sales_by_customer(
        Layers.open(spark, data_dir)
    ).withColumn("largest_first", -col("net_sales"))
    ordered = RangePartitionedGroups.of(
        customers, [], ["largest_first", "customer_key"]
    )
    return ordered.with_running_sums(
        sales_rank=lit(1), cumulative_net=col("net_sales")
    ).rows.select(
        "customer_key",
        "net_sales",
        "sales_rank",
        col("cumulative_net").cast(MONEY_TOTAL),
        ratio("cumulative_net", "cumulative_net_total").alias("cumulative_share"),
    )


def onboarding_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active customers and net sales for each monthly cohort, by months since onboarding.

    Sales dated before the onboarding month are kept, with a negative ``months_since``.
    """
    layers = Layers.open(spark, data_dir)
    cohorts = layers.valid_customers.where(
        col("onboarding_date_clean").isNotNull()
    ).select(customer_key(), month_start("onboarding_date_clean").alias("cohort_month"))
    customer_monthly_sales = (
        layers.sale_facts.where(col("txn_date").isNotNull())
        .groupBy(customer_key(), month_start("txn_date").alias("month"))
        .agg(F.sum("net_amount").alias("net_sales"))
    )
    activity = (
        customer_monthly_sales.join(cohorts, "customer_key")
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"),
            total_or_zero("net_sales").alias("net_sales"),
        )
    )
    return activity.join(
        cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size")),
        "cohort_month",
    ).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        ratio("active_customers", "cohort_size").alias("active_share"),
        "net_sales",
    )
