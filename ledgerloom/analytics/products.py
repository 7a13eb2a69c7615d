"""Product reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, when

from ledgerloom.functions.aggregates import total_or_zero
from ledgerloom.functions.fiscal import in_fiscal_year
from ledgerloom.functions.numbers import ratio
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import product_key


def product_growth_bridge(
    spark: SparkSession,
    data_dir: str,
    base_year: str = "FY2024",
    fiscal_year: str = "FY2025",
) -> DataFrame:
    """Decompose each product's growth between two fiscal years into volume and ticket size effects.

    ``volume_effect`` is the change in transaction count times the base year's average sale, and
    ``ticket_effect`` is the remainder. All growth of a new product is attributed to volume.
    Sales with a null amount are excluded.
    """
    in_base_year = in_fiscal_year("txn_date", base_year)
    in_current_year = in_fiscal_year("txn_date", fiscal_year)
    amount = col("net_amount")
    product_totals = (
        Layers.open(spark, data_dir)
        .sale_facts.where((in_base_year | in_current_year) & amount.isNotNull())
        .groupBy(product_key())
        .agg(
            count_if(in_base_year).alias("base_transactions"),
            total_or_zero(when(in_base_year, amount)).alias("base_net_sales"),
            count_if(in_current_year).alias("transactions"),
            total_or_zero(when(in_current_year, amount)).alias("net_sales"),
        )
    )
    growth = (col("net_sales") - col("base_net_sales")).cast("double")
    transaction_delta = col("transactions") - col("base_transactions")
    volume_effect = coalesce(
        transaction_delta * ratio("base_net_sales", "base_transactions"), growth
    )
    return product_totals.withColumns(
        {"volume_effect": volume_effect, "ticket_effect": growth - volume_effect}
    )
