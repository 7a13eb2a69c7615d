"""Statistical tests on sale amounts, and audit sampling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    log10,
    struct,
    substring,
)

from ledgerloom.functions.numbers import MONEY_TOTAL, ratio, integer_divide
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import RangePartitionedGroups, exact_median
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import product_key
from ledgerloom.sources.storage import stage

_DIGITS = range(1, 10)


def first_digit_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first-digit distribution of each branch's net amounts with Benford's law.

    Fabricated amounts, and amounts kept just under an approval limit, produce a high ``mean_abs_deviation``.
    """
    facts = Layers.open(spark, data_dir).sale_facts.where(col("net_amount") > 0)
    first_digit = substring(
        (col("net_amount") * 100).cast("bigint").cast("string"), 1, 1
    ).cast("int")
    digit_counts = [
        struct(
            lit(digit).alias("digit"),
            count_if(col("first_digit") == digit).alias("observed"),
        )
        for digit in _DIGITS
    ]
    digit_shares = (
        facts.withColumn("first_digit", first_digit)
        .groupBy("branch")
        .agg(count("*").alias("amounts"), array(*digit_counts).alias("tallies"))
        .select("branch", "amounts", inline("tallies"))
        .withColumn("observed_share", ratio("observed", "amounts"))
        .withColumn("expected_share", log10(1 + 1 / col("digit")))
    )
    deviation = avg(F.abs(col("observed_share") - col("expected_share"))).over(
        Window.partitionBy("branch")
    )
    return digit_shares.withColumn("mean_abs_deviation", deviation).drop("amounts")


def monetary_unit_sample(
    spark: SparkSession, data_dir: str, points: int = 200
) -> DataFrame:
    """Draw a deterministic audit sample of valid sales, weighted by amount.

    The cumulative net amount, in source row order, is split into ``points`` equal intervals, and the
    sale containing each interval's midpoint is selected. ``hits`` is the number of midpoints a sale covers.
    """
    sales = Layers.open(spark, data_dir).valid_sales.select(
        "row_id", "transaction_id", "net_amount_clean"
    )
    amount = col("net_amount_clean")
    cumulative_sales = (
        RangePartitionedGroups.of(sales.where(amount > 0), [], ["row_id"])
        .with_running_sums(net=amount)
        .rows
    )
    running_total = col("net").cast(MONEY_TOTAL)
    grand_total = col("net_total").cast(MONEY_TOTAL)

    def count_points_up_to(position: Column) -> Column:
        return integer_divide(position * (2 * points) + grand_total, grand_total * 2)

    hits = (
        count_points_up_to(running_total) - count_points_up_to(running_total - amount)
    ).cast("int")
    return cumulative_sales.select(
        *sales.columns, running_total.alias("cumulative_net"), hits.alias("hits")
    ).where(col("hits") > 0)


def sale_price_outliers(
    spark: SparkSession, data_dir: str, max_deviations: int = 5
) -> DataFrame:
    """Flag valid sales whose unit price is far from the product's median, for example due to misplaced digits.

    Distance is measured in median absolute deviations (MAD), which are robust to outliers.
    Both medians are exact, and are computed from counts per product and price.
    """
    sales = stage(
        Layers.open(spark, data_dir)
        .valid_sales.dropna(subset=["product_name", "unit_price_clean"])
        .select("transaction_id", product_key(), "unit_price_clean")
    )
    median_prices = stage(
        exact_median(sales, ["product_key"], "unit_price_clean", "median_price")
    )
    deviations = lookup_join(sales, median_prices, "product_key").withColumn(
        "deviation", F.abs(col("unit_price_clean") - col("median_price"))
    )
    median_deviations = exact_median(
        deviations, ["product_key"], "deviation", "median_deviation"
    )
    return (
        lookup_join(deviations, stage(median_deviations), "product_key")
        .where(col("deviation") > col("median_deviation") * max_deviations)
        .select(
            *sales.columns,
            col("median_price").cast("double"),
            col("median_deviation").cast("double")
        )
    )
