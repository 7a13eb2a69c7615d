"""Sales rep reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, find_in_set, greatest, lit, upper, when

from ledgerloom.functions.aggregates import or_zero, total
from ledgerloom.functions.fiscal import month_start
from ledgerloom.functions.numbers import MONEY_TOTAL, ONE_PERCENT, ratio
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import rank_descending
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import product_key
from ledgerloom.sources.sheets import TARGET_PERIODS
from ledgerloom.sources.storage import stage


def _target_month_index() -> Column:
    """Return the 1-based index of ``period`` in ``TARGET_PERIODS``."""
    return find_in_set("period", lit(",".join(TARGET_PERIODS)))


def rep_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute YTD sales against target for each rep in the targets sheet, ranked within region and month."""
    layers = Layers.open(spark, data_dir)
    regions = layers.silver_targets.select(
        "row_id", upper("region").alias("region_key")
    )
    # Each window partition has twelve rows, one per month.
    ytd_window = Window.partitionBy("row_id").orderBy(_target_month_index())
    ytd_totals = (
        layers.gold_sales_vs_target.join(regions, "row_id")
        .select(
            "row_id",
            "period",
            "sales_rep",
            "region_key",
            F.sum(or_zero("target_amount"))
            .over(ytd_window)
            .cast(MONEY_TOTAL)
            .alias("ytd_target"),
            F.sum("actual_amount")
            .over(ytd_window)
            .cast(MONEY_TOTAL)
            .alias("ytd_actual"),
        )
        .withColumn("ytd_achievement", ratio("ytd_actual", "ytd_target"))
    )
    return rank_descending(
        stage(ytd_totals), ["region_key", "period"], "ytd_actual", "region_rank"
    )


def rep_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate commission and GST on completed sales per rep and month, using price list rates.

    Amounts are rounded only after summing. Sales without a commission rate earn no commission and
    are counted in ``unrated_transactions``.
    """
    layers = Layers.open(spark, data_dir)
    product_sales = (
        layers.sale_facts.where(col("status") == "Completed")
        .dropna(subset=["txn_date", "net_amount"])
        .groupBy(
            "sales_rep", month_start("txn_date").alias("month_start"), product_key()
        )
        .agg(count("*").alias("transactions"), total("net_amount").alias("net_sales"))
    )
    with_rates = lookup_join(
        lookup_join(product_sales, layers.price_list, "product_key"),
        layers.rep_names,
        "sales_rep",
    )

    def sum_at_rate(rate_column: str) -> Column:
        unrounded = F.sum(col("net_sales") * col(rate_column) * ONE_PERCENT)
        return or_zero(F.round(unrounded, 2).cast(MONEY_TOTAL))

    return with_rates.groupBy(
        upper("sales_rep_clean").alias("rep_key"), "month_start"
    ).agg(
        F.sum("transactions").alias("transactions"),
        total("net_sales").alias("net_sales"),
        sum_at_rate("commission_pct").alias("commission_amount"),
        sum_at_rate("gst_rate_pct").alias("gst_amount"),
        or_zero(F.sum(when(col("commission_pct").isNull(), col("transactions")))).alias(
            "unrated_transactions"
        ),
    )


def rep_trend_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares line to twelve monthly actuals per rep in the targets sheet, and forecast the next month.

    The months are evenly spaced, so the fit has a closed form based on two exact sums: the amounts, and
    the amounts weighted by twice their month's offset from the middle of the year.
    """
    num_months = len(TARGET_PERIODS)
    weight = (2 * _target_month_index() - (num_months + 1)).cast("decimal(2,0)")
    regression_sums = (
        Layers.open(spark, data_dir)
        .gold_sales_vs_target.groupBy("row_id", "sales_rep")
        .agg(
            total("actual_amount").alias("level"),
            total(col("actual_amount") * weight).alias("tilt"),
        )
    )
    mean_term = col("level") * (num_months - 1)
    trend_term = col("tilt") * 3
    denominator = lit(num_months * (num_months - 1))
    return regression_sums.select(
        "row_id",
        "sales_rep",
        ratio(trend_term * 2, denominator * (num_months + 1)).alias("slope"),
        ratio(mean_term - trend_term, denominator).alias("intercept"),
        greatest(ratio(mean_term + trend_term, denominator), lit(0.0)).alias(
            "projected_next"
        ),
    )
