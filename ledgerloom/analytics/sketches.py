"""Approximate aggregates using sketches, which are built once at the finest grain and merged for subtotals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    upper,
)

from ledgerloom.functions.aggregates import or_unknown
from ledgerloom.functions.fiscal import fiscal_quarter, fiscal_year
from ledgerloom.functions.numbers import MONEY
from ledgerloom.operators.reshaping import roll_up
from ledgerloom.plans.layers import Layers
from ledgerloom.sources.warehouse import Warehouse

# 2 ** 14 HyperLogLog registers give a standard error of 0.8% in 8 KB.
_HLL_LG_CONFIG_K = 14
# A KLL sketch of this size has a rank error of about 0.04%.
_KLL_K = 8192
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct purchasing customers per region and fiscal period.

    One sketch per region and quarter is stored in ``active_customer_sketches``. Any union of these
    sketches counts each customer once, without rescanning the sales.
    """
    sketches = (
        Layers.open(spark, data_dir)
        .sale_facts.where(col("txn_date").isNotNull())
        .groupBy(
            or_unknown("region").alias("region"),
            fiscal_year("txn_date").alias("fiscal_year"),
            fiscal_quarter("txn_date").alias("fiscal_quarter"),
        )
        .agg(
            count("*").alias("transactions"),
            hll_sketch_agg(upper("customer_id"), _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    period_groupings = [("fiscal_year", "fiscal_quarter"), ("fiscal_year",), ()]
    return roll_up(
        Warehouse(spark, warehouse_dir).write("active_customer_sketches", sketches),
        [*(("region", *grouping) for grouping in period_groupings), *period_groupings],
        transactions=F.sum("transactions"),
        active_customers=hll_sketch_estimate(hll_union_agg("sketch")),
    )


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts by category and region, for audit thresholds.

    The sketches store integer paise, so every estimate is an observed amount, with no precision loss on large values.
    """
    dimensions = ("product_category", "region")
    amount_paise = (col("net_amount") * 100).cast("bigint")
    sketches = (
        Layers.open(spark, data_dir)
        .sale_facts.where(col("net_amount").isNotNull())
        .groupBy(*(or_unknown(dimension).alias(dimension) for dimension in dimensions))
        .agg(
            count("*").alias("transactions"),
            kll_sketch_agg_bigint(amount_paise, _KLL_K).alias("sketch"),
        )
    )
    merged_sketches = roll_up(
        sketches,
        [dimensions, dimensions[:1], dimensions[1:], ()],
        transactions=F.sum("transactions"),
        sketch=kll_merge_agg_bigint("sketch", _KLL_K),
    )
    quantiles = (
        (
            kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast("decimal(18,0)")
            / 100
        )
        .cast(MONEY)
        .alias(name)
        for name, rank in _QUANTILES.items()
    )
    return merged_sketches.select(*dimensions, "transactions", *quantiles)
