"""The dashboard's charts and tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number, upper, when

from ledgerloom.dashboard.kpis import sales_measures
from ledgerloom.dashboard.slicers import Slicers
from ledgerloom.functions import fiscal
from ledgerloom.functions.aggregates import total, total_or_zero
from ledgerloom.functions.identifiers import (
    INVALID_GST,
    INVALID_PAN,
    INVALID_PAN_AND_GST,
    has_tax_exception,
)
from ledgerloom.functions.numbers import ratio
from ledgerloom.operators.joins import create_label_rows, union_all
from ledgerloom.operators.ordered import rank_descending
from ledgerloom.operators.reshaping import roll_up
from ledgerloom.plans.gold import CUSTOMER_DETAILS
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import CUSTOMER_RULES, SALE_RULES
from ledgerloom.sources.storage import stage

DIMENSIONS = ("region", "branch", "product_category", "sales_rep", "risk_rating")


def aggregate_by_dimensions(facts: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate net sales and transaction counts by dimension and member in one pass over the facts.

    Members are grouped case-insensitively and displayed using the spelling that sorts first. Case variants are merged
    after pre-aggregation, because ``min`` on strings would force sort aggregation of all facts instead of hashing.
    """
    totals_by_spelling = (
        facts.unpivot("net_amount", list(dimensions), "dimension", "member")
        .groupBy("dimension", "member")
        .agg(*sales_measures())
    )
    return (
        totals_by_spelling.groupBy("dimension", upper("member").alias("member_key"))
        .agg(
            F.min("member").alias("member"),
            total("total_net_sales").alias("total_net_sales"),
            F.sum("total_transactions").alias("total_transactions"),
        )
        .drop("member_key")
    )


def sales_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break net sales down by each of the bar chart's five dimensions."""
    return aggregate_by_dimensions(
        Layers.open(spark, data_dir).gold_fact_sales, *DIMENSIONS
    )


def sales_breakdown_sliced(
    spark: SparkSession,
    data_dir: str,
    dimension: str = "branch",
    fiscal_year: str | None = "FY2025",
    fiscal_quarter: str | None = None,
    status: str | None = "Completed",
    month_year: str | None = None,
) -> DataFrame:
    """Return the sales, share and rank of each member of a bar chart dimension, filtered by the slicers."""
    if dimension not in DIMENSIONS:
        raise ValueError(
            f"Cannot break sales down by {dimension!r}; choose one of {', '.join(DIMENSIONS)}"
        )
    layers = Layers.open(spark, data_dir)
    slicers = Slicers(fiscal_year, fiscal_quarter, status, month_year)
    facts = (
        layers.gold_fact_sales if dimension in CUSTOMER_DETAILS else layers.sale_facts
    )
    member_totals = stage(
        aggregate_by_dimensions(slicers.apply(facts), dimension).drop("dimension")
    )
    share = ratio(
        "total_net_sales", member_totals.agg(F.sum("total_net_sales")).scalar()
    )
    return rank_descending(
        member_totals.withColumn("share", share), [], "total_net_sales", "sales_rank"
    ).sort("sales_rank")


def sales_trend(
    spark: SparkSession,
    data_dir: str,
    fiscal_year: str | None = None,
    fiscal_quarter: str | None = None,
    status: str | None = None,
    month_year: str | None = None,
) -> DataFrame:
    """Return monthly net sales filtered by the slicers, numbered in fiscal calendar order (April to March)."""
    slicers = Slicers(fiscal_year, fiscal_quarter, status, month_year)
    facts = slicers.apply(Layers.open(spark, data_dir).sale_facts).where(
        col("txn_date").isNotNull()
    )
    monthly_sales = facts.groupBy(fiscal.month_start("txn_date").alias("month")).agg(
        *sales_measures()
    )
    # The unpartitioned window is safe: it has one row per calendar month, regardless of sales volume.
    sort_order = row_number().over(Window.orderBy("month")).cast("bigint")
    return monthly_sales.withColumns(fiscal.calendar_labels("month")).select(
        "fiscal_year",
        "fiscal_month_num",
        "fiscal_quarter",
        "month_year",
        "total_net_sales",
        "total_transactions",
        sort_order.alias("sort_order"),
    )


def exceptions_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count compliance exceptions by source and reason, with a total row and a total column."""
    exceptions = Layers.open(spark, data_dir).gold_compliance_exceptions.select(
        "source_type", "exception_reason"
    )
    sources = create_label_rows(
        spark, "source_type", [SALE_RULES.source_type, CUSTOMER_RULES.source_type]
    )
    reason = col("exception_reason")
    return roll_up(
        union_all([exceptions, sources]),
        [["source_type"], []],
        invalid_gst=count_if(reason == INVALID_GST),
        invalid_pan=count_if(reason == INVALID_PAN),
        invalid_pan_and_gst=count_if(reason == INVALID_PAN_AND_GST),
        total_exceptions=count(reason),
    )


def exception_rate_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share and value of valid sales with an invalid tax id, by branch and fiscal year."""
    facts = Layers.open(spark, data_dir).sale_facts
    has_exception = has_tax_exception()
    return facts.groupBy(
        "branch", fiscal.fiscal_year("txn_date").alias("fiscal_year")
    ).agg(
        count("*").alias("transactions"),
        count_if(has_exception).alias("exception_transactions"),
        ratio(count_if(has_exception), count("*")).alias("exception_rate"),
        total_or_zero(when(has_exception, col("net_amount"))).alias(
            "exception_net_sales"
        ),
    )
