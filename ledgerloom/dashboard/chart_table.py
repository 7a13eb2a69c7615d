"""Precomputed chart data for every slicer combination, so each dashboard view is a simple lookup."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, lit, replace, upper, when

from ledgerloom.dashboard.charts import DIMENSIONS
from ledgerloom.dashboard.kpis import SLICER_LEVELS, SLICERS, sales_measures
from ledgerloom.dashboard.slicers import Slicers
from ledgerloom.functions.aggregates import ALL, or_unknown, total
from ledgerloom.functions.fiscal import calendar_labels, month_start
from ledgerloom.operators.ordered import rank_descending
from ledgerloom.operators.reshaping import roll_up
from ledgerloom.plans.gold import build_fiscal_calendar
from ledgerloom.plans.layers import Layers
from ledgerloom.session import run_concurrently
from ledgerloom.sources.storage import stage
from ledgerloom.sources.warehouse import Warehouse

CHART_TABLE = "dashboard_charts"
TREND = "trend"
# Approximate number of rows each task sorts during the rollup.
ROLLED_ROWS_PER_TASK = 250_000


def build_chart_rows(facts: DataFrame) -> DataFrame:
    """Build one row per slicer combination, chart and member, rolling up facts pre-aggregated by month and status.

    Ranking leaves each partition sorted by chart and slicers, which enables data skipping when reading one view.
    """
    month = month_start("txn_date")
    labels = {
        "month": month,
        "status": or_unknown("status"),
        TREND: date_format(month, "yyyy-MM"),
    }
    monthly_sales = stage(
        facts.withColumns(labels)
        .unpivot(
            ["month", "status", "net_amount"], [*DIMENSIONS, TREND], "chart", "member"
        )
        .groupBy("month", "status", "chart", "member")
        .agg(*sales_measures())
    )
    # The rollup expands each row once per grouping set, which Spark doesn't account for when sizing partitions.
    num_partitions = (
        monthly_sales.count() * len(SLICER_LEVELS) // ROLLED_ROWS_PER_TASK + 1
    )
    repartitioned = monthly_sales.withColumn("member_key", upper("member")).repartition(
        num_partitions, "chart", "member_key"
    )
    member_totals = roll_up(
        repartitioned.withColumns(calendar_labels("month")),
        [(*level, "chart", "member_key") for level in SLICER_LEVELS],
        member=F.min("member"),
        total_net_sales=total("total_net_sales"),
        total_transactions=F.sum("total_transactions"),
    ).dropna(subset=["fiscal_year"])
    return _with_sort_order(
        member_totals.where((col("chart") != TREND) | col("member").isNotNull())
    )


def _with_sort_order(member_totals: DataFrame) -> DataFrame:
    """Add ``sort_order`` in one ranking pass: bars by descending sales, trend months chronologically."""
    view_columns = ["chart", *SLICERS]
    is_trend = col("chart") == TREND
    net_sales = col("total_net_sales")
    month_sort_key = -replace("member", lit("-")).try_cast("int")
    ranking_columns = {
        "weight": when(is_trend, month_sort_key).otherwise(net_sales),
        "trend_sales": when(is_trend, net_sales),
    }
    staged_df = stage(
        member_totals.withColumns(ranking_columns).select(
            *view_columns, "member", "total_transactions", *ranking_columns
        )
    )
    return rank_descending(staged_df, view_columns, "weight", "sort_order").select(
        *SLICERS,
        "chart",
        "member",
        when(is_trend, col("trend_sales"))
        .otherwise(col("weight"))
        .alias("total_net_sales"),
        "total_transactions",
        "sort_order",
    )


def dashboard_charts_by_slicer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the fact table, the fiscal calendar, and bar chart and trend data for every slicer combination."""
    warehouse = Warehouse(spark, warehouse_dir)
    facts = Layers.open(spark, data_dir).store("gold_fact_sales", warehouse)

    def write_charts() -> DataFrame:
        return warehouse.write(CHART_TABLE, build_chart_rows(facts))

    return run_concurrently(
        spark,
        [
            write_charts,
            partial(warehouse.write, "dim_date", build_fiscal_calendar(facts)),
        ],
    )[0]


def read_chart(
    warehouse: Warehouse, chart: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Read a chart for the given slicers, in display order. A quarter requires a year; a month requires a quarter."""
    if chart not in (*DIMENSIONS, TREND):
        raise ValueError(
            f"There is no chart {chart!r}; choose one of {', '.join(DIMENSIONS)} or {TREND}"
        )
    if (slicers.month_year and not slicers.fiscal_quarter) or (
        slicers.fiscal_quarter and not slicers.fiscal_year
    ):
        raise ValueError("A period is chosen from the fiscal year downwards")
    chart_df = warehouse.read(CHART_TABLE).where(col("chart") == chart)
    for slicer in SLICERS:
        chart_df = chart_df.where(col(slicer) == (getattr(slicers, slicer) or ALL))
    return chart_df.drop(*SLICERS, "chart").sort("sort_order", "member")
