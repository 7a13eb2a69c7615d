"""Dashboard KPI measures.

There are two exception rates. ``pct_sales_with_exception`` is the report's established measure: it
divides exceptions across all sales, including rejected ones, by the valid sales count, so it can exceed 1.
``pct_valid_sales_with_exception`` uses only valid sales in both the numerator and the denominator.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, upper, when

from ledgerloom.functions.aggregates import or_unknown, or_zero, total
from ledgerloom.functions.fiscal import calendar_labels, month_label, month_start
from ledgerloom.functions.identifiers import has_tax_exception
from ledgerloom.functions.numbers import ratio
from ledgerloom.operators.joins import lookup_join, union_all
from ledgerloom.operators.reshaping import roll_up
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.reps import count_listings_per_rep, with_resolved_rep_names
from ledgerloom.plans.silver import SALE_RULES
from ledgerloom.sources.sheets import TARGET_PERIODS

PERIOD_LEVELS = ("fiscal_year", "fiscal_quarter", "month_year")
SLICERS = (*PERIOD_LEVELS, "status")
# Grouping sets for the valid slicer combinations: each prefix of the period hierarchy, with or without status.
SLICER_LEVELS = [
    (*PERIOD_LEVELS[:depth], *status)
    for status in ((), ("status",))
    for depth in range(len(SLICERS))
]


def sales_measures() -> tuple[Column, Column]:
    """Return aggregate expressions for net sales and transaction count over fact rows."""
    return total("net_amount").alias("total_net_sales"), count("*").alias(
        "total_transactions"
    )


def _count_flagged_facts() -> Column:
    return count_if(has_tax_exception()).alias("flagged_facts")


def _rollup_measures() -> dict[str, Column]:
    """Return expressions that re-aggregate the fact measures from a finer grain."""
    return {
        "total_net_sales": total("total_net_sales"),
        "total_transactions": or_zero(F.sum("total_transactions")),
        "flagged_facts": or_zero(F.sum("flagged_facts")),
    }


def _is_sales_exception() -> Column:
    return col("source_type") == SALE_RULES.source_type


def _combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    unioned_df = union_all(single_row_dfs)
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))


def _totals_from_comparison(layers: Layers) -> DataFrame:
    """Return sales and target totals as one row, using the stored ``gold_sales_vs_target`` table."""
    comparison_measures = (
        total("target_amount").alias("total_target"),
        total("actual_amount").alias("total_actual"),
    )
    sales_totals = layers.sale_facts.agg(*sales_measures(), _count_flagged_facts())
    return _combine_single_rows(
        sales_totals, layers.gold_sales_vs_target.agg(*comparison_measures)
    )


def _totals_in_one_pass(layers: Layers) -> DataFrame:
    """Return sales and target totals without deriving ``gold_sales_vs_target``, to avoid deduplicating sales twice."""
    target_period_amount = when(
        month_label("txn_date").isin(*TARGET_PERIODS), col("net_amount")
    )
    sales_by_rep_name = layers.sale_facts.groupBy("sales_rep").agg(
        *sales_measures(),
        _count_flagged_facts(),
        total(target_period_amount).alias("actual"),
    )
    rep_sales = with_resolved_rep_names(
        sales_by_rep_name, layers.silver_targets
    ).withColumn("rep_key", upper("sales_rep_clean"))
    sales_totals = lookup_join(
        rep_sales, count_listings_per_rep(layers.silver_targets), "rep_key"
    ).agg(
        *(measure.alias(name) for name, measure in _rollup_measures().items()),
        total(col("actual") * col("listings")).alias("credited"),
    )
    target_totals = layers.gold_targets_long.agg(
        total("target_amount").alias("total_target"), count("*").alias("months")
    )
    total_actual = when(col("months") > 0, or_zero("credited"))
    return _combine_single_rows(sales_totals, target_totals).withColumn(
        "total_actual", total_actual
    )


def compute_dashboard_measures(layers: Layers) -> DataFrame:
    """Return all measures as one row. The three reporting tables are aggregated separately to avoid join fan-out."""
    exception_counts = layers.gold_compliance_exceptions.agg(
        count_if(_is_sales_exception()).alias("sales_exceptions"),
        count("*").alias("total_exceptions"),
    )
    compute_totals = (
        _totals_from_comparison
        if "gold_sales_vs_target" in layers.stored
        else _totals_in_one_pass
    )
    return _combine_single_rows(compute_totals(layers), exception_counts).select(
        "total_net_sales",
        "total_transactions",
        "total_target",
        "total_actual",
        ratio("total_actual", "total_target").alias("target_achievement"),
        "sales_exceptions",
        "total_exceptions",
        ratio("sales_exceptions", "total_transactions").alias(
            "pct_sales_with_exception"
        ),
        ratio("flagged_facts", "total_transactions").alias(
            "pct_valid_sales_with_exception"
        ),
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's sales, target and compliance KPIs as one row."""
    return compute_dashboard_measures(Layers.open(spark, data_dir))


def kpis_by_slicer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the KPI cards for every combination of the period and status slicers.

    Slicers apply only to the facts; the target and exception count are unfiltered, as on the
    dashboard. Facts are pre-aggregated by month and status before the rollup.
    """
    layers = Layers.open(spark, data_dir)
    monthly_sales = (
        layers.sale_facts.groupBy(
            month_start("txn_date").alias("month"), or_unknown("status").alias("status")
        )
        .agg(*sales_measures(), _count_flagged_facts())
        .withColumns(calendar_labels("month"))
    )
    slicer_totals = roll_up(monthly_sales, SLICER_LEVELS, **_rollup_measures())
    total_target = layers.gold_targets_long.agg(total("target_amount")).scalar()
    sales_exceptions = (
        layers.gold_compliance_exceptions.where(_is_sales_exception())
        .agg(count("*"))
        .scalar()
    )
    return slicer_totals.where(col("fiscal_year").isNotNull()).select(
        *SLICERS,
        "total_net_sales",
        "total_transactions",
        total_target.alias("total_target"),
        ratio(sales_exceptions, "total_transactions").alias("pct_sales_with_exception"),
        ratio("flagged_facts", "total_transactions").alias(
            "pct_valid_sales_with_exception"
        ),
    )
