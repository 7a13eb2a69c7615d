"""Data quality controls for the targets sheet and sales rep attribution."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, count, size, upper

from ledgerloom.functions.aggregates import or_zero, total_or_zero
from ledgerloom.functions.numbers import MONEY_TOTAL
from ledgerloom.plans.layers import Layers
from ledgerloom.sources.sheets import TARGET_MONTHS


def target_sheet_footing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List target rows that have missing values or whose monthly targets don't sum to the annual target."""
    months_total = reduce(operator.add, map(or_zero, TARGET_MONTHS)).cast(MONEY_TOTAL)
    non_null_months = size(array_compact(array(*TARGET_MONTHS)))
    return (
        Layers.open(spark, data_dir)
        .silver_targets.select(
            "row_id",
            "sales_rep",
            "annual_target",
            months_total.alias("months_total"),
            (len(TARGET_MONTHS) - non_null_months).alias("missing_months"),
        )
        .withColumn(
            "difference", (col("annual_target") - col("months_total")).cast(MONEY_TOTAL)
        )
        .where((col("missing_months") > 0) | ~col("difference").eqNullSafe(0))
    )


def rep_attribution_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales that match one listed rep's full name but are attributed to another rep.

    Reps are matched by surname, so all sales for a shared surname are attributed to the first rep listed.
    """
    layers = Layers.open(spark, data_dir)
    named_rep_key = upper("sales_rep").alias("named_rep_key")
    conflicts = (
        layers.rep_names.select(
            named_rep_key, col("sales_rep_clean").alias("credited_rep")
        )
        .where(col("named_rep_key") != upper("credited_rep"))
        .distinct()
        .join(
            layers.silver_targets.select(named_rep_key).distinct(),
            "named_rep_key",
            "left_semi",
        )
    )
    sales_by_rep = layers.sale_facts.groupBy(named_rep_key).agg(
        count("*").alias("transactions"), total_or_zero("net_amount").alias("net_sales")
    )
    return conflicts.join(sales_by_rep, "named_rep_key")
