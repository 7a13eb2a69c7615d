"""Reconciliation checks that compare the same metric across tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    upper,
    when,
)

from ledgerloom.controls.checks import ControlFailure
from ledgerloom.functions.aggregates import ALL, or_zero, total, total_or_zero
from ledgerloom.functions.fiscal import month_label, month_start
from ledgerloom.functions.identifiers import has_tax_exception
from ledgerloom.functions.labels import REGIONS, standardize_label
from ledgerloom.functions.numbers import MONEY_TOTAL, looks_negative, ratio
from ledgerloom.operators.joins import create_label_rows, lookup_join, union_all
from ledgerloom.operators.reshaping import stack_cases
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.reps import count_listings_per_rep
from ledgerloom.plans.silver import SALE_RULES, is_valid
from ledgerloom.session import run_concurrently
from ledgerloom.sources.sheets import (
    CUSTOMERS,
    PRICING,
    SALES,
    TARGET_MONTHS,
    TARGET_PERIODS,
    TARGETS,
)

CHECKS = (
    *("sales_rows", "customer_rows", "target_rows", "pricing_rows"),
    *("fact_rows", "fact_net", "actuals_net", "target_months", "exception_rows"),
)
BRIDGE_LINES = (
    "total_net_sales",
    "undated",
    "outside_target_months",
    "rep_without_target",
    "matched",
    "counted_again",
)

_MeasuresByName = dict[str, Column]


def _check_side_columns(
    upstream: _MeasuresByName | None = None, downstream: _MeasuresByName | None = None
) -> list[Column]:
    """Alias a table's upstream and downstream measures as ``<side>_<check>``."""
    sides = {"upstream": upstream or {}, "downstream": downstream or {}}
    return [
        measure.alias(f"{side}_{check}")
        for side in sides
        for check, measure in sides[side].items()
    ]


def _compute_table_totals(
    layers: Layers, control_columns: Mapping[str, str | None]
) -> DataFrame:
    """Return one row of check measures per table, plus control totals for the tables in ``control_columns``."""
    row_count = count("*")
    valid_count = count_if(is_valid())
    exception_count = count_if(has_tax_exception())
    valid_net = F.sum(when(is_valid(), col("net_amount_clean")))
    dated_net = F.sum(when(col("txn_date").isNotNull(), col("net_amount")))
    sheets = {
        "sales_rows": SALES,
        "customer_rows": CUSTOMERS,
        "target_rows": TARGETS,
        "pricing_rows": PRICING,
    }
    measures_by_table = {
        "silver_sales": _check_side_columns(
            upstream={
                "fact_rows": valid_count,
                "fact_net": valid_net,
                "exception_rows": exception_count,
            },
            downstream={"sales_rows": valid_count},
        ),
        "silver_sales_rejects": _check_side_columns(
            downstream={"sales_rows": row_count}
        ),
        "silver_customers": _check_side_columns(
            upstream={"exception_rows": exception_count},
            downstream={"customer_rows": valid_count},
        ),
        "silver_customer_rejects": _check_side_columns(
            downstream={"customer_rows": row_count}
        ),
        "silver_targets": _check_side_columns(
            upstream={"target_months": row_count * len(TARGET_MONTHS)},
            downstream={"target_rows": row_count},
        ),
        "silver_pricing": _check_side_columns(downstream={"pricing_rows": row_count}),
        "gold_fact_sales": _check_side_columns(
            upstream={"actuals_net": dated_net},
            downstream={"fact_rows": row_count, "fact_net": F.sum("net_amount")},
        ),
        "gold_actuals_by_month": _check_side_columns(
            downstream={"actuals_net": F.sum("actual_amount")}
        ),
        "gold_sales_vs_target": _check_side_columns(
            downstream={"target_months": row_count}
        ),
        "gold_compliance_exceptions": _check_side_columns(
            downstream={"exception_rows": row_count}
        ),
    }
    for table, column in control_columns.items():
        control_total = total_or_zero(column) if column else lit(None).cast(MONEY_TOTAL)
        totals = (
            lit(table).alias("table_name"),
            row_count.alias("row_count"),
            control_total.alias("control_total"),
        )
        measures_by_table.setdefault(table, []).extend(totals)
    raw_counts = [
        layers.raw(sheet).agg(*_check_side_columns(upstream={check: row_count}))
        for check, sheet in sheets.items()
    ]
    return union_all(
        [
            *raw_counts,
            *(
                getattr(layers, table).agg(*measures)
                for table, measures in measures_by_table.items()
            ),
        ]
    )


def _compare_totals(table_totals: DataFrame) -> DataFrame:
    checks = {check: (f"upstream_{check}", f"downstream_{check}") for check in CHECKS}
    return (
        table_totals.agg(
            *(
                total_or_zero(side).alias(side)
                for sides in checks.values()
                for side in sides
            )
        )
        .select(stack_cases(("check_name", "upstream", "downstream"), **checks))
        .withColumn("is_balanced", col("upstream") == col("downstream"))
    )


def reconcile(layers: Layers) -> DataFrame:
    """Return each check's independently computed upstream and downstream totals, and whether they match."""
    return _compare_totals(_compute_table_totals(layers, {}))


def get_reconciled_totals(
    layers: Layers, control_columns: Mapping[str, str | None]
) -> DataFrame:
    """Reconcile the layers and return each given table's ``row_count`` and ``control_total`` from the same pass.

    Raises ``ControlFailure`` listing every failed check if the layers do not reconcile.
    """
    table_totals = _compute_table_totals(layers, control_columns)
    materialized_totals = table_totals.sparkSession.createDataFrame(
        table_totals.toArrow()
    )
    failed_checks = (
        _compare_totals(materialized_totals).where(~col("is_balanced")).collect()
    )
    if failed_checks:
        messages = (
            f"{check.check_name} ({check.upstream} against {check.downstream})"
            for check in failed_checks
        )
        raise ControlFailure(
            f"The layers do not reconcile: {', '.join(sorted(messages))}"
        )
    return materialized_totals.dropna(subset="table_name").select(
        "table_name", "row_count", "control_total"
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no rows or amounts are lost or duplicated between the raw, silver and gold layers."""
    layers = Layers.open(spark, data_dir)
    # If silver is not stored, staging deduplicates it once, and gold is derived from only the required columns.
    shared_columns = ("customer_id", "is_valid_pan", "is_valid_gst", "record_status")
    stage_sales = partial(
        layers.stage_columns,
        "silver_sales",
        *shared_columns,
        "txn_date",
        "sales_rep",
        "net_amount_clean",
    )
    run_concurrently(
        spark,
        [
            stage_sales,
            partial(layers.stage_columns, "silver_customers", *shared_columns),
        ],
    )
    return reconcile(layers)


def net_sales_to_actuals_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between total net sales and the actuals reported against targets.

    Actuals exclude undated sales, months without targets and reps without targets. Sales of a rep
    listed more than once in the targets sheet are counted once per listing.
    """
    layers = Layers.open(spark, data_dir)
    monthly_sales = layers.sale_facts.groupBy(
        "sales_rep", month_start("txn_date").alias("month")
    ).agg(count("*").alias("transactions"), F.sum("net_amount").alias("amount"))
    matched_reps = layers.rep_names.where("is_matched").select(
        "sales_rep", upper("sales_rep_clean").alias("rep_key")
    )
    outcome = (
        when(col("month").isNull(), "undated")
        .when(~month_label("month").isin(*TARGET_PERIODS), "outside_target_months")
        .when(col("rep_key").isNull(), "rep_without_target")
        .otherwise("matched")
    )
    line_multipliers = create_map(
        *(lit("total_net_sales"), lit(1)),
        *(col("outcome"), lit(1)),
        *(lit("counted_again"), when(col("outcome") == "matched", col("listings") - 1)),
    )
    bridge_lines = (
        lookup_join(
            monthly_sales,
            lookup_join(
                matched_reps, count_listings_per_rep(layers.silver_targets), "rep_key"
            ),
            "sales_rep",
        )
        .withColumn("outcome", outcome)
        .select(
            "transactions",
            "amount",
            explode(line_multipliers).alias("line_name", "times"),
        )
    )
    return (
        union_all([bridge_lines, create_label_rows(spark, "line_name", BRIDGE_LINES)])
        .groupBy("line_name")
        .agg(
            or_zero(F.sum(col("transactions") * col("times"))).alias("transactions"),
            total_or_zero(col("amount") * col("times")).alias("amount"),
        )
    )


def target_scale_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the average monthly target with the average transaction amount, overall and by region.

    A ratio far above 1 means the two sheets use different scales, so target achievement should not
    be interpreted as a percentage.
    """
    layers = Layers.open(spark, data_dir)
    targets = layers.silver_targets.select(
        standardize_label("region", REGIONS).alias("region"),
        explode(array(*TARGET_MONTHS)).alias("target"),
    )
    sales = layers.sale_facts.select("region", col("net_amount").alias("sale"))
    region_totals = (
        union_all([targets, sales, create_label_rows(spark, "region", REGIONS)])
        .groupBy("region")
        .agg(
            F.sum("target").alias("target_sum"),
            count("target").alias("targets"),
            F.sum("sale").alias("sale_sum"),
            count("sale").alias("sales"),
        )
    )
    return (
        region_totals.withColumn(
            "region", explode(array_compact(array("region", lit(ALL))))
        )
        .groupBy("region")
        .agg(
            ratio(F.sum("target_sum"), F.sum("targets")).alias("avg_target"),
            ratio(F.sum("sale_sum"), F.sum("sales")).alias("avg_transaction"),
        )
        .withColumn("scale_ratio", ratio("avg_transaction", "avg_target"))
    )


def sign_loss_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure by status how much net sales are overstated because cleaning strips minus signs and brackets."""
    raw_sales = Layers.open(spark, data_dir).raw(SALES)
    sales = SALE_RULES.valid(
        SALE_RULES.clean(raw_sales, looks_negative("net_amount").alias("is_negative"))
    )
    amount = col("net_amount_clean")
    return (
        sales.where(amount.isNotNull())
        .groupBy(col("status_clean").alias("status"))
        .agg(
            count("*").alias("transactions"),
            count_if("is_negative").alias("negative_rows"),
            total(amount).alias("reported_net"),
            total(when(col("is_negative"), -amount).otherwise(amount)).alias(
                "signed_net"
            ),
        )
        .withColumn(
            "overstatement", (col("reported_net") - col("signed_net")).cast(MONEY_TOTAL)
        )
    )
