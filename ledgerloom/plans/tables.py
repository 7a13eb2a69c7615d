"""Jobs that build a single silver or gold table.

Each job overwrites its table in ``warehouse_dir`` and returns the stored rows. If ``warehouse_dir``
is omitted, the table is written to a new directory under ``spark.checkpoint.dir``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.controls.checks import require_equal
from ledgerloom.plans.layers import Layers
from ledgerloom.session import run_concurrently
from ledgerloom.sources.warehouse import Warehouse


def _build_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    table: str,
    *inputs: str
) -> DataFrame:
    layers = Layers.open(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    run_concurrently(spark, [partial(layers.store, name, warehouse) for name in inputs])
    return layers.store(table, warehouse)


def silver_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean and cast sales, flag invalid tax ids and duplicates, and mark each row valid or rejected."""
    return _build_table(spark, data_dir, warehouse_dir, "silver_sales")


def silver_sales_rejects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Copy rejected sales from the silver table to a reject table, adding their reject reasons."""
    return _build_table(
        spark, data_dir, warehouse_dir, "silver_sales_rejects", "silver_sales"
    )


def silver_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean and cast customer records, flag invalid formats and duplicates, and mark each row valid or rejected."""
    return _build_table(spark, data_dir, warehouse_dir, "silver_customers")


def silver_customer_rejects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Copy rejected customer records from the silver table to a reject table, adding their reject reasons."""
    return _build_table(
        spark, data_dir, warehouse_dir, "silver_customer_rejects", "silver_customers"
    )


def silver_targets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cast the wide monthly targets sheet to the silver schema; unparseable numbers become null."""
    return _build_table(spark, data_dir, warehouse_dir, "silver_targets")


def silver_pricing(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cast the price list to the silver schema; unparseable numbers become null."""
    return _build_table(spark, data_dir, warehouse_dir, "silver_pricing")


def gold_fact_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the sales fact table and raise if the customer join changed the row count."""
    layers = Layers.open(spark, data_dir)
    write_facts = partial(
        layers.store, "gold_fact_sales", Warehouse(spark, warehouse_dir)
    )
    facts_df, valid_sales_count = run_concurrently(
        spark, [write_facts, layers.valid_sales.count]
    )
    require_equal("fact rows and valid sales", facts_df.count(), valid_sales_count)
    return facts_df


def gold_actuals_by_month(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sum net sales per month and rep, resolving rep name variants to their canonical names."""
    return _build_table(spark, data_dir, warehouse_dir, "gold_actuals_by_month")


def gold_targets_long(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Unpivot the twelve month columns of the targets sheet into rows."""
    return _build_table(spark, data_dir, warehouse_dir, "gold_targets_long")


def gold_sales_vs_target(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each rep's monthly net sales with the target, writing both upstream tables first."""
    return _build_table(
        spark,
        data_dir,
        warehouse_dir,
        "gold_sales_vs_target",
        "gold_actuals_by_month",
        "gold_targets_long",
    )


def gold_compliance_exceptions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List every sale and customer record whose PAN or GST number is missing or malformed."""
    return _build_table(spark, data_dir, warehouse_dir, "gold_compliance_exceptions")
