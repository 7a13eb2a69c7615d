"""Dimension tables shared across the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from ledgerloom.controls.checks import require_unique
from ledgerloom.functions.aggregates import or_zero, total_or_zero
from ledgerloom.functions.identifiers import has_tax_exception
from ledgerloom.operators.joins import union_all
from ledgerloom.plans.gold import CUSTOMER_DETAILS
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import customer_key
from ledgerloom.sources.warehouse import Warehouse


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily date dimension over the facts' date range, using an April-to-March fiscal year."""
    return Layers.open(spark, data_dir).dim_date


def build_customer_dimension(layers: Layers) -> DataFrame:
    """Build one row per customer id in any source, with master attributes and sales and exception totals.

    Facts and exceptions are unioned and aggregated rather than joined, to avoid join fan-out.
    """
    exception_flag = has_tax_exception().cast("int")
    customer_records = union_all(
        [
            layers.sale_facts.select(
                customer_key(), lit(1).alias("transactions"), "net_amount"
            ),
            layers.cleaned_sales.select(
                customer_key(), exception_flag.alias("sales_exceptions")
            ),
            layers.cleaned_customers.select(
                customer_key(), exception_flag.alias("customer_exceptions")
            ),
        ]
    )
    totals = (
        customer_records.where(col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            count("transactions").alias("transactions"),
            total_or_zero("net_amount").alias("net_sales"),
            or_zero(F.sum("sales_exceptions")).alias("sales_exceptions"),
            or_zero(F.sum("customer_exceptions")).alias("customer_exceptions"),
            count("customer_exceptions").alias("master_rows"),
        )
    )
    detail_columns = (*CUSTOMER_DETAILS, "kyc_status_clean")
    master_status = (
        when(col("customer_name").isNotNull(), "mastered")
        .when(col("master_rows") > 0, "rejected_in_master")
        .otherwise("never_captured")
    )
    return totals.join(
        layers.valid_customers.select(customer_key(), *detail_columns),
        "customer_key",
        "left",
    ).select(
        "customer_key",
        master_status.alias("master_status"),
        *detail_columns,
        "transactions",
        "net_sales",
        "sales_exceptions",
        "customer_exceptions",
    )


def dim_customer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the customer dimension, which links facts and exceptions without a many-to-many relationship."""
    dimension = Warehouse(spark, warehouse_dir).write(
        "dim_customer", build_customer_dimension(Layers.open(spark, data_dir))
    )
    require_unique(dimension, "customer_key")
    return dimension


def exceptions_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break compliance exceptions down by the risk rating on the customer's valid master record."""
    layers = Layers.open(spark, data_dir)
    # Pre-aggregate by customer so there are at most six rows per join key.
    exception_counts = layers.gold_compliance_exceptions.groupBy(
        customer_key(), "source_type", "exception_reason"
    ).count()
    return (
        exception_counts.join(
            layers.valid_customers.select(customer_key(), "risk_rating"),
            "customer_key",
            "left",
        )
        .groupBy("risk_rating", "source_type", "exception_reason")
        .agg(
            F.sum("count").alias("exceptions"), count("customer_key").alias("customers")
        )
    )
