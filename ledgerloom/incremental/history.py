"""Customer risk history (SCD Type 2) and point-in-time joins with sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    date_add,
    desc,
    get,
    lit,
    sort_array,
    struct,
    to_date,
    when,
)

from ledgerloom.functions.aggregates import total_or_zero
from ledgerloom.functions.arrays import count_below
from ledgerloom.functions.fiscal import month_start
from ledgerloom.operators.duplicates import first_copies
from ledgerloom.operators.joins import find_hot_keys, salted_lookup_join
from ledgerloom.operators.ordered import RangePartitionedGroups
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import CUSTOMER_RULES, customer_key
from ledgerloom.sources.warehouse import Warehouse

TRACKED_COLUMNS = ("risk_rating", "kyc_status_clean", "credit_limit")


def build_risk_history(layers: Layers) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a customer's risk rating, KYC status and credit limit.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the current version.
    Records with the same ``loaded_at`` are deduplicated per customer, keeping the last in sheet order.
    """
    usable = (
        layers.customers_with("loaded_at")
        .where(CUSTOMER_RULES.is_complete())
        .select(
            customer_key(),
            "loaded_at",
            "row_id",
            struct(*TRACKED_COLUMNS).alias("tracked"),
        )
    )
    deduplicated = first_copies(usable, ["customer_key", "loaded_at"], desc("row_id"))
    return (
        RangePartitionedGroups.of(deduplicated, ["customer_key"], ["loaded_at"])
        .with_previous("previous", "tracked")
        .where(~col("tracked").eqNullSafe(col("previous.tracked")))
        .with_running_sums(version_no=lit(1))
        .with_next("next", "loaded_at")
        .rows.select(
            "customer_key",
            "version_no",
            col("loaded_at").alias("valid_from"),
            col("next.loaded_at").alias("valid_to"),
            "tracked.*",
        )
    )


def customer_risk_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each customer's risk rating, KYC status and credit limit."""
    versions = build_risk_history(Layers.open(spark, data_dir))
    return Warehouse(spark, warehouse_dir).write("customer_risk_history", versions)


def facts_with_risk_as_of(layers: Layers) -> DataFrame:
    """Join each valid sale to the risk rating and KYC status in effect at the end of the sale date.

    A range join would pair each sale with every version of its customer. Instead, versions are collected
    into one sorted array per customer, bounded to one entry per day, and looked up by binary search.
    """
    latest_version = F.max(
        struct("version_no", "risk_rating", "kyc_status_clean")
    ).alias("version")
    timelines = (
        build_risk_history(layers)
        .groupBy("customer_key", to_date("valid_from").alias("day"))
        .agg(latest_version)
        .groupBy("customer_key")
        .agg(sort_array(collect_list(struct("day", "version"))).alias("timeline"))
        .select(
            "customer_key",
            col("timeline.day").alias("days"),
            col("timeline.version").alias("versions"),
        )
    )
    sales = layers.sale_facts.select(
        "transaction_id", "txn_date", customer_key(), "net_amount"
    )
    hot_keys = find_hot_keys(layers.cleaned_sales, customer_key())
    as_of_version = get(
        "versions",
        count_below(date_add("txn_date", 1), col("days"), date.max.toordinal()) - 1,
    )
    enriched = salted_lookup_join(
        sales, timelines, "customer_key", hot_keys, spread_by="transaction_id"
    )
    return enriched.withColumn("version", as_of_version).select(
        *sales.columns, "version.*"
    )


def sales_risk_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid sale with the customer's risk rating and KYC status as of the sale date."""
    return facts_with_risk_as_of(Layers.open(spark, data_dir)).drop("net_amount")


def sales_without_kyc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales made without completed KYC by month and risk rating.

    Risk rating and KYC status are as of the sale date, so a sale still counts if KYC was completed later.
    """
    facts = facts_with_risk_as_of(Layers.open(spark, data_dir)).where(
        col("txn_date").isNotNull()
    )
    is_kyc_incomplete = ~col("kyc_status_clean").eqNullSafe("Completed")
    return facts.groupBy(
        month_start("txn_date").alias("month_start"), "risk_rating"
    ).agg(
        count("*").alias("transactions"),
        count_if(is_kyc_incomplete).alias("unchecked_transactions"),
        total_or_zero(when(is_kyc_incomplete, col("net_amount"))).alias(
            "unchecked_net_sales"
        ),
    )
