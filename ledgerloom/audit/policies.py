"""Audits that validate sales against the price list and the customer master."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerloom.functions.identifiers import extract_pan_from_gst, normalize_if_valid
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.reshaping import stack_cases
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import customer_key, product_key

# Wide enough for both a quantity and a percentage.
_LIMIT_TYPE = "decimal(21,2)"


def tax_id_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find well-formed tax ids on valid sales that conflict with each other or with the customer master."""
    layers = Layers.open(spark, data_dir)
    pan = normalize_if_valid("pan_raw", "is_valid_pan")
    gst = normalize_if_valid("gst_no_raw", "is_valid_gst")
    sales = layers.valid_sales.select(
        "transaction_id", customer_key(), pan.alias("pan"), gst.alias("gst")
    )
    customer_master = layers.valid_customers.select(
        customer_key(), pan.alias("master_pan"), gst.alias("master_gst")
    )
    comparisons = stack_cases(
        ("finding", "sale_value", "other_value"),
        pan_not_in_gst=("pan", extract_pan_from_gst("gst")),
        pan_differs_from_master=("pan", "master_pan"),
        gst_differs_from_master=("gst", "master_gst"),
    )
    return (
        lookup_join(sales, customer_master, "customer_key")
        .select("transaction_id", "customer_key", comparisons)
        .where(col("sale_value") != col("other_value"))
        .select(
            "transaction_id", "finding", "customer_key", "sale_value", "other_value"
        )
    )


def price_policy_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List valid sales with an unlisted product, a discount above the maximum or a quantity below the minimum."""
    layers = Layers.open(spark, data_dir)
    sales = layers.sale_facts.where(col("product_name").isNotNull()).withColumn(
        "product_key", product_key()
    )
    discount, max_discount, qty, min_qty = (
        col(name).cast(_LIMIT_TYPE)
        for name in ("discount_pct", "max_discount_pct", "qty", "min_qty")
    )
    checks = stack_cases(
        ("breach", "is_breached", "sale_value", "limit_value"),
        discount_above_max=(discount > max_discount, discount, max_discount),
        qty_below_min=(qty < min_qty, qty, min_qty),
        unlisted_product=(col("is_listed").isNull(), lit(None), lit(None)),
    )
    return (
        lookup_join(
            sales, layers.price_list.withColumn("is_listed", lit(True)), "product_key"
        )
        .select("transaction_id", "product_name", checks)
        .where("is_breached")
        .select("transaction_id", "breach", "product_name", "sale_value", "limit_value")
    )
