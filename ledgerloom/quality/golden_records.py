"""Entity resolution: build one golden record per firm from the records of all its customer ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, upper, when

from ledgerloom.functions.aggregates import or_zero, total_or_zero
from ledgerloom.operators.graph import with_components
from ledgerloom.operators.joins import lookup_join, union_all
from ledgerloom.operators.similarity import edit_distance_join
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import customer_key
from ledgerloom.sources.storage import stage
from ledgerloom.sources.warehouse import Warehouse

# Fields to merge, each mapped to the format flag (if any) that must be set for a value to be eligible.
MERGED_FIELDS = {
    "customer_name": None,
    "phone_clean": "is_valid_phone",
    "email_clean": None,
    "address": None,
    "pan_raw": "is_valid_pan",
    "gst_no_raw": "is_valid_gst",
    "risk_rating": None,
    "kyc_status_clean": None,
}


def build_golden_key_map(valid_customers: DataFrame, max_distance: int) -> DataFrame:
    """Map each ``customer_key`` to its ``golden_key``, the smallest key in its connected component.

    Customers are linked if they have similar names and the same valid PIN code. Only distinct names are
    compared, with one representative node each, which avoids pairwise comparison of identical names.
    """
    pin_code = when(col("is_valid_pin") == 1, col("pin_code_clean"))
    match_fields_df = valid_customers.select(
        "row_id", customer_key(), pin_code, upper("customer_name")
    )
    customers_df = stage(match_fields_df.toDF("node", "customer_key", "group", "text"))
    names_df = stage(
        customers_df.dropna(subset=["group"])
        .groupBy("group", "text")
        .agg(F.min("node").alias("link"))
    )
    fuzzy_matches_df = edit_distance_join(names_df, None, max_distance)
    for text_column, node_column in (("left_text", "node"), ("right_text", "link")):
        fuzzy_matches_df = lookup_join(
            fuzzy_matches_df,
            names_df.toDF("group", text_column, node_column),
            "group",
            text_column,
        )
    exact_matches_df = lookup_join(customers_df, names_df, "group", "text", how="inner")
    edges_df = stage(
        union_all([exact_matches_df, fuzzy_matches_df]).select("node", "link")
    )

    components_df = stage(
        with_components(customers_df.select("node", "customer_key"), edges_df)
    )
    golden_keys_df = components_df.groupBy("component").agg(
        F.min("customer_key").alias("golden_key")
    )
    return lookup_join(components_df, golden_keys_df, "component").select(
        "customer_key", "golden_key"
    )


def customer_golden_records(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_distance: int = 2,
) -> DataFrame:
    """Build one golden record per firm, with the latest valid value of each field and the firm's sales totals."""
    layers = Layers.open(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    key_map_df = warehouse.write(
        "customer_firms", build_golden_key_map(layers.valid_customers, max_distance)
    )

    timestamped_fields = []
    for name, flag in MERGED_FIELDS.items():
        is_eligible = col(flag) == 1 if flag else col(name).isNotNull()
        timestamped_fields.append(
            when(is_eligible, struct("loaded_at", "row_id", name)).alias(name)
        )
    records_df = layers.customers_with("loaded_at").select(
        customer_key(), *timestamped_fields
    )
    sales_df = layers.sale_facts.groupBy(customer_key()).agg(
        count("*").alias("sales"), F.sum("net_amount").alias("net")
    )
    combined_df = union_all(
        [
            records_df,
            sales_df,
            key_map_df.select("customer_key", lit(1).alias("member")),
        ]
    )
    golden_df = (
        lookup_join(combined_df, key_map_df, "customer_key", how="inner")
        .groupBy("golden_key")
        .agg(
            count("member").alias("members"),
            *(F.max(name)[name].alias(name) for name in MERGED_FIELDS),
            or_zero(F.sum("sales")).alias("transactions"),
            total_or_zero("net").alias("net_sales"),
        )
    )
    return warehouse.write("customer_golden_records", golden_df)
