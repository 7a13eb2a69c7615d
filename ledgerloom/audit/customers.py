"""Entity resolution audits: find customer ids that belong to the same company or group of companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    upper,
    when,
    xxhash64,
)

from ledgerloom.functions.aggregates import total_or_zero
from ledgerloom.functions.identifiers import normalize_if_valid
from ledgerloom.operators.graph import nearest_sources, with_components
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.similarity import edit_distance_join
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import customer_key
from ledgerloom.sources.storage import stage

# Customers sharing a name and PIN code are salted into buckets of about this size to spread the join across tasks.
_TILE_SIZE = 64


def near_duplicate_customers(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Find likely duplicate customers: pairs with the same PIN code and names within ``max_distance`` edits."""
    customers = stage(
        Layers.open(spark, data_dir)
        .valid_customers.where(col("is_valid_pin") == 1)
        .select(
            col("pin_code_clean").alias("group"),
            upper("customer_name").alias("text"),
            customer_key(),
        )
    )
    name_counts = customers.groupBy("group", "text").agg(count("*").alias("holders"))
    exact_matches = name_counts.where(col("holders") > 1).select(
        "group", "text", "text", lit(0)
    )
    name_pairs = edit_distance_join(name_counts, None, max_distance).union(
        exact_matches
    )

    bucket_counts = name_counts.select(
        "group", "text", ceil(col("holders") / _TILE_SIZE).alias("tiles")
    )
    right = lookup_join(customers, bucket_counts, "group", "text").select(
        "group",
        col("text").alias("right_text"),
        pmod(xxhash64("customer_key"), "tiles").alias("tile"),
        col("customer_key").alias("right_key"),
    )
    left = lookup_join(
        customers.toDF("group", "left_text", "left_key"),
        name_pairs.join(
            bucket_counts.withColumnRenamed("text", "right_text"),
            ["group", "right_text"],
        ),
        "group",
        "left_text",
        how="inner",
    ).withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
    return (
        lookup_join(left, right, "group", "right_text", "tile", how="inner")
        .where((col("distance") > 0) | (col("left_key") < col("right_key")))
        .select(
            least("left_key", "right_key").alias("customer_key_a"),
            greatest("left_key", "right_key").alias("customer_key_b"),
            col("group").alias("pin_code_clean"),
            "distance",
        )
    )


def _build_customer_graph(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return valid customers as nodes, and edges from each node to the identifiers it shares with other customers."""
    customers = stage(
        Layers.open(spark, data_dir).valid_customers.select(
            col("row_id").alias("node"),
            customer_key(),
            "risk_rating",
            "outstanding",
            normalize_if_valid("pan_raw", "is_valid_pan").alias("pan"),
            normalize_if_valid("phone_clean", "is_valid_phone").alias("phone"),
            when(col("email_clean").contains("@"), upper("email_clean")).alias("email"),
        )
    )
    # Well-formed PANs, phone numbers and email addresses cannot collide, so they share one column.
    identifiers = customers.select(
        "node", explode(array("pan", "phone", "email")).alias("link")
    ).dropna()
    shared_identifiers = identifiers.groupBy("link").count().where(col("count") > 1)
    return customers, stage(
        lookup_join(identifiers, shared_identifiers, "link", how="left_semi")
    )


def related_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into connected components by shared PAN, phone or email, and sum their outstanding balances."""
    customers, edges = _build_customer_graph(spark, data_dir)
    members = with_components(customers, edges)
    groups = members.groupBy("component").agg(
        F.min("customer_key").alias("group_key"),
        count("*").alias("group_size"),
        total_or_zero("outstanding").alias("group_outstanding"),
    )
    return lookup_join(
        members.select("customer_key", "component"), groups, "component"
    ).drop("component")


def high_risk_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest high-risk customer and hop count for each customer connected to one by shared identifiers."""
    customers, edges = _build_customer_graph(spark, data_dir)
    is_high_risk = col("risk_rating") == "HIGH"
    sources = customers.where(is_high_risk).select(
        "node", col("customer_key").alias("source")
    )
    reachable = nearest_sources(edges.join(sources, "node", "left")).where(
        col("hops") > 0
    )
    return customers.join(
        reachable.unionByName(sources.withColumn("hops", lit(0))), "node"
    ).select(
        "customer_key",
        "risk_rating",
        "hops",
        col("source").alias("nearest_high_risk_key"),
    )
