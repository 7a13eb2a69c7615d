"""Match refunds to their original sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ledgerloom.functions.aggregates import or_zero
from ledgerloom.functions.numbers import MONEY_TOTAL
from ledgerloom.functions.text import match_key
from ledgerloom.operators.duplicates import first_copies
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import RangePartitionedGroups
from ledgerloom.plans.layers import Layers
from ledgerloom.sources.sheets import REFUND_REFERENCES
from ledgerloom.sources.storage import stage


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its original sale, flagging refunds that are unmatched or exceed the sale amount.

    Each refund uses its first reference with an original transaction ID. A sale's refunds accumulate in
    sheet order, so the one that takes the running total above the sale amount is flagged, as are all later ones.
    """
    layers = Layers.open(spark, data_dir)
    key = match_key("transaction_id").alias("key")
    is_refund = col("status").eqNullSafe("Refunded").alias("is_refund")
    sales = stage(
        layers.sale_facts.select("row_id", "transaction_id", "net_amount", is_refund)
    )
    refunds = (
        sales.where("is_refund")
        .select("*", key)
        .withColumnRenamed("net_amount", "refund_amount")
    )
    non_refunds = sales.where(~col("is_refund")).select(key, "net_amount", lit(True))
    originals = non_refunds.toDF("original_key", "original_amount", "has_original")
    original_key = match_key("original_transaction_id").alias("original_key")
    all_references = (
        layers.raw(REFUND_REFERENCES).select("row_id", key, original_key).dropna()
    )
    references = first_copies(all_references, "key", "row_id").drop("row_id")

    refund_amount = col("refund_amount")
    original_amount = col("original_amount")
    has_original = col("has_original")
    matched = stage(
        lookup_join(refunds.join(references, "key", "left"), originals, "original_key")
    )
    running_totals = (
        RangePartitionedGroups.of(matched, ["original_key"], ["row_id"])
        .with_running_sums(so_far=or_zero(refund_amount))
        .rows
    )
    outcome = (
        when(col("original_key").isNull(), "no_reference")
        .when(has_original.isNull(), "no_original")
        .when(refund_amount.isNull() | original_amount.isNull(), "amount_unknown")
        .when(col("so_far") > original_amount, "above_amount")
        .otherwise("matched")
    )
    refunded_total = when(has_original, col("so_far").cast(MONEY_TOTAL)).alias(
        "refunded_total"
    )
    return running_totals.select(
        "transaction_id",
        refund_amount,
        "original_key",
        original_amount,
        refunded_total,
        outcome.alias("outcome"),
    )
