"""Clean and validate received payments. Unlike sales, amounts keep their sign: negative means a returned payment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, size, upper, when

from ledgerloom.functions.dates import parse_sale_date
from ledgerloom.functions.numbers import signed_decimal
from ledgerloom.functions.text import match_key, trimmed
from ledgerloom.operators.duplicates import first_copies
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import REJECT, VALID, is_valid
from ledgerloom.sources.sheets import PAYMENTS
from ledgerloom.sources.warehouse import Warehouse

# Maps each required column to the reject reason used when it is null.
REQUIRED_FIELD_REASONS = {
    "payment_id": "missing_payment_id",
    "customer_id": "missing_customer_id",
    "paid_on": "missing_date",
    "amount_clean": "missing_amount",
}


def clean_payments(raw_df: DataFrame) -> DataFrame:
    """Trim each payment's identifiers and parse its date and amount."""
    return raw_df.select(
        "row_id",
        *(
            trimmed(name).alias(name)
            for name in ("payment_id", "customer_id", "invoice_no")
        ),
        parse_sale_date("payment_date").alias("paid_on"),
        signed_decimal("amount").alias("amount_clean"),
    )


def validate_payments(raw_df: DataFrame) -> DataFrame:
    """Clean payments and add ``record_status`` and ``reject_reasons``. Rows after an ID's first are duplicates."""
    cleaned = clean_payments(raw_df)
    keyed = cleaned.withColumn("key", match_key("payment_id"))
    key_stats = (
        keyed.dropna(subset=["key"])
        .groupBy("key")
        .agg(F.min("row_id").alias("first"), count("*").alias("copies"))
    )
    null_checks = (
        when(col(name).isNull(), reason)
        for name, reason in REQUIRED_FIELD_REASONS.items()
    )
    reasons = array_compact(
        array(*null_checks, when(col("row_id") > col("first"), "duplicate"))
    )
    status = when(size("reject_reasons") == 0, VALID).otherwise(REJECT)
    return (
        lookup_join(keyed, key_stats.where(col("copies") > 1), "key")
        .withColumn("reject_reasons", reasons)
        .select(*cleaned.columns, status.alias("record_status"), "reject_reasons")
    )


def get_valid_payments(raw_df: DataFrame) -> DataFrame:
    """Return only valid payments, dropping later duplicates before the single shuffle."""
    payments_with_id = clean_payments(raw_df).dropna(subset=["payment_id"])
    return first_copies(payments_with_id, upper("payment_id"), "row_id").dropna(
        subset=list(REQUIRED_FIELD_REASONS)
    )


def silver_payments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean, validate and write all payments, and copy rejected rows to a separate table."""
    warehouse = Warehouse(spark, warehouse_dir)
    validated = validate_payments(Layers.open(spark, data_dir).raw(PAYMENTS))
    payments = warehouse.write(
        "silver_payments", validated, partition_by="record_status"
    ).select(validated.columns)
    warehouse.write("silver_payment_rejects", payments.where(~is_valid()))
    return payments
