"""Apply each group of cleaning rules to a full sheet in isolation, to inspect its effect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ledgerloom.functions.dates import is_ambiguous_date
from ledgerloom.functions.text import trimmed
from ledgerloom.operators.joins import union_all
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import CUSTOMER_RULES, SALE_RULES


def sales_dates_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's raw and parsed date, distinguishing blank values from unparseable ones."""
    outcome = (
        when(col("txn_date").isNotNull(), "parsed")
        .when(trimmed("sale_date").isNull(), "blank")
        .otherwise("unreadable")
    )
    sales = Layers.open(spark, data_dir).sales_with("sale_date")
    return sales.select("row_id", "sale_date", "txn_date", outcome.alias("outcome"))


def sales_amounts_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sale's quantity, price, discount and amounts, ignoring units, currency symbols and signs."""
    return Layers.open(spark, data_dir).cleaned_sales.select(
        "row_id",
        "qty_clean",
        "unit_price_clean",
        "total_amount_clean",
        "discount_pct_clean",
        "net_amount_clean",
    )


def sales_labels_standardised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's standardised region, branch, category, status and payment mode."""
    return Layers.open(spark, data_dir).cleaned_sales.select(
        "row_id",
        "region_clean",
        "branch_clean",
        "product_category_clean",
        "status_clean",
        "payment_mode_clean",
    )


def tax_id_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format of the PAN and GST number on every sale and customer record."""
    layers = Layers.open(spark, data_dir)
    columns = ("row_id", "pan_raw", "gst_no_raw", "is_valid_pan", "is_valid_gst")
    return union_all(
        cleaned.select(lit(rules.source_type).alias("source_type"), *columns)
        for rules, cleaned in (
            (SALE_RULES, layers.cleaned_sales),
            (CUSTOMER_RULES, layers.cleaned_customers),
        )
    )


def onboarding_dates_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each customer's raw onboarding date beside the date read from it, marking day-month guesses."""
    customers = Layers.open(spark, data_dir).customers_with("onboarding_date")
    return customers.select(
        "row_id",
        "onboarding_date",
        "onboarding_date_clean",
        is_ambiguous_date("onboarding_date").alias("is_ambiguous"),
    )


def customer_fields_standardised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned phone, PIN code, risk rating and KYC status of each customer record."""
    raw_rating = col("risk_rating").alias("typed_rating")
    customers = Layers.open(spark, data_dir).customers_with(
        "phone", "pin_code", raw_rating, "kyc_status"
    )
    return customers.select(
        "row_id",
        *("phone", "phone_clean", "is_valid_phone"),
        *("pin_code", "pin_code_clean", "is_valid_pin"),
        col("typed_rating").alias("risk_rating"),
        col("risk_rating").alias("risk_rating_clean"),
        *("kyc_status", "kyc_status_clean"),
    )


def rep_names_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each rep name variant in the sales data to a rep in the targets sheet by surname."""
    return Layers.open(spark, data_dir).rep_names
