"""Data quality controls for rejected, duplicate and unmatched records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
    upper,
    when,
)

from ledgerloom.functions.aggregates import or_zero, total_or_zero
from ledgerloom.functions.identifiers import has_tax_exception, normalize_if_valid
from ledgerloom.functions.numbers import ratio
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.reshaping import stack_cases
from ledgerloom.plans.gold import to_fact_schema
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import (
    CUSTOMER_RULES,
    SALE_RULES,
    RecordRules,
    customer_key,
)

# Sales columns where a correction would change a dashboard metric.
_CORRECTABLE_COLUMNS = (
    "txn_date",
    "customer_id",
    "region",
    "branch",
    "product_category",
    "net_amount",
    "sales_rep",
    "status",
)


def _count_by_reasons(silver_df: DataFrame, rules: RecordRules) -> DataFrame:
    reasons = array_join(rules.reject_reasons(), "+")
    return (
        silver_df.groupBy(
            lit(rules.source_type).alias("source_type"),
            reasons.alias("reasons"),
            "record_status",
        )
        .agg(
            count("*").alias("row_count"),
            count_if(has_tax_exception()).alias("with_exception"),
        )
        .replace("", "none", "reasons")
    )


def record_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and rejected sales and customer records, by each combination of reject reasons."""
    layers = Layers.open(spark, data_dir)
    counts = _count_by_reasons(layers.silver_sales, SALE_RULES).union(
        _count_by_reasons(layers.silver_customers, CUSTOMER_RULES)
    )
    share = ratio(
        "row_count", F.sum("row_count").over(Window.partitionBy("source_type"))
    )
    return counts.select(
        "source_type",
        "reasons",
        "record_status",
        "row_count",
        share.alias("share"),
        "with_exception",
    )


def _find_duplicate_keys(cleaned_df: DataFrame, rules: RecordRules) -> DataFrame:
    excluded_columns = {
        "row_id",
        rules.id_column,
        "dup_rank",
        rules.duplicate_flag,
        "record_status",
    }
    content_columns = [
        name for name in cleaned_df.columns if name not in excluded_columns
    ]
    # Compare SHA-256 hashes instead of full rows to reduce shuffle size.
    row_hash = unhex(sha2(to_json(struct(*content_columns)), 256))
    versions = (
        cleaned_df.where(col(rules.id_column).isNotNull())
        .groupBy(
            upper(rules.id_column).alias("record_key"),
            row_hash,
            rules.has_required_fields().alias("is_complete"),
        )
        .agg(
            count("*").alias("copies"),
            F.min("row_id").alias("first"),
            F.max("row_id").alias("last"),
        )
    )
    first_complete_row_id = F.min(when(col("is_complete"), col("first")))
    return (
        versions.groupBy(lit(rules.source_type).alias("source_type"), "record_key")
        .agg(
            F.sum("copies").alias("copies"),
            F.min("first").alias("first_row_id"),
            F.max("last").alias("last_row_id"),
            count("*").alias("versions"),
            coalesce(first_complete_row_id > F.min("first"), lit(False)).alias(
                "is_lost"
            ),
        )
        .where(col("copies") > 1)
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate transaction and customer ids with the number of distinct versions of each record.

    ``is_lost`` flags ids that have a complete record but no valid row, because the first occurrence is incomplete.
    """
    layers = Layers.open(spark, data_dir)
    return _find_duplicate_keys(layers.cleaned_sales, SALE_RULES).union(
        _find_duplicate_keys(layers.cleaned_customers, CUSTOMER_RULES)
    )


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that differ between the first (reported) and latest versions of each valid sale.

    A resent record is often a correction, but silver still rejects it as a duplicate. Comparison is case-insensitive.
    """
    fields = struct(
        *(col(name).cast("string").alias(name) for name in _CORRECTABLE_COLUMNS)
    )
    first_and_last = (
        to_fact_schema(Layers.open(spark, data_dir).cleaned_sales)
        .where(col("transaction_id").isNotNull())
        .groupBy(upper("transaction_id").alias("transaction_key"))
        .agg(
            count("*").alias("copies"),
            min_by(SALE_RULES.has_required_fields(), "row_id").alias("is_valid"),
            min_by(fields, "row_id").alias("first"),
            max_by(fields, "row_id").alias("last"),
            F.max("row_id").alias("last_row_id"),
        )
    )
    unpivoted_fields = stack_cases(
        ("column_name", "reported_value", "corrected_value"),
        **{name: (f"first.{name}", f"last.{name}") for name in _CORRECTABLE_COLUMNS},
    )
    return (
        first_and_last.where(col("is_valid") & (col("copies") > 1))
        .select("transaction_key", "last_row_id", unpivoted_fields)
        .where(~upper("reported_value").eqNullSafe(upper("corrected_value")))
    )


def _summarize_master_records(cleaned_customers: DataFrame) -> DataFrame:
    """Return each customer's master record count and whether the first record is valid."""
    return (
        cleaned_customers.where(col("customer_id").isNotNull())
        .groupBy(customer_key())
        .agg(
            count("*").alias("master_rows"),
            min_by(CUSTOMER_RULES.is_complete(), "row_id").alias("is_mastered"),
        )
    )


def _aggregate_sales_by_customer(facts: DataFrame) -> DataFrame:
    return facts.groupBy(customer_key()).agg(
        count("*").alias("transactions"),
        total_or_zero("net_amount").alias("net_sales"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    )


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid sales for each customer without a valid master record, and report the cause."""
    layers = Layers.open(spark, data_dir)
    cause = when(col("master_rows").isNull(), "never_captured").when(
        ~col("is_mastered"), "rejected_in_master"
    )
    return (
        _aggregate_sales_by_customer(layers.sale_facts)
        .join(
            _summarize_master_records(layers.cleaned_customers), "customer_key", "left"
        )
        .select(
            "customer_key",
            cause.alias("cause"),
            "transactions",
            "net_sales",
            "first_date",
            "last_date",
        )
        .where(col("cause").isNotNull())
    )


def join_fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate master records would inflate sales if the join included rejected records.

    The fan-out join is never run; its size is computed per customer as transactions times master rows.
    """
    layers = Layers.open(spark, data_dir)
    duplicate_customers = _summarize_master_records(layers.cleaned_customers).where(
        col("master_rows") > 1
    )
    extra_matches = col("master_rows") - 1
    return (
        _aggregate_sales_by_customer(layers.sale_facts)
        .join(duplicate_customers, "customer_key")
        .select(
            "customer_key",
            "transactions",
            "master_rows",
            (col("transactions") * col("master_rows")).alias("joined_rows"),
            (col("transactions") * extra_matches).alias("extra_rows"),
            (col("net_sales") * extra_matches)
            .cast("decimal(38,2)")
            .alias("overstated_net"),
        )
    )


def reject_customer_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a customer for each sale rejected only for a missing customer id, if its PAN has a unique match."""
    layers = Layers.open(spark, data_dir)
    pan = normalize_if_valid("pan_raw", "is_valid_pan")
    customers_by_pan = (
        layers.valid_customers.where(col("is_valid_pan") == 1)
        .groupBy(pan.alias("pan"))
        .agg(count("*").alias("candidates"), F.min(upper("customer_id")).alias("owner"))
    )
    sales_without_customer = SALE_RULES.first_copies(layers.cleaned_sales).where(
        col("customer_id").isNull() & col("invoice_no").isNotNull()
    )
    return lookup_join(
        sales_without_customer.withColumn("pan", pan), customers_by_pan, "pan"
    ).select(
        "row_id",
        "transaction_id",
        "net_amount_clean",
        or_zero("candidates").alias("candidates"),
        when(col("candidates") == 1, col("owner")).alias("proposed_customer_key"),
    )
