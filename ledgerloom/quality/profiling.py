"""Profiling jobs that identify data quality issues and missing cleaning rules."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    length,
    lit,
    nullif,
    regexp_replace,
    struct,
    trim,
    upper,
    when,
)

from ledgerloom.functions.aggregates import or_zero
from ledgerloom.functions.numbers import ratio
from ledgerloom.functions.text import match_key
from ledgerloom.operators.duplicates import first_copies
from ledgerloom.operators.joins import create_label_rows, lookup_join, union_all
from ledgerloom.operators.similarity import edit_distance_join
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import CUSTOMER_RULES, SALE_RULES, RecordRules
from ledgerloom.sources.sheets import CUSTOMERS, SALES, SHEETS, Sheet
from ledgerloom.sources.storage import stage

KEY_COLUMNS = ("transaction_id", "customer_id", "invoice_no", "pan", "gst_no")

# Raw columns that cleaning can convert to null, mapped to their cleaned column names.
_LOSSY_SALE_COLUMNS = {
    "sale_date": "txn_date",
    "region": "region_clean",
    "product_category": "product_category_clean",
    "status": "status_clean",
    "qty": "qty_clean",
    "unit_price": "unit_price_clean",
    "total_amount": "total_amount_clean",
    "discount_pct": "discount_pct_clean",
    "net_amount": "net_amount_clean",
}
_LOSSY_CUSTOMER_COLUMNS = {
    "phone": "phone_clean",
    "pin_code": "pin_code_clean",
    "credit_limit": "credit_limit",
    "outstanding": "outstanding",
    "onboarding_date": "onboarding_date_clean",
    "kyc_status": "kyc_status_clean",
}


def _profile_sheet(raw_df: DataFrame, sheet: Sheet) -> DataFrame:
    counts_df = (
        raw_df.unpivot([], list(sheet.fields), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    value, row_count = col("value"), col("count")
    is_non_blank = trim(value) != ""
    most_frequent = F.min(
        when(is_non_blank, struct((-row_count).alias("rarity"), value, row_count))
    )
    return (
        union_all(
            [
                counts_df,
                create_label_rows(raw_df.sparkSession, "column_name", sheet.fields),
            ]
        )
        .groupBy(lit(sheet.table).alias("table_name"), "column_name")
        .agg(
            or_zero(F.sum(row_count)).alias("row_count"),
            or_zero(F.sum(when(value.isNull(), row_count))).alias("null_count"),
            or_zero(F.sum(when(~is_non_blank, row_count))).alias("blank_count"),
            or_zero(
                F.sum(when(is_non_blank & (trim(value) != value), row_count))
            ).alias("padded_count"),
            count_if(is_non_blank).alias("distinct_count"),
            F.max(when(is_non_blank, length(value))).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            or_zero(most_frequent["count"]).alias("top_count"),
        )
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column of the four sheets: nulls, blanks, padding, cardinality, max length and mode.

    Each sheet is scanned once to count values per column, and all metrics are computed exactly from those counts.
    """
    layers = Layers.open(spark, data_dir)
    return union_all(_profile_sheet(layers.raw(sheet), sheet) for sheet in SHEETS)


def _find_nullified_values(
    layers: Layers, sheet: Sheet, rules: RecordRules, column_map: dict[str, str]
) -> DataFrame:
    cleaned_df = rules.clean(
        layers.raw(sheet), *(col(name).alias(f"raw_{name}") for name in column_map)
    )
    nullified_df = cleaned_df.select(
        [
            when(col(clean_name).isNull(), col(f"raw_{name}")).alias(name)
            for name, clean_name in column_map.items()
        ]
    )
    return (
        nullified_df.unpivot([], list(column_map), "column_name", "value")
        .where(trim("value") != "")
        .withColumn("table_name", lit(sheet.table))
    )


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-blank values that cleaning converts to null, grouped by pattern (every digit masked as 9)."""
    layers = Layers.open(spark, data_dir)
    nullified_df = _find_nullified_values(
        layers, SALES, SALE_RULES, _LOSSY_SALE_COLUMNS
    ).union(
        _find_nullified_values(
            layers, CUSTOMERS, CUSTOMER_RULES, _LOSSY_CUSTOMER_COLUMNS
        )
    )
    value_pattern = regexp_replace("value", "[0-9]", "9").alias("shape")
    return nullified_df.groupBy("table_name", "column_name", value_pattern).agg(
        count("*").alias("lost_values"), F.min("value").alias("example")
    )


def customer_contact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure by state how complete valid customers' phone, PIN code, email, onboarding date and KYC are."""
    failure_conditions = {
        "bad_phones": col("is_valid_phone") == 0,
        "bad_pins": col("is_valid_pin") == 0,
        "missing_emails": col("email_clean").isNull(),
        "missing_onboarding": col("onboarding_date_clean").isNull(),
        "kyc_open": ~col("kyc_status_clean").eqNullSafe("Completed"),
    }
    complete_count = count_if(~reduce(operator.or_, failure_conditions.values()))
    customers_df = Layers.open(spark, data_dir).valid_customers
    return customers_df.groupBy(upper("state").alias("state_key")).agg(
        count("*").alias("customers"),
        *(
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
        ratio(complete_count, count("*")).alias("complete_share"),
    )


def branch_typo_suggestions(
    spark: SparkSession, data_dir: str, max_distance: int = 2, times_as_common: int = 20
) -> DataFrame:
    """Suggest a correction for each rare branch name: the closest by edit distance among much more frequent names."""
    sales_df = Layers.open(spark, data_dir).cleaned_sales
    branch_counts_df = stage(
        sales_df.groupBy(col("branch_clean").alias("text"))
        .agg(count("*").alias("rows"))
        .where(col("text") != "")
    )
    branches_df = branch_counts_df.withColumn("group", lit(0))
    matches_df = edit_distance_join(
        branches_df.where(col("rows") >= times_as_common), branches_df, max_distance
    ).select(
        col("right_text").alias("branch"),
        col("left_text").alias("suggested_branch"),
        "distance",
    )
    candidates_df = lookup_join(
        matches_df.join(branch_counts_df.toDF("branch", "sale_rows"), "branch"),
        branch_counts_df.toDF("suggested_branch", "suggested_rows"),
        "suggested_branch",
    ).where(col("suggested_rows") >= col("sale_rows") * times_as_common)
    best_matches_df = first_copies(
        candidates_df, "branch", "distance", desc("suggested_rows"), "suggested_branch"
    )
    return best_matches_df.select(
        "branch", "sale_rows", "suggested_branch", "suggested_rows", "distance"
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: key values that occur in at least ``min_share`` of raw sales. Blanks are reported as null.

    A fixed-size Misra-Gries summary finds candidates without shuffling the high-cardinality
    keys. It has no false negatives, and a second pass counts the candidates exactly.
    """
    raw_df = Layers.open(spark, data_dir).raw(SALES)
    keys_df = raw_df.select(
        [coalesce(match_key(name), lit("")).alias(name) for name in KEY_COLUMNS]
    )
    # At most 2 / min_share candidates per column.
    candidates_df = (
        keys_df.freqItems(KEY_COLUMNS, support=min_share / 2)
        .toDF(*KEY_COLUMNS)
        .unpivot([], list(KEY_COLUMNS), "column_name", "values")
        .select("column_name", explode("values").alias("value"))
        .withColumn("candidate", col("value"))
    )
    counts_df = (
        keys_df.unpivot([], list(KEY_COLUMNS), "column_name", "value")
        .join(broadcast(candidates_df), ["column_name", "value"], "left")
        .groupBy("column_name", "candidate")
        .agg(count("*").alias("estimated_rows"))
    )
    share = ratio(
        "estimated_rows",
        F.sum("estimated_rows").over(Window.partitionBy("column_name")),
    )
    return (
        counts_df.withColumn("share", share)
        .where(col("candidate").isNotNull() & (col("share") >= min_share))
        .select(
            "column_name",
            nullif("candidate", lit("")).alias("key_value"),
            "estimated_rows",
        )
    )
