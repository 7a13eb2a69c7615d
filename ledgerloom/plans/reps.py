"""Resolve sales rep name variants against the roster in the targets sheet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    endswith,
    explode,
    first,
    least,
    length,
    lit,
    right,
    sequence,
    struct,
    substring_index,
    upper,
    when,
)

from ledgerloom.operators.joins import KeyFilter, lookup_join

# Maximum length of the suffix used as the join key. Longer surnames are compared in full after the join.
_MAX_SUFFIX_LENGTH = 24


def _last_word(column_name: str) -> Column:
    return upper(substring_index(column_name, " ", -1))


def _with_suffixes(variants_df: DataFrame) -> DataFrame:
    return (
        variants_df.withColumn("word", _last_word("sales_rep"))
        .withColumn(
            "size",
            explode(sequence(lit(1), least(length("word"), lit(_MAX_SUFFIX_LENGTH)))),
        )
        .withColumn("ending", right("word", "size"))
    )


def filter_candidate_reps(sales_df: DataFrame, targets: DataFrame) -> DataFrame:
    """Filter the targets sheet to reps that could match a name variant in a batch of sales."""
    suffixes_df = _with_suffixes(sales_df.select("sales_rep").distinct())
    roster_df = targets.withColumn(
        "ending", right(_last_word("sales_rep"), lit(_MAX_SUFFIX_LENGTH))
    )
    return KeyFilter(suffixes_df, col("ending"))(roster_df).drop("ending")


def resolve_rep_names(sales_df: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row per rep name variant: ``sales_rep``, ``sales_rep_clean``, ``is_matched``, ``sale_rows``."""
    variants_df = (
        sales_df.where(col("sales_rep").isNotNull())
        .groupBy("sales_rep")
        .agg(count("*").alias("sale_rows"))
    )
    return with_resolved_rep_names(variants_df, targets)


def count_listings_per_rep(targets: DataFrame) -> DataFrame:
    """Count roster ``listings`` per ``rep_key`` (the uppercased name). Each listing is credited with the rep's sales."""
    roster_df = targets.where(col("sales_rep").isNotNull())
    return roster_df.groupBy(upper("sales_rep").alias("rep_key")).agg(
        count("*").alias("listings")
    )


def with_resolved_rep_names(variants_df: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``sales_rep_clean`` and ``is_matched`` to ``variants_df``, which must be unique on ``sales_rep``.

    A variant resolves to the first listed rep whose surname it ends with, ignoring case. Unmatched
    variants are left unchanged. To avoid a cross join, each variant is exploded into its suffixes, which
    are equi-joined to the surnames. The other columns are carried only on the shortest suffix's row.
    """
    roster_df = (
        targets.where(col("sales_rep") != "")
        .groupBy(_last_word("sales_rep").alias("surname"))
        .agg(F.min(struct("row_id", "sales_rep")).alias("listing"))
        .withColumn("ending", right("surname", lit(_MAX_SUFFIX_LENGTH)))
    )
    payload = when(col("size") == 1, struct(variants_df.columns)).alias("row")
    return (
        lookup_join(
            _with_suffixes(variants_df).select("sales_rep", "word", "ending", payload),
            roster_df,
            "ending",
        )
        .where(col("listing").isNotNull() | col("row").isNotNull())
        .groupBy("sales_rep")
        .agg(
            F.min(when(endswith("word", "surname"), col("listing"))).alias("listing"),
            first("row", ignorenulls=True).alias("row"),
        )
        .select(
            "sales_rep",
            coalesce("listing.sales_rep", "sales_rep").alias("sales_rep_clean"),
            col("listing").isNotNull().alias("is_matched"),
            *(
                col("row")[name].alias(name)
                for name in variants_df.drop("sales_rep").columns
            ),
        )
    )
