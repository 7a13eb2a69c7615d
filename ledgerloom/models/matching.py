"""Probabilistic record linkage between sales without a known customer and the customer master.

Uses the Fellegi-Sunter model. An agreeing field multiplies the match odds by m / u, and a disagreeing
one by (1 - m) / (1 - u). Here m, the probability that a sale agrees with its true customer, is
estimated from the sales already linked by id, and u is the fraction of customers with the sale's value.

No pairwise comparison of sales and customers is needed. The odds depend only on which fields agree, so
master records are counted per field combination, and each sale is joined on its own few combinations. This
gives the exact best match and the exact sum of odds over all records, even if most customers share a value.
"""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    first,
    greatest,
    inline,
    length,
    lit,
    regexp_replace,
    struct,
    upper,
    when,
)

from ledgerloom.functions.identifiers import extract_pan_from_gst, normalize_if_valid
from ledgerloom.functions.text import trimmed
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import SALE_RULES, customer_key
from ledgerloom.sources.storage import stage, stage_with_metrics

MATCH_FIELDS = ("name", "pan", "gst", "place")

# Legal suffixes in company names, as spelled after punctuation is removed.
_LEGAL_FORMS = "PVT|PRIVATE|LTD|LIMITED|LLP|AND|CO"


def _comparison_columns(place_col: str) -> list[Column]:
    """Return the normalized match fields for a cleaned sale or customer record."""
    name = regexp_replace(
        upper("customer_name"), rf"\b(?:{_LEGAL_FORMS})\b|[^\p{{L}}\p{{M}}\p{{N}}]", ""
    )
    gst = normalize_if_valid("gst_no_raw", "is_valid_gst")
    pan = coalesce(
        normalize_if_valid("pan_raw", "is_valid_pan"), extract_pan_from_gst(gst)
    )
    return [
        value.alias(field)
        for field, value in zip(
            MATCH_FIELDS, (trimmed(name), pan, gst, upper(trimmed(place_col)))
        )
    ]


def _explode_field_combinations(df: DataFrame) -> DataFrame:
    """Explode each row into one row per combination of its non-null match fields, adding ``fields`` and ``values``."""
    subsets = (
        fields
        for size in range(1, len(MATCH_FIELDS) + 1)
        for fields in combinations(MATCH_FIELDS, size)
    )
    entries = [
        struct(lit("+".join(fields)).alias("fields"), array(*fields).alias("values"))
        for fields in subsets
    ]
    exploded = df.select("*", inline(array(*entries)))
    return exploded.where(F.size(array_compact("values")) == F.size("values"))


def _find_best_matches(
    unlinked: DataFrame,
    master: DataFrame,
    customer_count: int,
    agreement: dict[str, float],
) -> DataFrame:
    """Return the master record with the highest odds for each ``row_id``, with its tie count and match probability."""
    master_counts = (
        _explode_field_combinations(master)
        .groupBy("fields", "values")
        .agg(count("*").alias("holders"), F.min("customer_key").alias("holder"))
    )
    candidates = lookup_join(
        _explode_field_combinations(unlinked.select("row_id", *MATCH_FIELDS)),
        master_counts,
        "fields",
        "values",
        how="inner",
    )
    sale_window = Window.partitionBy("row_id")
    value_counts = {
        field: F.max(when(col("fields") == field, col("holders"))).over(sale_window)
        for field in MATCH_FIELDS
    }
    candidates = candidates.withColumns(
        {
            f"u_{f}": coalesce(n, lit(1)) / (customer_count + 1)
            for f, n in value_counts.items()
        }
    )

    agrees = {field: col("fields").contains(field) for field in MATCH_FIELDS}
    agree_factor = {
        field: agreement[field] / col(f"u_{field}") for field in MATCH_FIELDS
    }
    disagree_factor = {
        field: when(col(field).isNull(), 1.0).otherwise(
            (1 - agreement[field]) / (1 - col(f"u_{field}"))
        )
        for field in MATCH_FIELDS
    }
    # Clamp at zero so that agreement on a very common value cannot lower a record's odds.
    gain = {
        field: greatest(agree_factor[field] - disagree_factor[field], lit(0.0))
        for field in MATCH_FIELDS
    }
    odds = math.prod(
        disagree_factor[field] + when(agrees[field], gain[field]).otherwise(0.0)
        for field in MATCH_FIELDS
    )
    # Expanding the product turns the total odds into a sum over field combinations, weighted by record count.
    term = math.prod(
        when(agrees[field], gain[field]).otherwise(disagree_factor[field])
        for field in MATCH_FIELDS
    )
    total_odds = F.sum(col("holders") * term) + customer_count * first(
        math.prod(disagree_factor.values())
    )
    best_match = F.max(
        struct(odds.alias("odds"), length("fields"), "fields", "holders", "holder")
    )
    # The prior assumes the customer is equally likely to be in the master or missing from it.
    return candidates.groupBy("row_id").agg(
        best_match["holder"].alias("matched_customer_key"),
        best_match["fields"].alias("agreeing_fields"),
        best_match["holders"].alias("equally_likely"),
        (best_match["odds"] / (total_odds + customer_count)).alias("match_probability"),
    )


def customer_match_model(
    spark: SparkSession, data_dir: str, min_probability: float = 0.9
) -> DataFrame:
    """Link each orphan sale, and each sale missing only its customer id, to the most likely master record.

    Matches are scored on name, PAN, GST number and place. ``decision`` is 'match' at or above
    ``min_probability`` and 'review' below it. It is 'no_match', with no matched record, if no
    customer agrees on any field other than place.
    """
    layers = Layers.open(spark, data_dir)
    master = stage(
        layers.valid_customers.select(customer_key(), *_comparison_columns("city"))
    )
    sales = (
        SALE_RULES.first_copies(layers.cleaned_sales)
        .where(col("invoice_no").isNotNull())
        .select(
            "row_id",
            "transaction_id",
            customer_key(),
            *_comparison_columns("branch_clean"),
        )
    )
    is_linked = col("is_linked")
    joined = lookup_join(
        sales,
        master.select("customer_key", struct(*MATCH_FIELDS).alias("own")),
        "customer_key",
    )
    comparisons = joined.select(
        *sales.columns,
        col("own").isNotNull().alias("is_linked"),
        *(
            (col(field) == col("own")[field]).alias(f"{field}_agrees")
            for field in MATCH_FIELDS
        ),
    )
    # Laplace smoothing keeps each rate strictly between 0 and 1, and gives 0.5 when there are no linked sales.
    rate_exprs = {
        field: (count_if(f"{field}_agrees") + 1)
        / (count_if(is_linked & col(field).isNotNull()) + 2)
        for field in MATCH_FIELDS
    }
    comparisons, agreement = stage_with_metrics(comparisons, **rate_exprs)

    unlinked = comparisons.where(~is_linked)
    matches = _find_best_matches(unlinked, master, master.count(), agreement).where(
        col("agreeing_fields") != "place"
    )
    unlinked_reason = when(
        col("customer_key").isNull(), "missing_customer_id"
    ).otherwise("not_in_master")
    probability = col("match_probability")
    decision = (
        when(probability >= min_probability, "match")
        .when(probability > 0, "review")
        .otherwise("no_match")
    )
    return (
        unlinked.select(
            "row_id", "transaction_id", "customer_key", unlinked_reason.alias("problem")
        )
        .join(matches, "row_id", "left")
        .withColumn("decision", decision)
    )
