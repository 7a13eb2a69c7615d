"""Customer risk rating prediction from credit utilisation and KYC data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    count_if,
    lit,
    log1p,
    map_entries,
    struct,
    transform,
    when,
    year,
)

from ledgerloom.functions.labels import RISK_RATINGS
from ledgerloom.functions.numbers import ratio
from ledgerloom.models.classifier import bin_index, classify, report_metrics
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import customer_key
from ledgerloom.sources.storage import stage_with_metrics
from ledgerloom.sources.warehouse import Warehouse

_HOLD_OUT_EVERY = 5
# Balances above this multiple of the credit limit are mostly data entry errors and carry no extra risk signal.
_MAX_CREDIT_UTILISATION = 1.5


def risk_rating_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train on rated customers, then predict a risk rating and its probability for every valid customer.

    A fifth of the rated customers is held out as a test set. Test accuracy is reported alongside a
    majority-class baseline.
    """
    rating = col("risk_rating")
    split = col("data_split")
    utilisation = ratio("outstanding", "credit_limit")
    numeric_features = {
        "credit_use": bin_index(
            when(
                utilisation > _MAX_CREDIT_UTILISATION, _MAX_CREDIT_UTILISATION
            ).otherwise(utilisation),
            0.05,
        ),
        "log_limit": bin_index(log1p("credit_limit"), 1),
        "onboarding_year": year("onboarding_date_clean") - 2020,
        **{
            flag: col(flag)
            for flag in (
                "is_valid_pan",
                "is_valid_gst",
                "is_valid_phone",
                "is_valid_pin",
            )
        },
    }
    labelled_split = when(col("row_id") % _HOLD_OUT_EVERY == 0, "test").otherwise(
        "train"
    )
    customers, class_counts = stage_with_metrics(
        Layers.open(spark, data_dir).valid_customers.select(
            customer_key(),
            rating,
            when(rating.isin(*RISK_RATINGS), labelled_split)
            .otherwise("unlabelled")
            .alias("data_split"),
            "kyc_status_clean",
            *(feature.alias(name) for name, feature in numeric_features.items()),
        ),
        **{
            label: count_if((split == "train") & (rating == label))
            for label in RISK_RATINGS
        },
    )

    classes = [label for label in RISK_RATINGS if class_counts[label]]
    scored = classify(
        customers,
        split == "train",
        "risk_rating",
        classes,
        ["kyc_status_clean"],
        list(numeric_features),
    )
    entries = map_entries("probabilities")
    top_class = array_max(
        transform(entries, lambda e: struct(e.value.alias("p"), e.key.alias("rating")))
    )
    predictions = scored.select(
        "customer_key",
        rating,
        split,
        top_class["rating"].alias("predicted_rating"),
        top_class["p"].alias("confidence"),
    )

    majority_class = lit(max(classes, key=class_counts.get, default=None))
    metrics = predictions.where(split == "test").agg(
        count("*").alias("test_rows"),
        avg((rating == col("predicted_rating")).cast("int")).alias("accuracy"),
        avg((rating == majority_class).cast("int")).alias("baseline_accuracy"),
    )
    report_metrics(
        Warehouse(spark, warehouse_dir), "risk_rating_model", **metrics.first().asDict()
    )
    return predictions
