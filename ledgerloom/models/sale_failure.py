"""Prediction of the probability that a sale fails or is cancelled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    floor,
    lit,
    log1p,
    try_element_at,
    when,
)

from ledgerloom.models.classifier import bin_index, classify, report_metrics
from ledgerloom.plans.layers import Layers
from ledgerloom.sources.storage import stage_with_metrics
from ledgerloom.sources.warehouse import Warehouse

_CATEGORICAL_FEATURES = ("payment_mode", "product_category", "region", "risk_rating")
_SCORE_BINS = 10_000


def area_under_roc(
    scored: DataFrame, probability_col: str, label_col: str
) -> float | None:
    """Approximate ROC AUC from label counts in narrow score bins. Return None unless both classes are present."""
    bins = scored.dropna(subset=[probability_col]).groupBy(
        floor(col(probability_col) * _SCORE_BINS)
    )
    concordant_pairs = positives = negatives = 0
    for _, bin_positives, bin_negatives in sorted(
        bins.agg(F.sum(label_col), F.sum(1 - col(label_col))).collect()
    ):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )


def sale_failure_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    test_from: str = "2025-01-01",
) -> DataFrame:
    """Train a classifier for failed or cancelled sales and score every fact row, including open sales.

    Closed sales before ``test_from`` form the training set. Later ones are held out as a test set,
    and their ROC AUC is reported.
    """
    status = col("status")
    split = col("data_split")
    outcome = when(status.isin("Failed", "Cancelled"), 1).when(status == "Completed", 0)
    data_split = (
        when(outcome.isNull() | col("txn_date").isNull(), "score")
        .when(col("txn_date") < lit(test_from).cast("date"), "train")
        .otherwise("test")
    )
    numeric_features = {
        "discount": bin_index(when(col("discount_pct") <= 100, col("discount_pct")), 5),
        "log_qty": bin_index(log1p("qty"), 1),
        "log_amount": bin_index(log1p("net_amount"), 1),
    }
    facts, train_stats = stage_with_metrics(
        Layers.open(spark, data_dir).gold_fact_sales.select(
            "transaction_id",
            outcome.alias("outcome"),
            data_split.alias("data_split"),
            *_CATEGORICAL_FEATURES,
            *(feature.alias(name) for name, feature in numeric_features.items()),
        ),
        outcomes=collect_set(when(split == "train", col("outcome"))),
    )

    scored = classify(
        facts,
        split == "train",
        "outcome",
        sorted(train_stats["outcomes"]),
        _CATEGORICAL_FEATURES,
        list(numeric_features),
    )
    class_probs = {
        label: try_element_at("probabilities", lit(label)) for label in (0, 1)
    }
    predictions = scored.select(
        "transaction_id",
        "outcome",
        split,
        coalesce(class_probs[1], 1 - class_probs[0]).alias("failure_probability"),
    )
    auc = area_under_roc(
        predictions.where(split == "test"), "failure_probability", "outcome"
    )
    report_metrics(
        Warehouse(spark, warehouse_dir), "sale_failure_model", area_under_roc=auc
    )
    return predictions
