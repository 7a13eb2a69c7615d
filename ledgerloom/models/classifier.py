"""Shared classifier and metrics reporting for the risk rating and sale failure models."""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    coalesce,
    col,
    floor,
    lit,
    map_from_arrays,
    when,
)

from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.storage import stage, write_note
from ledgerloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Categorical features are hashed into this many buckets, so model size does not depend on their cardinality.
_CATEGORY_HASH_BUCKETS = 2048


def bin_index(value: Column, width: float) -> Column:
    """Return the index of the fixed-width bin that contains the value."""
    return floor(value / width)


def classify(
    df: DataFrame,
    is_training: Column,
    label_col: str,
    classes: Sequence[str | int],
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Fit a logistic regression on the training rows and add ``probabilities``, a map from class to probability.

    ``classes`` lists the labels in the training set; if it is empty, the map is null. Numeric features get
    a missing-value indicator, and null or unseen categories contribute nothing, so every row is scored.

    Rows are first grouped by their features. The model trains on these combinations, weighted by count,
    and scores each once, so with binned numeric features its cost does not grow with the row count.
    """
    class_labels = lit(list(classes)).cast(
        f"array<{df.schema[label_col].dataType.simpleString()}>"
    )
    if len(classes) < 2:
        constant_probabilities = map_from_arrays(
            class_labels, array_repeat(lit(1.0), len(classes))
        )
        return df.withColumn(
            "probabilities", when(lit(bool(classes)), constant_probabilities)
        )

    imputed = {
        f"_{name}_value": coalesce(col(name).cast("double"), lit(0.0))
        for name in numeric_cols
    }
    null_flags = {
        f"_{name}_missing": col(name).isNull().cast("double") for name in numeric_cols
    }
    feature_cols = [*categorical_cols, *numeric_cols]
    label_index = when(
        is_training, array_position(class_labels, col(label_col)) - 1
    ).alias("_class")
    counts = stage(df.groupBy(*feature_cols, label_index).count())
    stages = [
        FeatureHasher(
            inputCols=list(categorical_cols),
            outputCol="_hashed",
            numFeatures=_CATEGORY_HASH_BUCKETS,
        ),
        VectorAssembler(
            inputCols=[*imputed, *null_flags, "_hashed"], outputCol="features"
        ),
        LogisticRegression(
            labelCol="_class", weightCol="count", regParam=0.001, maxIter=30, tol=1e-4
        ),
    ]
    model = Pipeline(stages=stages).fit(
        counts.where(col("_class").isNotNull()).withColumns(imputed | null_flags)
    )
    scores = model.transform(
        counts.select(feature_cols).distinct().withColumns(imputed | null_flags)
    ).select(
        *feature_cols,
        map_from_arrays(class_labels, vector_to_array("probability")).alias(
            "probabilities"
        ),
    )
    return lookup_join(df, stage(scores), *feature_cols)


def report_metrics(
    warehouse: Warehouse, model_name: str, **metrics: float | None
) -> None:
    """Log a model's figures on held-out rows, and keep them as ``<model>_quality.json`` in the warehouse."""
    logger.info("%s on held-out rows: %s", model_name, metrics)
    write_note(
        warehouse.spark, warehouse.location(f"{model_name}_quality.json"), metrics
    )
