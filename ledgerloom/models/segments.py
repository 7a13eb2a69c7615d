"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
)

from ledgerloom.functions.aggregates import total_or_zero
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import customer_key
from ledgerloom.sources.storage import stage

_RFM_FEATURES = ("recency_days", "transactions", "net_sales")


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2023-04-01",
    last_day: str = "2025-03-31",
    segments: int = 5,
) -> DataFrame:
    """Cluster customers with sales in the period using k-means on log-transformed, standardised RFM features.

    Segments are numbered from 1 in descending order of centroid net sales.
    """
    start = lit(first_day).cast("date")
    end = lit(last_day).cast("date")
    rfm_df = stage(
        Layers.open(spark, data_dir)
        .sale_facts.where(col("txn_date").between(start, end))
        .groupBy(customer_key())
        .agg(
            datediff(end, F.max("txn_date")).alias("recency_days"),
            count("*").alias("transactions"),
            total_or_zero("net_amount").alias("net_sales"),
        )
    )
    if rfm_df.isEmpty():
        return rfm_df.withColumn("segment", lit(1))

    # Clamp at zero, because net sales can be negative in a warehouse that preserves signed amounts.
    log_features = {
        f"log_{name}": log1p(greatest(name, lit(0))) for name in _RFM_FEATURES
    }
    feature_df = rfm_df.withColumns(log_features)
    stages = [
        VectorAssembler(inputCols=list(log_features), outputCol="logs"),
        StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        KMeans(k=segments, seed=0, maxIter=50, tol=0.01),
    ]
    model = Pipeline(stages=stages).fit(feature_df)
    centroids = model.stages[-1].clusterCenters()
    ranked_clusters = sorted(
        range(len(centroids)), key=lambda cluster: -centroids[cluster][-1]
    )
    segment = array_position(lit(ranked_clusters), col("prediction")).cast("int")
    return model.transform(feature_df).select(*rfm_df.columns, segment.alias("segment"))
