"""Daily sales forecasting by region."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, explode, lit, median, sequence

from ledgerloom.functions.aggregates import or_zero, total_or_zero
from ledgerloom.functions.fiscal import month_start
from ledgerloom.functions.labels import REGIONS
from ledgerloom.functions.numbers import ratio
from ledgerloom.operators.joins import create_label_rows, union_all
from ledgerloom.plans.layers import Layers
from ledgerloom.sources.storage import stage


def _aggregate_daily_sales(
    facts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Aggregate sales by region and day over the date range, zero-filling days without sales."""
    days = explode(sequence(lit(first_day), lit(last_day))).alias("txn_date")
    date_spine = create_label_rows(facts.sparkSession, "region", REGIONS).select(
        "region", days
    )
    sales = facts.where(
        col("region").isNotNull() & col("txn_date").between(first_day, last_day)
    )
    return (
        union_all(
            [
                sales.select("region", "txn_date", "transaction_id", "net_amount"),
                date_spine,
            ]
        )
        .groupBy("region", col("txn_date").alias("day"))
        .agg(
            count("transaction_id").alias("actual_transactions"),
            total_or_zero("net_amount").alias("actual_net"),
        )
    )


def _calendar_features(origin: date) -> dict[str, Column]:
    """Build a time trend and dummy variables for region, month and weekday, dropping the first level of each."""
    return {
        "years": datediff("day", lit(origin)) / 365.25,
        **{f"region_{region}": col("region") == region for region in REGIONS[1:]},
        **{f"month_{month}": F.month("day") == month for month in range(2, 13)},
        **{
            f"weekday_{weekday}": F.weekday("day") == weekday for weekday in range(1, 7)
        },
    }


def daily_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    learn_from: str = "2023-04-01",
    forecast_from: str = "2025-01-01",
    forecast_to: str = "2025-03-31",
) -> DataFrame:
    """Forecast daily transactions and net sales per region from earlier days, and return them with the actuals.

    Transactions are modelled by Poisson regression, with trend, monthly and day-of-week effects shared by
    all regions. Net sales are transactions times the median of the region's monthly mean sale amounts,
    which is robust to occasional data entry errors. The model input has only one row per region and day.
    """
    first_day, origin, last_day = map(
        date.fromisoformat, (learn_from, forecast_from, forecast_to)
    )
    is_training = col("day") < lit(origin)
    transactions = col("actual_transactions")
    daily_sales = stage(
        _aggregate_daily_sales(
            Layers.open(spark, data_dir).sale_facts, first_day, last_day
        )
    )

    if daily_sales.where(is_training & (transactions > 0)).isEmpty():
        forecast = daily_sales.where(~is_training).withColumn("prediction", lit(0.0))
    else:
        features = _calendar_features(origin)
        stages = [
            VectorAssembler(inputCols=list(features), outputCol="features"),
            GeneralizedLinearRegression(
                family="poisson",
                labelCol="actual_transactions",
                regParam=1e-4,
                tol=1e-3,
            ),
        ]
        feature_df = daily_sales.withColumns(features)
        forecast = (
            Pipeline(stages=stages)
            .fit(feature_df.where(is_training))
            .transform(feature_df.where(~is_training))
        )

    median_sales = (
        daily_sales.where(is_training)
        .groupBy("region", month_start("day"))
        .agg(ratio(F.sum("actual_net"), F.sum(transactions)).alias("mean_sale"))
        .groupBy("region")
        .agg(median("mean_sale").alias("typical_sale"))
    )
    return forecast.join(median_sales, "region", "left").select(
        "region",
        col("day").alias("forecast_date"),
        transactions,
        "actual_net",
        col("prediction").alias("forecast_transactions"),
        (col("prediction") * or_zero("typical_sale")).alias("forecast_net"),
    )
