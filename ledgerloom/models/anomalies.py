"""Anomaly detection and ranking for sales.

The model is a contextual histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). For each
signal, such as the discount, it builds a histogram over the sales that share a context. A sale's
surprisal on a signal is the log ratio of the most frequent bin's frequency to that of its own bin,
and its anomaly score is the sum of its surprisals. The model is unsupervised and each score is explainable.

Bin counts are leave-one-out and smoothed towards the global distribution, which dominates in sparse contexts.
A product or branch seen only once is therefore compared with all sales, and its rarity also raises the score.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    lit,
    log,
    log2,
    struct,
    when,
    xxhash64,
)

from ledgerloom.functions.aggregates import or_zero
from ledgerloom.functions.numbers import ratio
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import RangePartitionedGroups
from ledgerloom.operators.reshaping import stack_cases
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import customer_key, product_key
from ledgerloom.sources.storage import stage

# Maps each signal to the context column that groups comparable sales. 'everything' puts all sales in one group.
SIGNAL_CONTEXTS = {
    "amount_for_product": "product_key",
    "price_against_list": "product_key",
    "discount_for_product": "product_key",
    "product_for_branch": "branch",
    "amount_for_customer": "product_key",
    "amount_against_credit_limit": "product_key",
    "rare_product": "everything",
    "rare_branch": "everything",
}

_DISCOUNT_BAND_WIDTH = 5
# Smoothing pseudocount: the global distribution counts as this many sales in each context.
_PRIOR_SALES = 5


def _bin_signals(layers: Layers) -> DataFrame:
    """Return each valid sale with its bin for every signal, or null where the signal cannot be computed."""
    sales = stage(
        layers.sale_facts.select(
            "transaction_id",
            customer_key(),
            product_key(),
            "branch",
            "unit_price",
            "discount_pct",
            "net_amount",
        )
    )
    log_amount = log2(col("net_amount") + 1)
    history = sales.groupBy("customer_key").agg(
        F.sum(log_amount).alias("sum"), count(log_amount).alias("sales")
    )
    customers = history.join(
        layers.valid_customers.select(customer_key(), "credit_limit"),
        "customer_key",
        "left",
    )
    # Leave-one-out mean: exclude the current sale from its customer's mean log amount.
    customer_mean = ratio(col("sum") - log_amount, col("sales") - 1)
    bins = {
        "amount_for_product": F.round(log_amount),
        "price_against_list": F.round(
            2 * log2(ratio(col("unit_price") + 1, col("base_price") + 1))
        ),
        "discount_for_product": ceil(
            (col("discount_pct") - or_zero("max_discount_pct")) / _DISCOUNT_BAND_WIDTH
        ),
        "product_for_branch": when(
            col("product_key").isNotNull(), xxhash64("product_key")
        ),
        "amount_for_customer": F.round((log_amount - customer_mean) / 2),
        "amount_against_credit_limit": F.round(
            (log_amount - log2(col("credit_limit") + 1)) / 2
        ),
        "rare_product": xxhash64("product_key"),
        "rare_branch": xxhash64("branch"),
    }
    return lookup_join(
        lookup_join(sales, customers, "customer_key"), layers.price_list, "product_key"
    ).select(
        *sales.drop("unit_price", "discount_pct").columns,
        lit("").alias("everything"),
        *(bin_col.cast("bigint").alias(signal) for signal, bin_col in bins.items()),
    )


def _compute_surprisal(sales: DataFrame) -> DataFrame:
    """Fit the model by computing the surprisal for each signal, context and bin."""
    observations = stack_cases(
        ("signal", "context", "band"),
        **{signal: (context, signal) for signal, context in SIGNAL_CONTEXTS.items()},
    )
    counts = stage(
        sales.select(observations)
        .dropna(subset=["band"])
        .groupBy("signal", "context", "band")
        .count()
    )
    global_counts = counts.groupBy("signal", "band").agg(
        F.sum("count").alias("overall")
    )
    signal_stats = global_counts.groupBy("signal").agg(
        F.sum("overall").alias("sales"), F.max("overall").alias("overall_peak")
    )
    weight = col("count") - 1 + _PRIOR_SALES * ratio("overall", "sales")
    smoothed = lookup_join(
        counts, lookup_join(global_counts, signal_stats, "signal"), "signal", "band"
    ).withColumn("weight", weight)
    peak = F.max(greatest("weight", _PRIOR_SALES * ratio("overall_peak", "sales")))
    return lookup_join(
        smoothed,
        smoothed.groupBy("signal", "context").agg(peak.alias("peak")),
        "signal",
        "context",
    ).select(
        "signal", "context", "band", log(ratio("peak", "weight")).alias("surprise")
    )


def sale_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all valid sales for audit review by how anomalous their amount, price, discount, branch and customer are.

    ``review_rank`` 1 is the most anomalous sale, and ``main_signal`` is the largest contributor to a sale's score.
    """
    sales = stage(_bin_signals(Layers.open(spark, data_dir)))
    model = stage(_compute_surprisal(sales))
    surprisals: dict[str, Column] = {}
    for signal, context in SIGNAL_CONTEXTS.items():
        bin_scores = (
            model.where(col("signal") == signal)
            .drop("signal")
            .toDF(context, signal, f"{signal}_surprise")
        )
        sales = lookup_join(sales, bin_scores, context, signal)
        surprisals[signal] = or_zero(f"{signal}_surprise")

    score = reduce(operator.add, surprisals.values())
    top_signal = greatest(
        *(
            struct(s.alias("size"), lit(name).alias("signal"))
            for name, s in surprisals.items()
        )
    )
    scored = sales.select(
        "transaction_id",
        "customer_key",
        "product_key",
        "branch",
        "net_amount",
        score.alias("anomaly_score"),
        when(score > 0, top_signal["signal"]).alias("main_signal"),
    )
    with_sort_key = scored.withColumn("usualness", -col("anomaly_score"))
    ordered = RangePartitionedGroups.of(
        with_sort_key, [], ["usualness", "transaction_id"]
    )
    return ordered.with_running_sums(review_rank=lit(1)).rows.select(
        *scored.columns, "review_rank"
    )
