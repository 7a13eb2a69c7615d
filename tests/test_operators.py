"""Check the skew-resistant operators against pure Python results, with a third of the rows on one hot key."""

import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha1, spark_partition_id, when

from ledgerloom.operators.duplicates import (
    first_copies,
    rank_duplicates,
    slice_crowded_keys,
)
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import (
    RangePartitionedGroups,
    exact_median,
    rank_descending,
)
from tests.settings import setting

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture(scope="module")
def groups():
    """Map each key to its sorted (position, amount) pairs. Positions include both extremes of the bigint range."""
    rng = random.Random(0)
    positions = [
        *range(-(2**63), -(2**63) + 20),
        *rng.sample(range(10**9), 5960),
        *range(2**63 - 20, 2**63),
    ]
    grouped = defaultdict(list)
    for position in sorted(positions):
        key = rng.choices(["hot", None, f"k{rng.randrange(900)}"], [10, 2, 18])[0]
        grouped[key].append((position, Decimal(rng.randrange(-500, 5000)) / 100))
    return grouped


@pytest.fixture(scope="module")
def rows(spark, groups):
    records = [(key, *member) for key, members in groups.items() for member in members]
    random.Random(1).shuffle(records)
    # Seeded sampling depends on partitioning, so the partition count must not vary with the number of cores.
    rdd = spark.sparkContext.parallelize(records, 8)
    return spark.createDataFrame(
        rdd, "key string, position bigint, amount decimal(18,2)"
    ).checkpoint()


def key_or_empty():
    return coalesce("key", lit(""))


def test_deduplication_keeps_lowest_position_per_key(rows, groups):
    actual = first_copies(rows, "key", "position").select("key", "position").collect()
    assert Counter(map(tuple, actual)) == Counter(
        (key, members[0][0]) for key, members in groups.items()
    )


@pytest.mark.parametrize("min_slice_rows", [10, 1_000_000])
def test_duplicate_ranks_match_with_and_without_slicing(rows, groups, min_slice_rows):
    ranked_df = rank_duplicates(
        rows, key_or_empty(), "position", "copy", min_slice_rows
    )
    expected = [
        (position, rank)
        for members in groups.values()
        for rank, (position, _) in enumerate(members, start=1)
    ]
    assert sorted(ranked_df.select("position", "copy").collect()) == sorted(expected)


def test_hot_key_is_split_into_slices_smaller_than_a_partition(rows, groups):
    sliced_df = slice_crowded_keys(
        rows.withColumn("_key", key_or_empty()), "position", min_slice_rows=10
    )
    max_slice_rows = (
        sliced_df.groupBy("_key", "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < len(groups["hot"]) / 8


def test_running_sums_lag_and_lead_cross_slice_boundaries(rows, groups):
    sliced = RangePartitionedGroups.of(rows, ["key"], ["position"])
    assert sliced.rows.where("key = 'hot'").select("_slice").distinct().count() >= 3

    windowed = (
        sliced.with_running_sums(net=col("amount"))
        .with_previous("up", "amount")
        .with_next("down", "amount")
    )
    expected = []
    for members in groups.values():
        positions, amounts = zip(*members)
        totals = [sum(amounts)] * len(amounts)
        expected += zip(
            positions,
            accumulate(amounts),
            totals,
            [None, *amounts],
            [*amounts[1:], None],
        )
    actual = windowed.rows.select(
        "position", "net", "net_total", "up.amount", "down.amount"
    ).collect()
    assert sorted(actual) == sorted(expected)


def test_ties_share_a_rank_and_null_ranks_last(spark):
    df = spark.createDataFrame([(7,), (7,), (9,), (None,), (None,), (3,)], "value int")
    ranks = rank_descending(df, [], "value", "rank").collect()
    assert Counter(map(tuple, ranks)) == {(9, 1): 1, (7, 2): 2, (3, 4): 1, (None, 5): 2}


def test_medians_are_exact(rows, groups):
    expected = {
        key: statistics.median(amount for _, amount in members)
        for key, members in groups.items()
    }
    assert dict(exact_median(rows, ["key"], "amount", "median").collect()) == expected


def test_lookup_join_distributes_hot_key_across_tasks(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 60_000, numPartitions=12).select(
        key, sha1(col("id").cast("string")).alias("load")
    )
    dim_df = spark.range(60_000).groupBy(col("id").alias("key")).count()
    # Scale the AQE size thresholds down to match the small test dataset.
    with (
        setting(spark, "spark.sql.shuffle.partitions", 40),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"),
        setting(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "false"),
    ):
        stats = (
            lookup_join(skewed_df, dim_df, "key")
            .groupBy(spark_partition_id())
            .agg(F.sum("count"), F.max("load"))
        )
        rows_per_task = [match_count for _, match_count, _ in stats.collect()]
    assert sum(rows_per_task) == 60_000
    assert max(rows_per_task) < 6_000
