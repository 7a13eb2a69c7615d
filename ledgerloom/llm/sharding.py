"""Sharding along a Hilbert curve, so that a filter on any of several columns reads few shards.

Each column is split into quantile buckets with roughly equal row counts. The curve orders the
resulting grid cells so that locality is preserved in every column, and each shard is a contiguous
range of the curve.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    floor,
    get,
    getbit,
    greatest,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
)

from ledgerloom.functions.arrays import count_below
from ledgerloom.llm.corpus import as_struct
from ledgerloom.operators.ordered import RangePartitionedGroups
from ledgerloom.session import run_concurrently
from ledgerloom.sources.storage import exists

BITS_PER_DIMENSION = 8


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    weight: Column | None = None,
    tie_break: Sequence[str] = ("doc_id",),
    bits: int = BITS_PER_DIMENSION,
) -> DataFrame:
    """Add or replace ``curve_index``, a zero-based ``shard``, and ``slot``, the zero-based row number within the shard.

    Without a ``weight``, shard row counts differ by at most one. With a weight, such as bytes,
    each shard is within one row's weight of an equal share; null weights and weights below 1
    count as 1. A grid cell of any size can be split across shards in ``tie_break`` order, and rows
    that still tie get adjacent slots. Nulls go in a dimension's first bucket. Dimensions may have
    any orderable type. Other columns are preserved, and empty input returns an empty result.
    ``rows`` is read several times.
    """
    if shards < 1 or not 1 <= bits <= 16 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "Sharding needs a shard, a dimension, and at most 16 bits for each and 63 for all"
        )
    spark, rows = rows.sparkSession, rows.drop("curve_index", "shard", "slot")
    buckets = run_concurrently(
        spark, [partial(_quantile_bucket, rows, name, bits) for name in dimensions]
    )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    # Name the columns with toDF: aliases would shadow dimensions of the same name in the bucket expressions.
    bucketed_df = rows.select(
        as_struct(rows),
        struct(*tie_break),
        greatest(lit(weight).cast("bigint"), lit(1)),
        *(bucket.cast("bigint") for bucket in buckets),
    ).toDF("row", "tie", "weight", *axes)
    curve_partitions = RangePartitionedGroups.of(
        with_hilbert_index(bucketed_df, axes, bits), [], ["curve_index", "tie"]
    )
    cumulative_df = curve_partitions.with_running_sums(
        place=lit(1), up_to=col("weight")
    ).rows
    preceding_weight = (col("up_to") - col("weight")).cast("decimal(20, 0)")
    sharded_df = cumulative_df.withColumn(
        "shard",
        call_function("div", preceding_weight * shards, col("up_to_total")).cast("int"),
    )
    shard_starts_df = sharded_df.groupBy("shard").agg(
        F.min("place").alias("first_place")
    )
    slot = (col("place") - col("first_place")).alias("slot")
    return sharded_df.join(broadcast(shard_starts_df), "shard").select(
        "row.*", "curve_index", "shard", slot
    )


def _quantile_bucket(rows: DataFrame, name: str, bits: int) -> Column:
    """Return the quantile bucket of a column's value: its midrank among all rows, scaled to ``2**bits`` buckets.

    The counts are exact and cover all rows. Only the upper bound of each bucket is collected to the driver.
    """
    counts_df = rows.groupBy(col(name).alias("value")).count()
    cumulative_df = (
        RangePartitionedGroups.of(counts_df, [], ["value"])
        .with_running_sums(up_to=col("count"))
        .rows
    )
    scaled_midrank = floor(
        (col("up_to") - col("count") / 2) / col("up_to_total") * 2**bits
    )
    bounds_df = (
        cumulative_df.where(col("value").isNotNull())
        .groupBy(scaled_midrank.alias("cell"))
        .agg(F.max("value").alias("last"))
    )
    bounds = sorted(bounds_df.collect(), key=lambda bound: bound["cell"])
    if not bounds:
        return lit(0)
    upper_bounds = array(
        *(lit(bound["last"]).cast(rows.schema[name].dataType) for bound in bounds)
    )
    bucket = get(
        lit([bound["cell"] for bound in bounds]),
        count_below(col(name), upper_bounds, len(bounds)),
    )
    return when(col(name).isNotNull(), bucket).otherwise(0)


def with_hilbert_index(rows: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace coordinates of ``bits`` bits with ``curve_index`` (Skilling, AIP Conference Proceedings 707, 2004)."""
    first_axis = col(axes[0])
    for level in range(bits - 1, 0, -1):
        low_mask = 2**level - 1
        for name in axes:
            # If this bit is set, invert the lower bits of the first axis; otherwise swap the lower bits of the two axes.
            axis = col(name)
            has_bit = getbit(axis, lit(level)) == 1
            swap_mask = first_axis.bitwiseXOR(axis).bitwiseAND(low_mask)
            axis_update = {
                name: when(has_bit, axis).otherwise(axis.bitwiseXOR(swap_mask))
            }
            rows = rows.withColumns(
                axis_update
                | {
                    axes[0]: first_axis.bitwiseXOR(
                        when(has_bit, low_mask).otherwise(swap_mask)
                    )
                }
            )

    interleaved_bits = (
        shiftleft(getbit(name, lit(level)).cast("bigint"), level * len(axes) + offset)
        for level in range(bits)
        for offset, name in enumerate(reversed(axes))
    )
    # The interleaved bits are the Gray code of the index, which the loop below decodes.
    rows = rows.withColumn("curve_index", reduce(operator.add, interleaved_bits)).drop(
        *axes
    )
    index = col("curve_index")
    for shift in (1, 2, 4, 8, 16, 32):
        rows = rows.withColumn(
            "curve_index", index.bitwiseXOR(shiftright(index, shift))
        )
    return rows


def write_shards(
    sharded_df: DataFrame, dimensions: Sequence[str], path: str
) -> DataFrame:
    """Write the result of :func:`assign_shards` to a new directory; return each shard's ``n_rows`` and min/max statistics.

    Each shard is a partition under ``rows``, with files in slot order. The statistics are stored in
    ``bounds`` as the structs ``lowest`` and ``highest``, which have one field per dimension.
    """
    spark = sharded_df.sparkSession
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    sharded_df.sort("shard", "slot").write.partitionBy("shard").parquet(f"{path}/rows")
    min_values, max_values = (
        struct(*(agg_func(name).alias(name) for name in dimensions))
        for agg_func in (F.min, F.max)
    )
    written_df = spark.read.schema(sharded_df.schema).parquet(f"{path}/rows")
    bounds_df = written_df.groupBy("shard").agg(
        count("*").alias("n_rows"),
        min_values.alias("lowest"),
        max_values.alias("highest"),
    )
    sharded_df.limit(0).write.parquet(f"{path}/columns")
    bounds_df.write.parquet(f"{path}/bounds")
    return spark.read.parquet(f"{path}/bounds")


def shards_to_read(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple]
) -> list[int]:
    """Return the shards whose min/max statistics overlap the inclusive range of every given dimension."""
    bounds_df = spark.read.parquet(f"{path}/bounds")
    for name, (low, high) in ranges.items():
        bounds_df = bounds_df.where(
            (col("lowest")[name] <= high) & (col("highest")[name] >= low)
        )
    return sorted(shard for (shard,) in bounds_df.select("shard").collect())


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple]
) -> DataFrame:
    """Read the rows within the ranges, using :func:`shards_to_read` for partition pruning."""
    rows = spark.read.schema(spark.read.parquet(f"{path}/columns").schema).parquet(
        f"{path}/rows"
    )
    predicates = (col(name).between(low, high) for name, (low, high) in ranges.items())
    return rows.where(
        reduce(
            operator.and_,
            predicates,
            col("shard").isin(shards_to_read(spark, path, ranges)),
        )
    )
