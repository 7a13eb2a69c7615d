"""Deduplication and ranking of duplicate rows by key."""

import math
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from ledgerloom.functions.aggregates import or_zero
from ledgerloom.operators.joins import KeyFilter
from ledgerloom.session import get_shuffle_partitions
from ledgerloom.sources.storage import stage

# A key with fewer rows than this is never worth splitting.
MIN_SLICE_ROWS = 10_000
_SAMPLES_PER_SLICE = 100


class SkewSplits(NamedTuple):
    """Hashes of the skewed keys, and the boundary positions that split their rows into slices."""

    crowded: list[int]
    positions: list[int]


def first_copies(
    rows: DataFrame, key: Column | str | list[str], *order: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order.

    Spark plans the row number filter as a window group limit before the shuffle, so each map task
    emits one row per key, regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .where(col("_position") == 1)
        .drop("_position")
    )


def rank_duplicates(
    rows: DataFrame,
    key: Column,
    position: str,
    name: str,
    min_slice_rows: int = MIN_SLICE_ROWS,
    frequent: DataFrame | None = None,
) -> DataFrame:
    """Add column ``name``, a 1-based row number per non-null key, ordered by a unique numeric ``position``.

    A plain window would sort all rows of a key in one task, so skewed keys are detected by sampling
    and split into slices by position range. Each slice is ranked independently and then offset by
    the row count of the preceding slices. The offsets are joined on the window's partition keys,
    so full rows are shuffled only once. Sampling affects only load balancing, never the result.

    If the frequent keys are known, pass ``_key`` and ``position`` for all their rows as ``frequent``.
    That DataFrame is then sampled and counted instead, and ``rows`` is scanned only once.
    """
    keyed = rows.withColumn("_key", key)
    skew_candidates = keyed if frequent is None else frequent
    skew_splits = _find_skew_splits(skew_candidates, position, min_slice_rows)
    sliced = slice_crowded_keys(keyed, position, min_slice_rows, skew_splits)
    if sliced is None:
        return rows.withColumn(
            name,
            F.row_number()
            .over(Window.partitionBy(key).orderBy(position))
            .cast("bigint"),
        )

    preceding_slices = (
        Window.partitionBy("_key")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        slice_crowded_keys(skew_candidates, position, min_slice_rows, skew_splits)
        .where(col("_slice") >= 0)
        .groupBy("_key", "_slice")
        .count()
        .select("_key", "_slice", F.sum("count").over(preceding_slices).alias("_shift"))
    )
    return (
        sliced.withColumn(
            name,
            F.row_number().over(Window.partitionBy("_key", "_slice").orderBy(position)),
        )
        .join(offsets, ["_key", "_slice"], "left")
        .select(*rows.columns, (col(name) + or_zero("_shift")).alias(name))
    )


def rank_sparse_duplicates(
    rows: DataFrame, key: Column, position: str, name: str
) -> DataFrame:
    """Like :func:`rank_duplicates`, for wide rows with mostly unique keys. Unique keys get rank 1 without a shuffle.

    Only hashes are shuffled to find duplicate keys. False positives are still ranked correctly.
    """
    hashed = rows.withColumn("_key_hash", xxhash64(key))
    duplicate_counts = stage(
        hashed.groupBy("_key_hash").count().where(col("count") > 1)
    )
    duplicate_df, unique_df = KeyFilter(duplicate_counts, "_key_hash").split(hashed)
    ranked = rank_duplicates(
        duplicate_df,
        key,
        position,
        name,
        frequent=_find_skew_candidates(rows, key, position, duplicate_counts),
    )
    return ranked.unionByName(unique_df.withColumn(name, lit(1).cast("bigint"))).drop(
        "_key_hash"
    )


def _find_skew_candidates(
    rows: DataFrame, key: Column, position: str, duplicate_counts: DataFrame
) -> DataFrame:
    """Return ``_key`` and ``position`` for rows with possibly skewed keys, given ``count`` per duplicate ``_key_hash``.

    A skewed key fills at least half a shuffle partition, so there are at most two per partition.
    """
    frequent_keys = duplicate_counts.where(col("count") > MIN_SLICE_ROWS).sort(
        desc("count")
    )
    hashes = [
        row["_key_hash"]
        for row in frequent_keys.take(2 * get_shuffle_partitions(rows.sparkSession))
    ]
    keyed = rows.select(key.alias("_key"), position)
    return (
        stage(keyed.where(xxhash64("_key").isin(hashes))) if hashes else keyed.limit(0)
    )


def slice_crowded_keys(
    keyed: DataFrame, position: str, min_slice_rows: int, cuts: SkewSplits | None = None
) -> DataFrame | None:
    """Add ``_slice``, a bucket index that increases with ``position`` for skewed keys and is -1 for other keys.

    Return None if no key is skewed. DataFrames given the same ``cuts`` share the same slice boundaries.
    """
    skewed_hashes, boundaries = cuts or _find_skew_splits(
        keyed, position, min_slice_rows
    )
    if not skewed_hashes:
        return None

    splits = sorted({-math.inf, *map(float, boundaries), math.inf})
    bucketed = Bucketizer(
        splits=splits, inputCol=position, outputCol="_slice"
    ).transform(keyed)
    is_skewed = xxhash64("_key").isin(skewed_hashes)
    return bucketed.withColumn(
        "_slice", when(is_skewed, col("_slice").cast("int")).otherwise(-1)
    )


def _find_skew_splits(
    keyed: DataFrame, position: str, min_slice_rows: int
) -> SkewSplits:
    row_count = keyed.count()
    slice_rows = max(
        min_slice_rows, row_count // (2 * get_shuffle_partitions(keyed.sparkSession))
    )
    if row_count <= slice_rows:
        return SkewSplits([], [])

    # The numbers of samples, skewed keys and split points are bounded by the partition count, not the row count.
    num_slices = 2 * row_count // slice_rows
    skewed_hashes, boundaries = (
        keyed.select(xxhash64("_key").alias("key_hash"), position)
        .sample(fraction=min(1.0, _SAMPLES_PER_SLICE / slice_rows), seed=0)
        .withColumn("copies", count("*").over(Window.partitionBy("key_hash")))
        .where(col("copies") > min(slice_rows, _SAMPLES_PER_SLICE))
        .agg(
            collect_set("key_hash"),
            percentile_approx(
                position, _quantile_probabilities(num_slices), 10 * num_slices
            ),
        )
        .first()
    )
    return SkewSplits(skewed_hashes, boundaries or [])


def _quantile_probabilities(num_buckets: int) -> list[float]:
    return [i / num_buckets for i in range(1, num_buckets)]
