"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from ledgerloom.session import get_shuffle_partitions

# Maximum number of keys to broadcast as a bitmap. More would saturate it, so larger batches use only a shuffle join.
MAX_BROADCAST_KEYS = 4_000_000
# Bitmap size in 64-bit words, which also caps the rows collected to the driver for the broadcast.
BITMAP_WORDS = 250_000

_MIN_HOT_KEY_SHARE = 0.001
_SALTS_PER_PARTITION = 4


def lookup_join(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with about one row per key, using null-safe equality.

    Spark broadcasts the table if its runtime size allows. Otherwise adaptive query execution splits
    the skewed partitions of ``rows``, but only if both sides were shuffled for this join. A table
    that was just grouped or deduplicated by the key would reuse its partitioning, and the split
    would be skipped. Null-safe equality partitions by expressions other than the plain join key,
    which forces a new shuffle.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def find_hot_keys(rows: DataFrame, key: Column | str) -> list[int]:
    """Return up to 1,000 key hashes, including every key that fills a shuffle partition and has 0.1% of the rows."""
    min_support = max(1 / get_shuffle_partitions(rows.sparkSession), _MIN_HOT_KEY_SHARE)
    return (
        rows.select(xxhash64(key).alias("key_hash"))
        .freqItems(["key_hash"], min_support)
        .first()[0]
    )


def salted_lookup_join(
    rows: DataFrame, table: DataFrame, key: str, crowded: Sequence[int], spread_by: str
) -> DataFrame:
    """Run :func:`lookup_join`, salting the keys in ``crowded`` (from :func:`find_hot_keys`) by ``spread_by``."""
    num_salts = when(
        xxhash64(key).isin(crowded),
        _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession),
    )
    salted = rows.withColumn("_salt", pmod(F.hash(spread_by), num_salts.otherwise(1)))
    replicated = table.withColumn(
        "_salt", explode(sequence(lit(0), num_salts.otherwise(1) - 1))
    )
    return lookup_join(salted, replicated, key, "_salt").drop("_salt")


class KeyFilter:
    """Pre-filters a large table to the rows whose key may occur in a batch, reducing the data shuffled.

    Each batch key sets one bit in a fixed-size bitmap, which is broadcast unless the batch is too large
    for it. If the key is a column name, its min/max range is also pushed down to the scan to skip row
    groups. Neither filter drops a matching row, and the subsequent join removes any false positives.
    """

    def __init__(
        self, batch: DataFrame, key: Column | str, max_keys: int = MAX_BROADCAST_KEYS
    ) -> None:
        self.batch = batch
        self.key = key
        self.max_keys = max_keys

    @cached_property
    def _extent(self) -> Row:
        return self.batch.agg(
            count("*"), count(self.key), F.min(self.key), F.max(self.key)
        ).first()

    def __call__(self, table: DataFrame) -> DataFrame:
        row_count, non_null_count, min_key, max_key = self._extent
        if isinstance(self.key, str) and non_null_count == row_count:
            table = table.where(col(self.key).between(min_key, max_key))
        return table if row_count > self.max_keys else self._probe(table, "left_semi")

    def split(self, table: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``table`` into rows whose key may occur in the batch and rows whose key definitely does not."""
        if self._extent[0] > self.max_keys:
            return table, table.limit(0)
        return self._probe(table, "left_semi"), self._probe(table, "left_anti")

    def _probe(self, table: DataFrame, how: str) -> DataFrame:
        key_hash = xxhash64(self.key)
        word = pmod(shiftright(key_hash, 6), BITMAP_WORDS)
        mask = call_function(
            "shiftleft", lit(1).cast("bigint"), pmod(key_hash, 64).cast("int")
        )
        bitmap = self.batch.select(word.alias("_word"), mask.alias("_bits"))
        if self._extent[0] > BITMAP_WORDS:
            bitmap = bitmap.groupBy("_word").agg(bit_or("_bits").alias("_bits"))
        return table.join(
            broadcast(bitmap),
            (word == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0),
            how,
        )


def shuffled(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join, so that neither side is broadcast through the driver.

    Spark estimates a side's size from its compressed files and ignores the rows added by ``explode``.
    """
    return rows.hint("merge")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs)


def create_label_rows(
    spark: SparkSession, name: str, labels: Sequence[str]
) -> DataFrame:
    """Create one row per label. Union these with the data before grouping to keep empty groups in a report."""
    return spark.tvf.explode(lit(list(labels))).toDF(name)
