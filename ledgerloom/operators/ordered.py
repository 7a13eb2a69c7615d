"""Running sums, lag/lead, ranks and medians over ordered groups of any size.

A window function sorts a whole group in one task. This module range-partitions the rows into slices
instead, so a large group is spread over many tasks. The window runs within each slice, and the small
amount of state that carries over between slices is computed separately and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    inline,
    lag,
    lead,
    lit,
    rank,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import AtomicType

from ledgerloom.functions.aggregates import or_zero
from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.storage import stage


@dataclass(frozen=True)
class RangePartitionedGroups:
    """Rows grouped by ``keys`` in ascending ``order``, with a ``_slice`` partition id that increases with both.

    A slice boundary splits at most one group. The state carried across boundaries therefore has at
    most two rows per shuffle partition, regardless of data size, and is safe to broadcast.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> RangePartitionedGroups:
        """Range-partition the rows. ``order`` must be unique within a group; without keys all rows form one group."""
        if not keys:
            rows = rows.withColumn("_everything", lit(0))
            keys = ["_everything"]
        # Range bounds are resampled for every plan, so stage the result to keep the slice ids stable.
        partitioned = rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", spark_partition_id()
        )
        return cls(stage(partitioned), keys, order)

    def where(self, condition: Column) -> RangePartitionedGroups:
        """Filter the rows, preserving their slice ids. The result is staged because each later step reads it twice."""
        return replace(self, rows=stage(self.rows.where(condition)))

    def with_running_sums(self, **values: Column) -> RangePartitionedGroups:
        """For each non-null value, add its running sum as ``<name>`` and its group total as ``<name>_total``."""
        group_window = Window.partitionBy(*self.keys)
        earlier_slices = group_window.orderBy("_slice").rowsBetween(
            Window.unboundedPreceding, -1
        )
        slice_totals = self.rows.groupBy("_slice", *self.keys).agg(
            *(F.sum(v).alias(n) for n, v in values.items())
        )
        carryover = slice_totals.select(
            "_slice",
            self._group().alias("_group"),
            struct(
                *(F.sum(name).over(earlier_slices).alias(name) for name in values)
            ).alias("_before"),
            struct(
                *(F.sum(name).over(group_window).alias(name) for name in values)
            ).alias("_whole"),
            (count("*").over(group_window) > 1).alias("_is_cut"),
        )

        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        slice_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums = {}
        for name, value in values.items():
            sums[name] = F.sum(value).over(running_window) + or_zero(
                col("_before")[name]
            )
            sums[f"{name}_total"] = coalesce(
                col("_whole")[name], F.sum(value).over(slice_window)
            )
        return self._extend(carryover.where("_is_cut"), sums)

    def with_descending_rank(self, name: str) -> RangePartitionedGroups:
        """Add column ``name`` with each row's descending rank in its group, by the first ``order`` column.

        Each row is ranked within its slice, then offset by the group's row count in later slices, excluding ties.
        """
        value = col(self.order[0])
        slice_stats = stage(
            self.rows.groupBy("_slice", *self.keys).agg(
                count("*").alias("_size"),
                when(count(value) == count("*"), F.min(value)).alias("_first"),
                F.max(value).alias("_last"),
            )
        )
        cumulative = (
            RangePartitionedGroups(slice_stats, self.keys, ["_slice"])
            .with_running_sums(_up_to=col("_size"))
            .rows
        )
        split_groups = cumulative.withColumn(
            "_later", col("_up_to_total") - col("_up_to")
        ).where(col("_later") > 0)
        carryover = lookup_join(
            split_groups, broadcast(self._cut_ties(slice_stats)), "_slice"
        )
        later_tie_count = when(value.eqNullSafe(col("_last")), col("_tied_later"))
        local_rank = rank().over(
            Window.partitionBy("_slice", *self.keys).orderBy(value.desc())
        )
        with_offsets = self._extend(
            carryover.select(
                "_slice",
                self._group().alias("_group"),
                "_last",
                "_later",
                "_tied_later",
            ),
            {name: or_zero("_later") - or_zero(later_tie_count)},
        )
        return replace(
            self, rows=with_offsets.rows.withColumn(name, col(name) + local_rank)
        )

    def with_previous(self, name: str, *columns: str) -> RangePartitionedGroups:
        """Add the struct ``name`` with ``columns`` from the group's previous row, or null on its first row."""
        return self._with_neighbour(name, struct(*columns), offset=1)

    def with_next(self, name: str, *columns: str) -> RangePartitionedGroups:
        """Add the struct ``name`` with ``columns`` from the group's next row, or null on its last row."""
        return self._with_neighbour(name, struct(*columns), offset=-1)

    def _with_neighbour(
        self, name: str, value: Column, offset: int
    ) -> RangePartitionedGroups:
        row = struct(
            self._group().alias("_group"),
            struct(*self.order).alias("_order"),
            value.alias("_value"),
        )
        boundary_rows = self.rows.groupBy("_slice").agg(
            array(F.min(row), F.max(row)).alias("ends")
        )
        group_window = Window.partitionBy("_group").orderBy("_slice", "_order")
        carryover = (
            boundary_rows.select("_slice", inline("ends"))
            .select(
                "_slice",
                "_group",
                lag(struct("_slice", "_value"), offset)
                .over(group_window)
                .alias("_other"),
            )
            .where(col("_other._slice") != col("_slice"))
        )
        neighbour = coalesce(
            lag(value, offset).over(self._within_slice()), col("_other._value")
        )
        return self._extend(carryover, {name: neighbour})

    def _cut_ties(self, slice_stats: DataFrame) -> DataFrame:
        """Return each ``_slice`` that ends within a tie, and the count of tied rows in later slices as ``_tied_later``.

        ``slice_stats`` holds the ``_first`` and ``_last`` value of each group in each slice.
        """
        tie_keys = [*self.keys, self.order[0]]
        next_slice = lead(struct("_slice", "_first")).over(
            Window.partitionBy(*self.keys).orderBy("_slice")
        )
        boundary_ties = stage(
            slice_stats.withColumn("_next", next_slice)
            .where(
                col("_next").isNotNull() & col("_next._first").eqNullSafe(col("_last"))
            )
            .select(
                *self.keys,
                col("_last").alias(self.order[0]),
                array("_slice", "_next._slice").alias("_slices"),
            )
        )
        slice_ids = {
            slice_id
            for tie in boundary_ties.select("_slices").collect()
            for slice_id in tie["_slices"]
        }
        candidate_rows = self.rows.where(col("_slice").isin(slice_ids))
        later_slices = (
            Window.partitionBy(*tie_keys)
            .orderBy(desc("_slice"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            lookup_join(
                candidate_rows,
                broadcast(boundary_ties.drop("_slices")),
                *tie_keys,
                how="left_semi",
            )
            .groupBy("_slice", *tie_keys)
            .agg(count("*").alias("_size"))
            .select("_slice", F.sum("_size").over(later_slices).alias("_tied_later"))
            .dropna()
        )

    def _extend(
        self, carryover: DataFrame, columns: dict[str, Column]
    ) -> RangePartitionedGroups:
        joined = self.rows.withColumn("_group", self._group()).join(
            broadcast(carryover), ["_slice", "_group"], "left"
        )
        new_columns = (column.alias(name) for name, column in columns.items())
        return replace(self, rows=joined.select(*self.rows.columns, *new_columns))

    def _group(self) -> Column:
        return struct(*self.keys)

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy("_slice", *self.keys).orderBy(*self.order)


def rank_descending(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column ``name`` with each row's rank in its group, ordered by ``value`` descending with nulls last.

    The other columns are used in partitioning, so a large tie also spreads over slices. ``rows`` is read twice.
    """
    other_cols = [
        field.name
        for field in rows.drop(*keys, value).schema
        if isinstance(field.dataType, AtomicType)
    ]
    return (
        RangePartitionedGroups.of(rows, keys, [value, *other_cols])
        .with_descending_rank(name)
        .rows.select(*rows.columns, name)
    )


def exact_median(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Return one row per group with the exact median of the non-null decimal column ``value`` as ``name``."""
    histogram = rows.groupBy(*keys, value).agg(count("*").alias("weight"))
    cumulative = (
        RangePartitionedGroups.of(histogram, keys, [value])
        .with_running_sums(up_to=col("weight"))
        .rows
    )
    count_below = col("up_to") - col("weight")
    running_count = col("up_to")
    group_size = col("up_to_total")
    middle_values = cumulative.where(
        (count_below * 2 <= group_size) & (running_count * 2 >= group_size)
    )
    return middle_values.groupBy(*keys).agg(
        ((F.min(value) + F.max(value)) * Decimal("0.5")).alias(name)
    )
