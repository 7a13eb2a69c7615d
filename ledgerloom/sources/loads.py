"""Split a landing table into incremental loads and detect new rows by row ID.

Arrival time only determines which load a new row is assigned to. It cannot serve as a watermark: many
rows share a timestamp, and a late-arriving row may have an earlier one than rows already applied.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    date_format,
    lit,
    to_date,
    trunc,
    when,
    xxhash64,
)

from ledgerloom.operators.joins import union_all
from ledgerloom.sources.warehouse import Warehouse

_HISTORY_MONTH = "0000-00"


def _timestamp_literal(timestamp: str) -> Column:
    return lit(timestamp).cast("timestamp_ntz")


def _month(date_col: Column | str = "loaded_at") -> Column:
    return date_format(to_date(date_col), "yyyy-MM")


def _count_and_checksum() -> tuple[Column, Column]:
    """Return row count and row ID checksum aggregates. Results for disjoint row sets combine by sum and XOR."""
    return F.count("*").alias("rows"), bit_xor(xxhash64("row_id")).alias("checksum")


def arrived_before(cutoff: str) -> Column:
    """Return a predicate for rows that arrived before the cutoff timestamp, or the start of the cutoff date."""
    return col("loaded_at") < _timestamp_literal(cutoff)


def content_label(rows: DataFrame) -> str:
    """Return a fingerprint built from the row count and row ID checksum, which changes when a row is added."""
    count, checksum = rows.agg(*_count_and_checksum()).first()
    return f"{count}.{(checksum or 0) % 2**64:x}"


def split_arrival_range(tables: Iterable[DataFrame], num_splits: int) -> list[Column]:
    """Return predicates for up to ``num_splits`` equal intervals of the arrival range, or none if there are no rows."""
    arrivals_df = union_all(df.select("loaded_at") for df in tables)
    min_ts, max_ts = arrivals_df.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if max_ts is None:
        return []
    cutoffs: set[datetime] = {
        min_ts + (max_ts - min_ts) * i / num_splits for i in range(1, num_splits)
    } - {min_ts}
    is_before = [
        lit(False),
        *(arrived_before(cutoff.isoformat()) for cutoff in sorted(cutoffs)),
        lit(True),
    ]
    return [
        ~before_start & before_end for before_start, before_end in pairwise(is_before)
    ]


class Load(NamedTuple):
    """A batch of landing table rows and the label that target tables use to record it as applied."""

    label: str
    rows: DataFrame


class LoadRegistry:
    """A persistent mapping from each row of a landing table to its load.

    A load is registered before it is applied, so its label still identifies the same rows after a crash.
    Monthly row counts and checksums are also stored, so row IDs are compared only for months that changed.
    """

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.runs = Warehouse(warehouse.spark, warehouse.location(f"loads/{name}"))

    def pending(
        self,
        source_df: DataFrame,
        applied_labels: Sequence[str],
        period: str,
        history_until: str | None = None,
    ) -> list[Load]:
        """Register new rows and return the loads not in ``applied_labels``, or the last load if all are applied.

        New rows are grouped into one load per arrival 'month', 'quarter' or 'year', in chronological order.
        Those that arrived before ``history_until`` form a single historical load.
        """
        load_name_col = _month(trunc(to_date("loaded_at"), period))
        if history_until:
            load_name_col = when(
                arrived_before(history_until), _HISTORY_MONTH
            ).otherwise(load_name_col)
        previous_runs = self.runs.records()
        self._register(source_df, load_name_col, previous_runs)

        loads = [
            (run_id, *load)
            for run_id, record in self.runs.records().items()
            for load in record["loads"]
        ]
        pending_loads = [
            load for load in loads if f"{load[0]}_{load[1]}" not in applied_labels
        ] or loads[-1:]
        previous_ranges = [
            (min_ts, max_ts)
            for record in previous_runs.values()
            for _, min_ts, max_ts in record["loads"]
        ]

        def get_load_rows(
            run_id: str, name: str, min_ts: str, max_ts: str
        ) -> DataFrame:
            """Select a load's rows, pushing the time filter down to Parquet. New, non-overlapping loads need no join."""
            rows = source_df.where(
                col("loaded_at").between(
                    _timestamp_literal(min_ts), _timestamp_literal(max_ts)
                )
            )
            if all(end < min_ts or max_ts < start for start, end in previous_ranges):
                return rows
            return rows.join(
                self.runs.read(run_id).where(col("load") == name), "row_id", "left_semi"
            )

        return [
            Load(f"{run_id}_{name}", get_load_rows(run_id, name, *bounds))
            for run_id, name, *bounds in pending_loads
        ]

    def _register(
        self,
        source_df: DataFrame,
        load_name_col: Column,
        previous_runs: dict[str, dict],
    ) -> None:
        new_df = source_df.select(
            "row_id", "loaded_at", _month().alias("month"), load_name_col.alias("load")
        )
        if previous_runs:
            if not (
                changed_months := _find_changed_months(new_df, previous_runs.values())
            ):
                return
            is_changed = col("month").isin(changed_months)
            registered_df = union_all(
                self.runs.read(run_id).where(is_changed) for run_id in previous_runs
            )
            new_df = new_df.where(is_changed).join(registered_df, "row_id", "left_anti")

        stats = sorted(
            new_df.groupBy("load", "month")
            .agg(*_count_and_checksum(), F.min("loaded_at"), F.max("loaded_at"))
            .collect()
        )
        if previous_runs and not stats:
            return
        timestamps_by_load = defaultdict(list)
        for load, *_, min_ts, max_ts in stats or [
            (_HISTORY_MONTH, datetime.min, datetime.min)
        ]:
            timestamps_by_load[load] += [
                min_ts.isoformat(timespec="microseconds"),
                max_ts.isoformat(timespec="microseconds"),
            ]
        loads = [
            (load, min(timestamps), max(timestamps))
            for load, timestamps in timestamps_by_load.items()
        ]
        monthly_stats = [(row.month, row.rows, row.checksum) for row in stats]
        self.runs.write(
            f"run{len(previous_runs) + 1:06}",
            new_df.drop("loaded_at"),
            "load",
            loads=loads,
            tallies=monthly_stats,
        )


def _find_changed_months(rows: DataFrame, run_records: Iterable[dict]) -> list[str]:
    count_diffs = defaultdict(int)
    checksum_diffs = defaultdict(int)
    negated_stats = (
        (month, -count, checksum)
        for month, count, checksum in rows.groupBy("month")
        .agg(*_count_and_checksum())
        .collect()
    )
    for month, count, checksum in (
        *negated_stats,
        *(stats for record in run_records for stats in record["tallies"]),
    ):
        count_diffs[month] += count
        checksum_diffs[month] ^= checksum
    return [
        month for month in count_diffs if count_diffs[month] or checksum_diffs[month]
    ]
