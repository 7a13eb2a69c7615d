"""Row-level change log between two published refreshes."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    upper,
    when,
    xxhash64,
)

from ledgerloom.functions.numbers import MONEY_TOTAL
from ledgerloom.operators.joins import KeyFilter, shuffled, union_all
from ledgerloom.plans.refresh import GOLD_STEPS, SILVER_STEPS, Refresh
from ledgerloom.session import run_concurrently
from ledgerloom.sources.storage import stage
from ledgerloom.sources.warehouse import Warehouse


def diff_snapshots(earlier: Warehouse, later: Warehouse) -> DataFrame:
    """Return the rows that differ between two snapshots of the three published tables, with their changed columns."""
    # Per table: the record key and row id that form the join key, and the amount column.
    tables = {
        "gold_fact_sales": (upper("transaction_id"), lit(None), col("net_amount")),
        "gold_sales_vs_target": (col("period"), col("row_id"), col("actual_amount")),
        "gold_compliance_exceptions": (col("source_type"), col("row_id"), lit(None)),
    }
    jobs = [
        partial(_diff_table, earlier.read(table), later.read(table), *columns)
        for table, columns in tables.items()
    ]
    table_diffs = zip(tables, run_concurrently(later.spark, jobs))
    return union_all(
        changes.select(lit(table).alias("table_name"), "*")
        for table, changes in table_diffs
    )


def _row_hash(columns: list[str]) -> Column:
    """Return the first 128 bits of a row's SHA-256. Values are length-prefixed to keep the encoding unambiguous."""
    values = (col(name).cast("string") for name in columns)
    encoded_row = concat_ws(
        ",", *(concat_ws(":", octet_length(value), value) for value in values)
    )
    return unhex(substring(sha2(encoded_row, 256), 1, 32))


def _diff_table(
    earlier: DataFrame, later: DataFrame, key: Column, row_id: Column, amount: Column
) -> DataFrame:
    """Diff two versions of a table, comparing row hashes first so that only changed rows are shuffled in full."""

    def project_versions(payload: Column) -> list[DataFrame]:
        join_key = struct(
            key.alias("record_key"), row_id.cast("bigint").alias("row_id")
        ).alias("pair")
        sides = {"before": earlier, "after": later}
        return [
            df.select(join_key, payload.alias(side), amount.alias(f"amount_{side}"))
            for side, df in sides.items()
        ]

    before, after = col("before"), col("after")
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
        .alias("change_type")
    )
    amounts = [
        col(name).cast(MONEY_TOTAL) for name in ("amount_before", "amount_after")
    ]
    old, new = project_versions(_row_hash(later.columns))
    hash_diff = stage(
        old.join(new, "pair", "full")
        .where(~before.eqNullSafe(after))
        .select("pair", change_type, *amounts)
    )

    is_changed = col("change_type") == "changed"
    old, new = map(
        KeyFilter(hash_diff.where(is_changed), xxhash64("pair")),
        project_versions(struct("*")),
    )
    changed_columns = [
        when(~before[name].eqNullSafe(after[name]), name) for name in later.columns
    ]
    changed_rows = (
        shuffled(old)
        .join(new, "pair")
        .where(~before.eqNullSafe(after))
        .select(
            "pair.*",
            change_type,
            array_compact(array(changed_columns)).alias("changed_columns"),
            *amounts,
        )
    )
    added_or_removed = hash_diff.where(~is_changed).select(
        "pair.*", "change_type", *amounts
    )
    return changed_rows.unionByName(
        added_or_removed.withColumn("changed_columns", array().cast("array<string>"))
    )


def refresh_change_log(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    earlier_at: str | None = "2024-10-01",
) -> DataFrame:
    """Refresh the warehouse and log each published row added, removed or changed since the previous refresh.

    The baseline snapshot is first rebuilt from rows loaded before ``earlier_at``. If ``earlier_at`` is None,
    the latest published snapshot is used instead. In both cases the baseline remains readable.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def publish_snapshot(loaded_before: str | None = None) -> Warehouse:
        refresh = Refresh.from_sheets(data_dir, warehouse, loaded_before=loaded_before)
        refresh.build(*SILVER_STEPS, *GOLD_STEPS)
        refresh.publish()
        return refresh.edition

    earlier = publish_snapshot(earlier_at) if earlier_at else warehouse.published()
    if earlier is None:
        raise ValueError(f"{warehouse.path} has no published refresh to compare with")
    later = publish_snapshot()
    return later.write(
        "refresh_change_log", diff_snapshots(earlier, later), compared_with=earlier.path
    )
