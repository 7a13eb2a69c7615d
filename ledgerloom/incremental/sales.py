"""Incremental merges into the clean sales and reject tables, with duplicate detection across loads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, when

from ledgerloom.functions.aggregates import or_zero
from ledgerloom.operators.duplicates import rank_duplicates
from ledgerloom.operators.joins import KeyFilter, lookup_join, shuffled, union_all
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import SALE_RULES
from ledgerloom.sources.loads import LoadRegistry
from ledgerloom.sources.merge_table import INSERT, UPDATE, MergeTable, with_change_type
from ledgerloom.sources.sheets import SALES
from ledgerloom.sources.storage import (
    kept_on_disk,
    stage,
    stage_with_metrics,
    temporary_stages,
)
from ledgerloom.sources.warehouse import Warehouse

# Broadcast the ranks up to this row count to avoid shuffling the sales rows.
MAX_BROADCAST_RANKS = 250_000


class MergedSales:
    """Maintains the silver tables ``<name>`` and ``<name>_rejects`` across all loads applied so far."""

    def __init__(self, warehouse: Warehouse, name: str = "merged_sales") -> None:
        self.clean = MergeTable(warehouse, name, ["row_id"])
        self.rejects = MergeTable(warehouse, f"{name}_rejects", ["row_id"])

    def apply(self, label: str, raw: DataFrame) -> DataFrame:
        """Idempotently merge a load of new raw rows and return the changes to the clean table.

        Duplicate ranks only increase, so an updated row is always a reject and rejects are never deleted.
        The IDs are persisted separately: ranking scans them repeatedly, and micro-batches lack column pruning.
        """
        with kept_on_disk(raw.select("row_id", SALE_RULES.id_column)) as ids:
            changes = self.clean.merge(
                label,
                partial(_build_changes, self.clean, raw, ids),
                KeyFilter(ids, SALE_RULES.key()),
            )
        self.rejects.merge(label, lambda _: SALE_RULES.rejects(changes))
        return changes


def _recompute_duplicate_ranks(ids: DataFrame, stored: DataFrame) -> DataFrame:
    """Return ``row_id``, ``dup_rank`` and ``was_stored`` for incoming rows and stored duplicates whose rank changes.

    Stored duplicates that precede all incoming rows for their key keep their ranks, so they are only counted.
    """
    incoming, existing = (
        df.select(SALE_RULES.key().alias("key"), "row_id") for df in (ids, stored)
    )
    first_incoming = incoming.groupBy("key").agg(F.min("row_id").alias("first_arrival"))
    rerank_row_id = when(col("row_id") > col("first_arrival"), col("row_id")).alias(
        "row_id"
    )
    existing_counts = (
        lookup_join(existing, first_incoming, "key", how="inner")
        .groupBy("key", rerank_row_id)
        .count()
    )
    combined = union_all([stage(existing_counts), incoming])
    is_unchanged = col("row_id").isNull()

    ranked = rank_duplicates(
        combined.where(~is_unchanged), col("key"), "row_id", "place"
    )
    return lookup_join(
        ranked,
        combined.where(is_unchanged).select("key", col("count").alias("ahead")),
        "key",
    ).select(
        "row_id",
        (col("place") + or_zero("ahead")).alias("dup_rank"),
        col("count").isNotNull().alias("was_stored"),
    )


def _build_changes(
    table: MergeTable, raw: DataFrame, ids: DataFrame, stored: DataFrame | None
) -> DataFrame:
    """Build inserts for the cleaned load and updates for reranked stored rows. Only these rows are read in full."""
    if stored is None:
        return with_change_type(SALE_RULES.silver(raw), INSERT)

    was_stored = col("was_stored")
    ranks, metrics = stage_with_metrics(
        _recompute_duplicate_ranks(ids, stored).where(col("dup_rank") > 1),
        ranks=count("*"),
        moved=count_if(was_stored),
    )
    join_hint = broadcast if metrics["ranks"] <= MAX_BROADCAST_RANKS else shuffled

    cleaned = SALE_RULES.clean(raw)
    new_rows = cleaned.join(
        join_hint(ranks.select("row_id", "dup_rank")), "row_id", "left"
    ).fillna(1, ["dup_rank"])
    changes = with_change_type(SALE_RULES.mark(new_rows), INSERT)
    if not metrics["moved"]:
        return changes
    new_ranks = ranks.where(was_stored).select("row_id", "dup_rank")
    reranked = (
        table.read(KeyFilter(new_ranks, "row_id"))
        .select(*cleaned.columns)
        .join(join_hint(new_ranks), "row_id")
    )
    return changes.unionByName(with_change_type(SALE_RULES.mark(reranked), UPDATE))


def silver_sales_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    history_until: str = "2024-10-01",
) -> DataFrame:
    """Merge sales into the clean and reject tables as one historical load followed by quarterly loads.

    The tables track applied loads, so a rerun processes only rows not yet merged, regardless of
    arrival time. The last load is replayed to simulate a scheduler retry, which is a no-op.
    """
    raw = Layers.open(spark, data_dir).raw(SALES)
    warehouse = Warehouse(spark, warehouse_dir)
    tables = MergedSales(warehouse)
    loads = LoadRegistry(warehouse, tables.clean.name).pending(
        raw, tables.rejects.labels(), "quarter", history_until
    )
    for load in [*loads, loads[-1]]:
        with temporary_stages(spark):
            tables.apply(*load)
    return tables.clean.read()
