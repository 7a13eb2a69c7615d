"""Streaming updates to each sales rep's monthly actuals and variance against target."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, upper, when
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.numbers import MONEY_TOTAL
from ledgerloom.operators.duplicates import first_copies
from ledgerloom.operators.joins import KeyFilter
from ledgerloom.operators.reshaping import stack_cases
from ledgerloom.plans import gold
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.reps import filter_candidate_reps
from ledgerloom.plans.silver import SALE_RULES
from ledgerloom.sources.merge_table import (
    INSERT,
    UPDATE,
    MergeTable,
    with_change_type,
    upsert_change_type,
)
from ledgerloom.sources.sheets import SALES
from ledgerloom.sources.storage import stage
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.feeds import (
    catch_up,
    landed,
    start_foreach_batch,
    create_stream_writer,
)


def live_sales_vs_target(warehouse: Warehouse) -> MergeTable:
    """Return the sales-vs-target table, which has twelve monthly rows per row of the targets sheet."""
    return MergeTable(warehouse, "live_sales_vs_target", ["row_id", "period"])


def _to_bookings(sales: DataFrame) -> DataFrame:
    """Convert raw sales to candidate bookings with a deduplication ``key``. ``booked`` is null for incomplete sales."""
    booking = when(
        SALE_RULES.has_required_fields(),
        struct("sales_rep", "txn_date", "net_amount_clean"),
    )
    sales_with_id = SALE_RULES.clean(sales).where(col("transaction_id").isNotNull())
    return sales_with_id.select(
        SALE_RULES.key().alias("key"), "row_id", booking.alias("booked")
    )


def _resolve_first_bookings(bookings: DataFrame, held: DataFrame | None) -> DataFrame:
    """Return upserts that keep the lowest ``row_id`` per transaction, each with any stored booking it reverses."""
    deduped = first_copies(bookings, "key", "row_id")
    existing = (
        (deduped.limit(0) if held is None else held)
        .select(*deduped.columns)
        .toDF("key", "held_id", "reversed")
    )
    key_exists = col("held_id").isNotNull()
    upserts = deduped.join(existing, "key", "left").where(
        ~key_exists | (col("row_id") < col("held_id"))
    )
    return with_change_type(upserts, upsert_change_type(key_exists)).drop("held_id")


def _compute_actual_deltas(booking_changes: DataFrame, targets: DataFrame) -> DataFrame:
    """Aggregate bookings and reversals into the net change in actuals per rep and month."""
    signed_amounts = booking_changes.select(
        stack_cases(
            ("direction", "sales_rep", "txn_date", "net_amount"),
            booked=(
                "booked.sales_rep",
                "booked.txn_date",
                col("booked.net_amount_clean"),
            ),
            reversed=(
                "reversed.sales_rep",
                "reversed.txn_date",
                -col("reversed.net_amount_clean"),
            ),
        )
    )
    return gold.aggregate_monthly_actuals(
        signed_amounts, filter_candidate_reps(signed_amounts, targets)
    )


def _compute_variance_changes(
    moved: DataFrame, targets: DataFrame, stored: DataFrame | None
) -> DataFrame:
    """Apply the deltas in ``moved`` and return the changed rep-month rows with their new actuals and variance."""
    if stored is None:
        return with_change_type(
            gold.sales_vs_target(gold.unpivot_targets(targets), moved), INSERT
        )
    updates = (
        gold.with_actuals(
            stored.withColumnRenamed("actual_amount", "actual_before"), moved
        )
        .where(col("actual_amount") != 0)
        .withColumn(
            "actual_amount",
            (col("actual_before") + col("actual_amount")).cast(MONEY_TOTAL),
        )
    )
    return with_change_type(gold.with_variance(updates).select(*stored.columns), UPDATE)


def start_sales_vs_target(
    sales: DataFrame,
    targets: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Update actuals against the typed ``targets`` from a stream of raw sales, without re-aggregating history.

    ``live_deciding_copies`` stores each transaction's current booking so that it can be reversed
    when a duplicate with a lower ``row_id`` arrives.
    """
    bookings_table = MergeTable(warehouse, "live_deciding_copies", ["key"])
    variance_table = live_sales_vs_target(warehouse)

    def process_batch(label: str, batch_df: DataFrame) -> None:
        booking_changes = bookings_table.merge(
            label,
            partial(_resolve_first_bookings, batch_df),
            KeyFilter(batch_df, "key"),
        )
        deltas = stage(_compute_actual_deltas(booking_changes, targets))
        rep_filter = KeyFilter(
            deltas.withColumnRenamed("sales_rep_clean", "sales_rep"), upper("sales_rep")
        )
        variance_table.merge(
            label, partial(_compute_variance_changes, deltas, targets), rep_filter
        )

    return start_foreach_batch(
        create_stream_writer(
            _to_bookings(sales), warehouse, "sales_vs_target", interval
        ),
        process_batch,
    )


def stream_sales_vs_target(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update each rep's monthly actuals and variance from incoming sales, and return the sales-vs-target table."""
    layers = Layers.open(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    start_query = partial(start_sales_vs_target, targets=layers.silver_targets)
    catch_up("sales_vs_target", start_query, landed(spark, data_dir, SALES), warehouse)
    return live_sales_vs_target(warehouse).read()
