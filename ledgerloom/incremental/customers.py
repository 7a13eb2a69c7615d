"""Customer master upserts and fact backfills for late-arriving customer records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, struct

from ledgerloom.controls.checks import require_equal
from ledgerloom.operators.joins import KeyFilter, salted_lookup_join, union_all
from ledgerloom.plans.gold import CUSTOMER_DETAILS, fact_sales, find_hot_customer_keys
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import CUSTOMER_RULES, customer_key
from ledgerloom.session import run_concurrently
from ledgerloom.sources.loads import LoadRegistry, arrived_before, content_label
from ledgerloom.sources.merge_table import (
    DELETE,
    INSERT,
    UPDATE,
    MergeTable,
    with_change_type,
    upsert_change_type,
)
from ledgerloom.sources.sheets import CUSTOMERS, SALES
from ledgerloom.sources.storage import stage
from ledgerloom.sources.warehouse import Warehouse

_REVIEWED_COLUMNS = (
    "customer_name",
    "risk_rating",
    "kyc_status_clean",
    "credit_limit",
    "outstanding",
)


class CurrentCustomers:
    """Maintains ``current_customers``, which holds the latest complete record per customer (SCD Type 1).

    Unlike silver, which keeps a customer's first record, this treats a later record as a review that
    replaces the earlier one in full. Records missing an ID or name go to ``current_customers_quarantine``.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = MergeTable(warehouse, "current_customers", ["customer_key"])
        self.quarantine = MergeTable(
            warehouse, "current_customers_quarantine", ["row_id"]
        )

    def apply(self, label: str, raw: DataFrame) -> None:
        """Idempotently merge a load of new raw rows. Loads may arrive out of order."""
        cleaned = CUSTOMER_RULES.clean(raw, "loaded_at")
        rejects = cleaned.where(~CUSTOMER_RULES.is_complete()).withColumn(
            "reasons", CUSTOMER_RULES.missing_fields()
        )
        usable = cleaned.where(CUSTOMER_RULES.is_complete()).withColumn(
            "customer_key", customer_key()
        )
        self.table.merge(
            label, partial(_build_upserts, usable), KeyFilter(usable, "customer_key")
        )
        self.quarantine.append(label, rejects)


def _build_upserts(usable: DataFrame, stored: DataFrame | None) -> DataFrame:
    records = usable.select(
        "customer_key",
        "row_id",
        "loaded_at",
        *_REVIEWED_COLUMNS,
        col("loaded_at").alias("first_loaded_at"),
        lit(1).alias("records_seen"),
        lit(False).alias("is_stored"),
    )
    if stored is not None:
        existing = stored.join(
            records.select("customer_key").distinct(), "customer_key", "left_semi"
        )
        records = records.unionByName(existing.withColumn("is_stored", lit(True)))
    merged = records.groupBy("customer_key").agg(
        max_by(
            struct("row_id", "loaded_at", *_REVIEWED_COLUMNS),
            struct("loaded_at", "row_id"),
        ).alias("latest"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.sum("records_seen").alias("records_seen"),
        bool_or("is_stored").alias("is_stored"),
    )
    upserts = merged.select(
        "customer_key", "latest.*", "first_loaded_at", "records_seen", "is_stored"
    )
    return with_change_type(upserts, upsert_change_type(col("is_stored"))).drop(
        "is_stored"
    )


def customer_master_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the customer master in yearly loads, keeping the latest record for each customer.

    A rerun processes only rows not yet merged, regardless of arrival time. The last load is
    replayed to simulate a scheduler retry, which is a no-op.
    """
    raw = Layers.open(spark, data_dir).raw(CUSTOMERS)
    warehouse = Warehouse(spark, warehouse_dir)
    customers = CurrentCustomers(warehouse)
    loads = LoadRegistry(warehouse, customers.table.name).pending(
        raw, customers.quarantine.labels(), "year"
    )
    for load in [*loads, loads[-1]]:
        customers.apply(*load)
    return customers.table.read()


def backfill_customer_details(
    facts: MergeTable, label: str, master: DataFrame, late: DataFrame
) -> None:
    """Backfill stored facts for the customers in ``late``, the late-arriving subset of the cleaned ``master``.

    Only facts whose customer details change are written. A late record can also null out the details
    if it turns out to be the customer's first record and is incomplete.
    """
    late_keys = late.select(CUSTOMER_RULES.key().alias("customer_key")).distinct()
    valid_customers = CUSTOMER_RULES.valid(master).select(
        customer_key(), *CUSTOMER_DETAILS
    )

    def build_updates(stored: DataFrame) -> DataFrame:
        details = late_keys.join(valid_customers, "customer_key", "left")
        current = stage(
            details.select("customer_key", struct(*CUSTOMER_DETAILS).alias("current"))
        )
        affected = KeyFilter(current, col("customer_key"))(
            stored.withColumn("customer_key", customer_key())
        )
        updates = (
            salted_lookup_join(
                affected,
                current,
                "customer_key",
                find_hot_customer_keys(affected),
                spread_by="transaction_id",
            )
            .where(struct(*CUSTOMER_DETAILS) != col("current"))
            .withColumns({name: col("current")[name] for name in CUSTOMER_DETAILS})
        )
        return with_change_type(updates.select(*stored.columns), UPDATE)

    facts_before = facts.read()
    facts.merge(label, build_updates)
    counts = run_concurrently(
        master.sparkSession, [facts_before.count, facts.read().count]
    )
    require_equal("fact rows before and after the backfill", *counts)


def _build_fact_changes(first_facts: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Build upserts for facts that are new or differ from their pre-backfill state, and deletes for invalid ones."""
    if stored is None:
        return with_change_type(first_facts, INSERT)
    pre_backfill = stored.withColumns(
        {name: col("first_details")[name] for name in CUSTOMER_DETAILS}
    )
    deletes = stored.select("transaction_id").join(
        first_facts, "transaction_id", "left_anti"
    )
    return union_all(
        [
            with_change_type(first_facts.subtract(pre_backfill), UPDATE),
            with_change_type(deletes, DELETE),
        ]
    )


def fact_late_customer_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    late_from: str = "2024-10-01",
) -> DataFrame:
    """Write facts using customer records loaded before ``late_from``, then backfill from the late-arriving records.

    Each step's load label is derived from its input rows, so a rerun repeats a step only if rows were added.
    """
    layers = Layers.open(spark, data_dir)
    details = struct(*CUSTOMER_DETAILS)
    master = layers.customers_with("loaded_at")
    on_time = master.where(arrived_before(late_from))
    late = master.where(~arrived_before(late_from))
    labels = run_concurrently(
        spark, [partial(content_label, df) for df in (layers.raw(SALES), on_time, late)]
    )

    facts = MergeTable(
        Warehouse(spark, warehouse_dir), "backfilled_facts", ["transaction_id"]
    )
    hot_keys = find_hot_customer_keys(layers.cleaned_sales)
    first_facts = fact_sales(
        layers.valid_sales, CUSTOMER_RULES.valid(on_time), hot_keys
    ).withColumn("first_details", details)
    facts.merge(
        "_".join(["facts", *labels[:2]]), partial(_build_fact_changes, first_facts)
    )
    backfill_customer_details(facts, "_".join(["details", *labels]), master, late)
    return (
        facts.read()
        .withColumn("was_backfilled", details != col("first_details"))
        .drop("first_details")
    )
