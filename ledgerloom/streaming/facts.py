"""Streaming updates to the sales fact table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, upper
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.incremental.customers import backfill_customer_details
from ledgerloom.incremental.sales import MergedSales
from ledgerloom.operators.joins import KeyFilter, union_all
from ledgerloom.plans.gold import CUSTOMER_DETAILS, fact_sales, find_hot_customer_keys
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import is_valid
from ledgerloom.sources.loads import content_label
from ledgerloom.sources.merge_table import (
    CHANGE_COLUMN,
    DELETE,
    UPDATE,
    MergeTable,
    with_change_type,
)
from ledgerloom.sources.sheets import SALES
from ledgerloom.sources.storage import kept_on_disk
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.feeds import (
    catch_up,
    landed,
    start_foreach_batch,
    create_stream_writer,
)

_CUSTOMERS_TABLE = "live_fact_customers"


def live_facts(warehouse: Warehouse) -> MergeTable:
    """Return the live fact table, keyed by the ``row_id`` of the source sale."""
    return MergeTable(warehouse, "live_fact_sales", ["row_id"])


def start_fact_sales(
    sales: DataFrame,
    valid_customers: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge a stream of raw sales into the clean, reject and fact tables.

    A late-arriving duplicate with a lower ``row_id`` supersedes the stored record, whose fact row is deleted.
    """
    silver = MergedSales(warehouse, "live_sales")
    facts = live_facts(warehouse)

    def process_batch(label: str, batch_df: DataFrame) -> None:
        changes = silver.apply(label, batch_df)
        valid_sales = changes.where(is_valid())
        deletes = with_change_type(
            changes.where(col(CHANGE_COLUMN) == UPDATE).select("row_id"), DELETE
        )
        with kept_on_disk(valid_sales.select("customer_id")) as customer_ids:
            customers = KeyFilter(customer_ids, upper("customer_id"))(valid_customers)
            inserts = fact_sales(
                valid_sales,
                customers,
                find_hot_customer_keys(customer_ids),
                "row_id",
                CHANGE_COLUMN,
            )
            facts.merge(label, lambda _: union_all([inserts, deletes]))

    return start_foreach_batch(
        create_stream_writer(sales.drop("remarks"), warehouse, "fact_sales", interval),
        process_batch,
    )


def _sync_customers(layers: Layers, warehouse: Warehouse) -> DataFrame:
    """Return the valid-customer lookup table. If the master changed, backfill the facts, then rewrite the lookup."""
    customer_master = layers.cleaned_customers
    facts = live_facts(warehouse)
    label = f"master_{content_label(customer_master)}"
    if warehouse.record(_CUSTOMERS_TABLE).get("label") == label:
        return warehouse.read(_CUSTOMERS_TABLE)
    if facts.labels():
        backfill_customer_details(facts, label, customer_master, customer_master)
    return warehouse.write(
        _CUSTOMERS_TABLE,
        layers.valid_customers.select("customer_id", *CUSTOMER_DETAILS),
        label=label,
    )


def stream_fact_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean, deduplicate and enrich incoming sales, and return the updated fact table.

    The customer master is static during a run. Records added since the last run are first backfilled into the facts.
    """
    layers = Layers.open(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    start_query = partial(
        start_fact_sales, valid_customers=_sync_customers(layers, warehouse)
    )
    catch_up("fact_sales", start_query, landed(spark, data_dir, SALES), warehouse)
    return live_facts(warehouse).read().drop("row_id")
