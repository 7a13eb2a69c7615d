"""Stream monitoring: tax exceptions, data quality metrics, and sales with no customer master record."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    make_dt_interval,
    to_date,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.identifiers import has_tax_exception
from ledgerloom.functions.text import match_key
from ledgerloom.operators.joins import KeyFilter, lookup_join, union_all
from ledgerloom.plans.gold import compliance_exceptions
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import CUSTOMER_RULES, SALE_RULES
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
from ledgerloom.streaming.feeds import (
    catch_up,
    landed,
    start_foreach_batch,
    create_stream_writer,
)

LIVE_EXCEPTIONS = "live_compliance_exceptions"
WINDOW_DAYS = 7
LATE_AFTER_DAYS = 7
GRACE_DAYS = 7


def start_compliance_exceptions(
    sales: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append rows with invalid tax IDs to the exceptions table. Spark's file sink commits each batch exactly once."""
    exceptions = compliance_exceptions(
        SALE_RULES.clean(sales), CUSTOMER_RULES.clean(customers)
    )
    writer = create_stream_writer(
        exceptions, warehouse, "compliance_exceptions", interval
    )
    return writer.format("parquet").start(warehouse.location(LIVE_EXCEPTIONS))


def stream_compliance_exceptions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Detect invalid tax IDs in incoming sales and customer records, and return the stored exceptions."""
    layers = Layers.open(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    source_schemas = landed(spark, data_dir, SALES, CUSTOMERS)
    catch_up(
        "compliance_exceptions", start_compliance_exceptions, source_schemas, warehouse
    )
    return spark.read.schema(layers.gold_compliance_exceptions.schema).parquet(
        warehouse.location(LIVE_EXCEPTIONS)
    )


def live_load_quality(warehouse: Warehouse) -> MergeTable:
    """Return the data quality metrics table, keyed by window start and region."""
    return MergeTable(warehouse, "live_load_quality", ["window_start", "region"])


def start_load_quality(
    sales: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Count rows and quality issues per region in one-week ingestion-time windows that slide daily at midnight.

    The state is one row per day and region, so this query is best run in a session with few shuffle partitions.
    """
    counts = (
        SALE_RULES.clean(sales, "loaded_at")
        .groupBy(
            window("loaded_at", f"{WINDOW_DAYS} days", "1 day"),
            col("region_clean").alias("region"),
        )
        .agg(
            count("*").alias("row_count"),
            count_if(~SALE_RULES.is_complete()).alias("incomplete_rows"),
            count_if(col("txn_date").isNull()).alias("undated_rows"),
            count_if(has_tax_exception()).alias("exception_rows"),
            count_if(
                datediff(to_date("loaded_at"), "txn_date") > LATE_AFTER_DAYS
            ).alias("late_rows"),
        )
    )
    metrics = counts.select(
        to_date("window.start").alias("window_start"), *counts.drop("window").columns
    )
    writer = create_stream_writer(
        metrics, warehouse, "load_quality", interval
    ).outputMode("update")
    table = live_load_quality(warehouse)

    def process_batch(label: str, batch_df: DataFrame) -> None:
        if table.has_merged(label):
            # A retried batch must still be consumed, or its state would not be committed.
            batch_df.write.format("noop").mode("append").save()
        table.merge(label, lambda _: with_change_type(batch_df.repartition(1), UPDATE))

    return start_foreach_batch(writer, process_batch)


def stream_load_quality(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Monitor sales row counts and data quality per region over a sliding week, and return the stored metrics."""
    warehouse = Warehouse(spark, warehouse_dir)
    catch_up(
        "load_quality", start_load_quality, landed(spark, data_dir, SALES), warehouse
    )
    return live_load_quality(warehouse).read()


def live_unmastered_sales(warehouse: Warehouse) -> MergeTable:
    """Return the alerts table. An alert whose ``deadline`` has not passed may still be retracted."""
    return MergeTable(warehouse, "live_unmastered_sales", ["row_id"])


def _find_earliest_record_updates(
    records: DataFrame, known: DataFrame | None
) -> DataFrame:
    """Return ``mastered_at`` upserts for new customers and those with a record earlier than the stored one."""
    first_seen = records.groupBy("customer_key").agg(
        F.min("loaded_at").alias("mastered_at")
    )
    if known is None:
        return with_change_type(first_seen, INSERT)
    is_known = col("known_at").isNotNull()
    upserts = first_seen.join(
        known.toDF("customer_key", "known_at"), "customer_key", "left"
    ).where(~is_known | (col("mastered_at") < col("known_at")))
    return with_change_type(upserts, upsert_change_type(is_known)).drop("known_at")


def _compute_alert_changes(
    sales: DataFrame, known: DataFrame, newly_known: DataFrame, alerts: DataFrame | None
) -> DataFrame:
    """Return inserts for sales with no master record by their deadline, and deletes for newly resolved alerts."""
    is_mastered_in_time = coalesce(col("mastered_at") <= col("deadline"), lit(False))
    deadline = col("loaded_at") + make_dt_interval(lit(GRACE_DAYS))
    candidates = sales.select("row_id", "customer_key", deadline.alias("deadline"))
    inserts = with_change_type(
        lookup_join(candidates, known, "customer_key")
        .where(~is_mastered_in_time)
        .select(*candidates.columns),
        INSERT,
    )
    if alerts is None:
        return inserts
    resolved = (
        lookup_join(alerts, newly_known, "customer_key", how="inner")
        .where(is_mastered_in_time)
        .select("row_id")
    )
    return union_all([inserts, with_change_type(resolved, DELETE)])


def start_unmastered_sales(
    sales: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Alert on sales whose customer has no master record, valid or not, within a week of the sale's arrival.

    A master record of any age can match a sale, so a stream-stream join could never evict state.
    Instead, the job stores one timestamp per customer: the ingestion time of their earliest record.
    """
    events = union_all(
        df.select(
            "row_id",
            match_key("customer_id").alias("customer_key"),
            "loaded_at",
            lit(name).alias("feed"),
        )
        for name, df in {SALES.name: sales, CUSTOMERS.name: customers}.items()
    ).where(col("customer_key").isNotNull())
    first_seen_table = MergeTable(warehouse, "live_mastered_at", ["customer_key"])
    alerts = live_unmastered_sales(warehouse)

    def process_batch(label: str, batch_df: DataFrame) -> None:
        batch_sales, batch_customers = (
            batch_df.where(col("feed") == sheet.name) for sheet in (SALES, CUSTOMERS)
        )
        newly_known = first_seen_table.merge(
            label,
            partial(_find_earliest_record_updates, batch_customers),
            KeyFilter(batch_customers, "customer_key"),
        )
        customer_filter = KeyFilter(
            stage(batch_sales.select("customer_key").distinct()), "customer_key"
        )
        compute_changes = partial(
            _compute_alert_changes,
            batch_sales,
            first_seen_table.read(customer_filter),
            newly_known,
        )
        alerts.merge(label, compute_changes, KeyFilter(newly_known, "customer_key"))

    return start_foreach_batch(
        create_stream_writer(events, warehouse, "unmastered_sales", interval),
        process_batch,
    )


def stream_unmastered_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match the sales and customer streams, and return the sales with no master record within a week of arrival."""
    warehouse = Warehouse(spark, warehouse_dir)
    catch_up(
        "unmastered_sales",
        start_unmastered_sales,
        landed(spark, data_dir, SALES, CUSTOMERS),
        warehouse,
    )
    return live_unmastered_sales(warehouse).read()
