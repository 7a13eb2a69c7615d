"""Streaming ingestion of CSV exports into the bronze layer."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    sha2,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.aggregates import or_zero
from ledgerloom.operators.joins import KeyFilter, lookup_join
from ledgerloom.plans.bronze import (
    QUARANTINE_TABLE,
    build_bronze_tables,
    bronze_table,
    count_records_per_file,
)
from ledgerloom.session import run_concurrently
from ledgerloom.sources.csv_files import assemble_records
from ledgerloom.sources.exports import (
    EXPORT_SCHEMA,
    read_export_lines,
    find_archive,
    list_exports,
    split_records,
    with_file_columns,
)
from ledgerloom.sources.merge_table import INSERT, MergeTable, with_change_type
from ledgerloom.sources.sheets import SHEETS
from ledgerloom.sources.storage import stage
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.feeds import (
    catch_up,
    create_stream_reader,
    start_foreach_batch,
    create_stream_writer,
)

_FILE_DEDUP_KEYS = ("sheet", "file_name", "checksum")
_FILE_METADATA_COLUMNS = ("file_id", "sheet", "file_name", "loaded_at", "bytes")


class LiveBronze:
    """Maintains the ``live_``-prefixed bronze and quarantine tables and the ``live_deliveries`` ingestion log.

    Deliveries are deduplicated by sheet, file name and checksum, and only the first is ingested. A standalone
    file may be too large to hash in one piece, so its checksum combines its size with per-record hashes.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.deliveries = MergeTable(warehouse, "live_deliveries", ["file_id"])
        self.tables = {
            name: MergeTable(warehouse, f"live_{name}", ["file_id", "record_no"])
            for name in (*map(bronze_table, SHEETS), QUARANTINE_TABLE)
        }

    def apply_archived(self, label: str, exports: DataFrame) -> None:
        """Ingest a batch of archive rows, each containing a whole file."""
        arrived = exports.withColumn("checksum", sha2("csv_text", 256)).drop("csv_text")
        self._apply(
            label,
            arrived,
            lambda new_ids: split_records(
                exports.join(new_ids, "file_id", "left_semi")
            ),
        )

    def apply_loose(self, label: str, lines: DataFrame) -> None:
        """Ingest a batch of lines read from standalone CSV files."""
        self._apply_records(
            label, lines.select(*_FILE_METADATA_COLUMNS).distinct(), lines
        )

    def log_empty(self, export_dir: str) -> None:
        """Log any zero-byte files not yet in the log. They have no lines, so they never appear in the stream."""
        spark = self.deliveries.spark
        batch_count = len(self.deliveries.labels())
        empty_files = stage(
            list_exports(spark, export_dir)
            .where(col("bytes") == 0)
            .select(*_FILE_METADATA_COLUMNS)
        )
        if batch_count:
            empty_files = empty_files.join(
                self.deliveries.read(KeyFilter(empty_files, "file_id")),
                "file_id",
                "left_anti",
            )
        if not batch_count or not empty_files.isEmpty():
            self._apply_records(
                f"empty_files_{batch_count}",
                empty_files,
                read_export_lines(spark.read, export_dir).limit(0),
            )

    def _apply_records(self, label: str, files: DataFrame, lines: DataFrame) -> None:
        records = with_file_columns(assemble_records(lines))
        hash_parts = (
            bit_xor(xxhash64(lit(seed), "record_no", "record_text")) for seed in (0, 1)
        )
        file_hashes = records.groupBy("file_id").agg(
            concat_ws(":", *hash_parts).alias("content")
        )
        arrived = files.join(file_hashes, "file_id", "left").withColumn(
            "checksum", concat_ws(":", "bytes", "content")
        )
        self._apply(
            label,
            arrived.drop("bytes", "content"),
            lambda new_ids: lookup_join(records, new_ids, "file_id", how="semi"),
        )

    def _apply(
        self,
        label: str,
        arrived: DataFrame,
        get_records: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Log the deliveries, then append the records of the files flagged as new."""
        logged = self.deliveries.merge(
            label, partial(_build_log_entries, arrived), KeyFilter(arrived, "checksum")
        )
        bronze_dfs = build_bronze_tables(
            get_records(logged.where("is_new").select("file_id"))
        )
        append_tasks = [
            partial(table.append, label, bronze_dfs[name])
            for name, table in self.tables.items()
        ]
        run_concurrently(arrived.sparkSession, append_tasks)

    def summary(self) -> DataFrame:
        """Count deliveries, distinct files, and landed and quarantined records per sheet and file name."""
        record_counts = count_records_per_file(
            {name: table.read() for name, table in self.tables.items()}
        )
        return (
            self.deliveries.read()
            .join(record_counts, "file_id", "left")
            .groupBy("sheet", "file_name")
            .agg(
                count("*").alias("deliveries"),
                count_if("is_new").alias("files"),
                or_zero(F.sum("landed")).alias("landed"),
                or_zero(F.sum("quarantined")).alias("quarantined"),
            )
        )


def _build_log_entries(arrived: DataFrame, logged: DataFrame | None) -> DataFrame:
    new_files = arrived.groupBy(*_FILE_DEDUP_KEYS).agg(
        F.min("file_id").alias("first_id")
    )
    if logged is not None:
        new_files = new_files.join(
            logged.where("is_new"), list(_FILE_DEDUP_KEYS), "left_anti"
        )
    is_new = col("file_id").eqNullSafe(col("first_id")).alias("is_new")
    return with_change_type(
        lookup_join(arrived, new_files, *_FILE_DEDUP_KEYS).select(
            *arrived.columns, is_new
        ),
        INSERT,
    )


def start_export_ingest(
    exports: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Ingest each file in a stream of archive rows exactly once, skipping duplicate deliveries."""
    writer = create_stream_writer(exports, warehouse, "export_ingest", interval)
    return start_foreach_batch(writer, LiveBronze(warehouse).apply_archived)


def start_folder_ingest(
    export_dir: str, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Ingest each CSV file arriving in a directory or its subdirectories exactly once, regardless of size."""
    writer = create_stream_writer(
        read_export_lines(create_stream_reader(warehouse.spark), export_dir),
        warehouse,
        "folder_ingest",
        interval,
    )
    return start_foreach_batch(writer, LiveBronze(warehouse).apply_loose)


def stream_export_ingest(
    spark: SparkSession, export_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest each available CSV export exactly once, and return delivery, file and record counts."""
    warehouse = Warehouse(spark, warehouse_dir)
    if archive := find_archive(spark, export_dir):
        catch_up(
            "export_ingest", start_export_ingest, {archive: EXPORT_SCHEMA}, warehouse
        )
    else:
        start_folder_ingest(export_dir, warehouse).awaitTermination()
        LiveBronze(warehouse).log_empty(export_dir)
    return LiveBronze(warehouse).summary()
