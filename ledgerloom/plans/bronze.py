"""Bronze layer: ingest the CSV exports unchanged into all-string tables, preserving the raw data.

Records with the expected field count for their sheet are loaded. Malformed records and records from
unknown sheets are quarantined with their raw text. All keep their file id and record number.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, create_map, lit, try_element_at, when

from ledgerloom.operators.joins import lookup_join, union_all
from ledgerloom.operators.ordered import RangePartitionedGroups
from ledgerloom.session import run_concurrently
from ledgerloom.sources.csv_text import field_count, split_fields
from ledgerloom.sources.exports import Exports, read_exports
from ledgerloom.sources.sheets import CUSTOMERS, SALES, SHEETS, Sheet
from ledgerloom.sources.storage import stage
from ledgerloom.sources.warehouse import Warehouse

QUARANTINE_TABLE = "bronze_quarantine"
FILES_TABLE = "bronze_files"

_QUARANTINE_COLUMNS = (
    "file_id",
    "sheet",
    "record_no",
    "record_text",
    "fields_found",
    "fields_expected",
)


def bronze_table(sheet: Sheet) -> str:
    """Return the name of a sheet's bronze table."""
    return f"bronze_{sheet.name}"


def with_field_counts(records: DataFrame) -> DataFrame:
    """Add ``fields_found`` and ``fields_expected``. The latter is null for an unknown sheet."""
    expected_counts = create_map(
        *(lit(item) for sheet in SHEETS for item in (sheet.name, len(sheet.fields)))
    )
    actual_count = field_count("record_text")
    return records.withColumns(
        {
            "fields_found": actual_count,
            "fields_expected": try_element_at(expected_counts, "sheet"),
        }
    )


def build_bronze_tables(
    records: DataFrame, sheets: Sequence[Sheet] = SHEETS
) -> dict[str, DataFrame]:
    """Build each sheet's bronze table and the quarantine table, keyed by table name.

    Files are split into records once, then staged partitioned by destination so each table reads only its partition.
    """
    with_counts = with_field_counts(records.where(col("record_no") > 0)).select(
        *_QUARANTINE_COLUMNS
    )
    is_valid = col("fields_found") == col("fields_expected")
    routed = stage(
        with_counts.withColumn(
            "to", when(is_valid, col("sheet")).otherwise(QUARANTINE_TABLE)
        ),
        partition_by="to",
    )
    tables = {QUARANTINE_TABLE: routed.where(col("to") == QUARANTINE_TABLE).drop("to")}
    for sheet in sheets:
        sheet_records = routed.where(col("to") == sheet.name)
        tables[bronze_table(sheet)] = split_fields(
            sheet_records, sheet.text_schema, keep=("file_id", "record_no")
        )
    return tables


def ingest_workbook(exports: Exports, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite the four bronze tables, the quarantine table and the file manifest, and return them by name."""
    tables = build_bronze_tables(exports.records)
    written = run_concurrently(
        warehouse.spark,
        [partial(warehouse.write, table, rows) for table, rows in tables.items()],
    )
    stored_tables = dict(zip(tables, written))
    return stored_tables | {
        FILES_TABLE: warehouse.write(
            FILES_TABLE, _build_file_manifest(exports.files, stored_tables)
        )
    }


def ingest_sheet(export_dir: str, sheet: Sheet, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return one sheet's bronze table. Malformed records go to a per-sheet quarantine table."""
    table = bronze_table(sheet)
    tables = build_bronze_tables(
        read_exports(warehouse.spark, export_dir, sheet.name).records, [sheet]
    )
    write_bronze = partial(warehouse.write, table, tables[table])
    write_quarantine = partial(
        warehouse.write, f"{table}_quarantine", tables[QUARANTINE_TABLE]
    )
    return run_concurrently(warehouse.spark, [write_bronze, write_quarantine])[0]


def _build_file_manifest(files: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Add per-file counts: ``landed``, ``quarantined``, total ``records``, and ``earlier_records`` in lower file ids."""
    manifest = files.join(count_records_per_file(tables), "file_id", "left").fillna(
        0, ["landed", "quarantined"]
    )
    manifest = manifest.withColumn("records", col("landed") + col("quarantined"))
    cumulative = (
        RangePartitionedGroups.of(manifest, [], ["file_id"])
        .with_running_sums(up_to=col("records"))
        .rows
    )
    return cumulative.select(
        *manifest.columns, (col("up_to") - col("records")).alias("earlier_records")
    )


def read_bronze_sheet(warehouse: Warehouse, sheet: Sheet) -> DataFrame:
    """Read a bronze table in its sheet's schema. ``row_id`` numbers all records by file id, then record number."""
    files = warehouse.read(FILES_TABLE).select(
        "file_id", "earlier_records", "loaded_at"
    )
    rows = lookup_join(warehouse.read(bronze_table(sheet)), files, "file_id")
    return rows.withColumn("row_id", col("earlier_records") + col("record_no")).select(
        *sheet.schema.names
    )


def count_records_per_file(tables: dict[str, DataFrame]) -> DataFrame:
    """Count ``landed`` and ``quarantined`` records per ``file_id`` in the stored tables, omitting empty files."""
    landed = (
        tables[bronze_table(sheet)].select("file_id", lit(True).alias("is_landed"))
        for sheet in SHEETS
    )
    records = union_all(
        [
            *landed,
            tables[QUARANTINE_TABLE].select("file_id", lit(False).alias("is_landed")),
        ]
    )
    return records.groupBy("file_id").agg(
        count_if("is_landed").alias("landed"),
        count_if(~col("is_landed")).alias("quarantined"),
    )


def bronze_workbook_load(
    spark: SparkSession, export_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the exports of all four sheets and return the record counts for each file."""
    tables = ingest_workbook(
        read_exports(spark, export_dir), Warehouse(spark, warehouse_dir)
    )
    return tables[FILES_TABLE].select(
        "file_id", "sheet", "records", "landed", "quarantined"
    )


def bronze_sales_load(
    spark: SparkSession, export_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the sales sheet exports into a table of 20 string columns."""
    return ingest_sheet(export_dir, SALES, Warehouse(spark, warehouse_dir))


def bronze_customers_load(
    spark: SparkSession, export_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the customer master exports, including multi-line addresses, into a table of 16 string columns."""
    return ingest_sheet(export_dir, CUSTOMERS, Warehouse(spark, warehouse_dir))
