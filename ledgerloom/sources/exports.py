"""CSV exports of the workbook, delivered as individual files or as an archive table with one row per file."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    lower,
    make_valid_utf8,
    posexplode,
    replace,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import RangePartitionedGroups
from ledgerloom.sources.csv_files import assemble_records
from ledgerloom.sources.csv_text import extract_records
from ledgerloom.sources.storage import exists, list_input_files, stage

ARCHIVE = "sheet_exports.parquet"
EXPORT_SCHEMA = "file_id bigint, sheet string, file_name string, csv_text string, loaded_at timestamp_ntz"

_CSV_READ_OPTIONS = {"pathGlobFilter": "*.[cC][sS][vV]", "recursiveFileLookup": True}

# Maps file name keywords to sheets. The first matching entry takes precedence: 'sales_targets' maps to targets.
_SHEET_BY_KEYWORD = {
    "target": "targets",
    "pricing": "pricing",
    "customer": "customers",
    "sales": "sales",
}

# A file's records are repartitioned in chunks of this size so that large files are parsed in parallel.
_RECORDS_PER_RUN = 1024


class Exports(NamedTuple):
    """Metadata and records of the exported files.

    ``files`` has ``file_id``, ``sheet``, ``file_name`` and ``loaded_at``. ``records`` has ``file_id``,
    ``sheet``, ``record_no`` (0 for the header) and ``record_text``.
    """

    files: DataFrame
    records: DataFrame


def find_archive(spark: SparkSession, export_dir: str) -> str | None:
    """Return the path of the directory's archive table, or None if it does not exist."""
    path = f"{export_dir}/{ARCHIVE}"
    return path if exists(spark, path) else None


def read_exports(
    spark: SparkSession, export_dir: str, sheet: str | None = None
) -> Exports:
    """Read the exports in a directory, optionally filtered to one sheet.

    The directory contains either the archive table ``sheet_exports.parquet`` or CSV files at any depth.
    Individual files are numbered in ``path`` order, and their sheet is inferred from the file name.
    """
    sheet_filter = col("sheet") == sheet if sheet else lit(True)
    if archive := find_archive(spark, export_dir):
        exports = spark.read.schema(EXPORT_SCHEMA).parquet(archive).where(sheet_filter)
        return Exports(exports.drop("csv_text"), split_records(exports))

    all_files = list_exports(spark, export_dir)
    numbered_files = stage(
        RangePartitionedGroups.of(all_files, [], ["path"])
        .with_running_sums(number=lit(1))
        .rows
    )
    if numbered_files.isEmpty():
        raise FileNotFoundError(f"{export_dir} holds neither {ARCHIVE} nor CSV files")
    files = numbered_files.where(sheet_filter).withColumn("file_id", col("number"))
    records = assemble_records(
        read_export_lines(spark.read, export_dir).where(sheet_filter)
    )
    return Exports(
        files.select("file_id", "sheet", "file_name", "path", "loaded_at"),
        lookup_join(records, files.select("path", "file_id", "sheet"), "path").drop(
            "path"
        ),
    )


def split_records(exports: DataFrame) -> DataFrame:
    """Explode rows that each contain a whole file into the ``records`` of :class:`Exports`."""
    return (
        exports.select(
            "file_id",
            "sheet",
            posexplode(extract_records("csv_text")).alias("record_no", "record_text"),
        )
        .repartition("file_id", floor(col("record_no") / _RECORDS_PER_RUN))
        .withColumn("record_no", col("record_no").cast("bigint"))
    )


def read_export_lines(
    reader: DataFrameReader | DataStreamReader, export_dir: str
) -> DataFrame:
    """Read CSV files recursively, returning each ``line`` with its ``block`` offset and file metadata."""
    scan = reader.text(str(export_dir), lineSep="\n", **_CSV_READ_OPTIONS)
    line = make_valid_utf8("value").alias("line")
    block = col("_metadata.file_block_start").alias("block")
    return with_file_columns(scan.select(*_file_metadata_columns(), block, line))


def list_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """List CSV files recursively. Spark does not scan zero-byte files, so their ``loaded_at`` is null."""
    scan = spark.read.format("binaryFile").load(str(export_dir), **_CSV_READ_OPTIONS)
    paths = list_input_files(scan).select(_normalise_path("uri"))
    return with_file_columns(
        paths.join(scan.select(*_file_metadata_columns()), "path", "left").fillna(
            0, ["bytes"]
        )
    )


def with_file_columns(df: DataFrame) -> DataFrame:
    """Add the columns derived from ``path``: ``file_name``, ``sheet`` and ``file_id`` (a hash of the path)."""
    file_name = substring_index("path", "/", -1)
    matches = [
        when(lower(file_name).contains(keyword), sheet)
        for keyword, sheet in _SHEET_BY_KEYWORD.items()
    ]
    sheet = coalesce(*matches, lit("unknown"))
    return df.withColumns(
        {"file_id": xxhash64("path"), "sheet": sheet, "file_name": file_name}
    )


def _file_metadata_columns() -> tuple[Column, ...]:
    return (
        _normalise_path("_metadata.file_path"),
        col("_metadata.file_size").alias("bytes"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("loaded_at"),
    )


def _normalise_path(uri_col: str) -> Column:
    """Normalise and percent-decode a file URI. Plus signs are preserved rather than decoded as spaces."""
    normalised_uri = replace(uri_col, lit(":///"), lit(":/"))
    return url_decode(replace(normalised_uri, lit("+"), lit("%2B"))).alias("path")
