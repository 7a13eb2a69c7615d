"""Tests for bronze CSV ingestion, using Python's CSV reader as the reference. The malformed files are synthetic."""

import random

import pytest

from ledgerloom.plans import bronze
from ledgerloom.sources.exports import read_exports
from ledgerloom.sources.sheets import CUSTOMERS, PRICING, SALES, SHEETS
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.ingest import LiveBronze, stream_export_ingest
from tests.comparing import (
    read_archived_files,
    assert_same_rows,
    parse_csv_records,
    expected_bronze_rows,
)
from tests.made_up import to_csv, write_exports, write_loose_files
from tests.settings import setting

FIELD_COUNTS = {sheet.name: len(sheet.fields) for sheet in SHEETS}
HEADER = ",".join(PRICING.fields)


def make_edge_case_files() -> list[tuple[str, str, str]]:
    rng = random.Random(0)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\n\n",
        " ",
        "\t",
        "\\",
        "#",
        "₹",
        "\0",
        "\uffff",
        "\ufffe1",
        "null",
    ]
    records = [
        {
            field: "".join(rng.choices(fragments, k=rng.randrange(5)))
            for field in PRICING.fields
        }
        for _ in range(400)
    ]
    texts = [
        to_csv(PRICING, [*records, {"product_name": "long\n" * 3000}]),
        "",
        HEADER,
        f'\ufeff"a\nb",{HEADER}\r\n\r\n,,,,,,\r\n"",x,"", ,007,\\,"a""b"\nshort\n1,2,3,4,5,6,7,8\n \n1,2,3,4,5,6,7',
        f"\ufeff\n\n{HEADER}\n#1,2,3,4,5,6,\n",
        f'{HEADER}\n5" disk,2,3,4,5,6,7\nnext,2,3,4,5,6,7\n',
    ]
    files = [
        ("pricing", f"{index} pricing.csv", text) for index, text in enumerate(texts)
    ]
    return [*files, ("unknown", "notes.csv", "note\n1,2,3,4,5,6,7\n")]


def assert_ingested(spark, export_dir, warehouse_dir, files):
    """Ingest ``export_dir`` and check every output table against ``files``, given as (file ID, sheet, text) tuples."""
    summary_df = bronze.bronze_workbook_load(spark, str(export_dir), str(warehouse_dir))
    warehouse = Warehouse(spark, warehouse_dir)
    expected = []
    quarantined = []
    for file_id, sheet, text in files:
        records = parse_csv_records(text)
        malformed = [
            (file_id, record_no)
            for record_no, fields in records
            if len(fields) != FIELD_COUNTS.get(sheet)
        ]
        expected.append(
            (
                file_id,
                sheet,
                len(records),
                len(records) - len(malformed),
                len(malformed),
            )
        )
        quarantined += malformed
    assert_same_rows(summary_df.collect(), expected)
    assert_same_rows(
        warehouse.read(bronze.QUARANTINE_TABLE)
        .select("file_id", "record_no")
        .collect(),
        quarantined,
    )
    for sheet in SHEETS:
        assert_same_rows(
            warehouse.read(bronze.bronze_table(sheet)).collect(),
            expected_bronze_rows(files, sheet),
        )


def assign_file_ids(files):
    return [
        (file_id, sheet, text)
        for file_id, (sheet, _, text) in enumerate(files, start=1)
    ]


def test_ingests_sample_exports_unchanged(spark, sample_dir, tmp_path):
    assert_ingested(spark, sample_dir, tmp_path, read_archived_files(sample_dir))


def test_ingests_edge_case_archive_unchanged(spark, tmp_path):
    files = make_edge_case_files()
    assert_ingested(
        spark,
        write_exports(tmp_path / "in", files),
        tmp_path / "out",
        assign_file_ids(files),
    )


def test_empty_archive_creates_empty_tables(spark, empty_dir, tmp_path):
    assert_ingested(spark, empty_dir, tmp_path, [])


@pytest.mark.parametrize("block_bytes", [1500, 2**27])
def test_csv_ingestion_is_independent_of_split_size(spark, tmp_path, block_bytes):
    files = make_edge_case_files()
    export_dir = write_loose_files(tmp_path / "in", files)
    with setting(spark, "spark.sql.files.maxPartitionBytes", block_bytes):
        assert_ingested(spark, export_dir, tmp_path / "out", assign_file_ids(files))


@pytest.mark.parametrize(
    ("job", "sheet"),
    [(bronze.bronze_sales_load, SALES), (bronze.bronze_customers_load, CUSTOMERS)],
)
def test_single_sheet_load_overwrites_existing_table(
    spark, sample_dir, tmp_path, job, sheet
):
    old_export_dir = write_exports(
        tmp_path / "in", [(sheet.name, "old.csv", to_csv(sheet, [{}]) + "too,short\n")]
    )
    job(spark, old_export_dir, str(tmp_path / "out"))
    quarantine_df = Warehouse(spark, tmp_path / "out").read(
        f"{bronze.bronze_table(sheet)}_quarantine"
    )
    assert quarantine_df.select(
        "record_no", "record_text", "fields_found"
    ).collect() == [(2, "too,short", 2)]

    bronze_df = job(spark, sample_dir, str(tmp_path / "out"))
    assert_same_rows(
        bronze_df.collect(),
        expected_bronze_rows(read_archived_files(sample_dir), sheet),
    )


def test_unclosed_quote_does_not_fail_load(spark, tmp_path):
    text = f'{HEADER}\n1,2,3,4,5,6,7\n"never closed,2\n' + "x" * 200_000
    summary = bronze.bronze_workbook_load(
        spark, write_exports(tmp_path, [("pricing", "p.csv", text)])
    ).first()
    assert summary.landed == 1
    assert summary.quarantined == summary.records - 1 > 0


def test_malformed_quotes_parse_identically_in_archive_and_split_files(spark, tmp_path):
    rng = random.Random(1)
    fragments = ['"', '""', ',"', ",", "\n", "\n", "\r\n", "\r", "ab", "ab,"]
    files = [
        (
            "sales",
            f"{n:03} sales.csv",
            "".join(rng.choices(fragments, k=rng.randrange(30))),
        )
        for n in range(300)
    ]
    expected_df = read_exports(
        spark, write_exports(tmp_path / "archive", files)
    ).records
    with setting(spark, "spark.sql.files.maxPartitionBytes", 16), setting(
        spark, "spark.sql.files.maxPartitionNum", 8
    ):
        actual_df = read_exports(
            spark, write_loose_files(tmp_path / "loose", files)
        ).records
    assert_same_rows(
        actual_df.select(expected_df.columns).collect(), expected_df.collect()
    )


@pytest.mark.parametrize(
    "way", ["archive", "file", "file in blocks", "subfolder", "stream in blocks"]
)
def test_handles_long_field_and_unclosed_quote_in_every_ingestion_mode(
    spark, tmp_path, way
):
    long_field = "a line\n" * 5000
    valid_line = "1,2,3,4,5,6,7\n"
    text = (
        f'{HEADER}\n"{long_field}",2,3,4,5,6,7\n1,"never closed,3\n{valid_line * 3000}'
    )
    write = write_exports if way == "archive" else write_loose_files
    write(
        tmp_path / ("in/day+2 100%" if way == "subfolder" else "in"),
        [("pricing", "pricing.csv", text)],
    )
    warehouse = Warehouse(spark, tmp_path / "out")
    table_names = (bronze.bronze_table(PRICING), bronze.QUARANTINE_TABLE)
    with setting(
        spark, "spark.sql.files.maxPartitionBytes", 9000 if "blocks" in way else 2**27
    ):
        if "stream" in way:
            stream_export_ingest(spark, str(tmp_path / "in"), warehouse.path)
            bronze_df, quarantine_df = (
                LiveBronze(warehouse).tables[name].read() for name in table_names
            )
        else:
            bronze.bronze_workbook_load(spark, str(tmp_path / "in"), warehouse.path)
            bronze_df, quarantine_df = map(warehouse.read, table_names)
    expected = [
        (1, long_field, *"234567"),
        *((record_no, *"1234567") for record_no in range(3, 3003)),
    ]
    assert_same_rows(bronze_df.drop("file_id").collect(), expected)
    assert quarantine_df.select("record_no", "record_text").collect() == [
        (2, '1,"never closed,3')
    ]


def test_row_ids_are_sequential_across_files_regardless_of_file_ids(
    spark, spread_out, tmp_path
):
    names = [
        [f"{file_no}.{record_no}" for record_no in range(file_no % 4)]
        for file_no in range(60)
    ]
    files = [
        (
            "pricing",
            "p.csv",
            to_csv(PRICING, [{"product_name": name} for name in batch]),
        )
        for batch in names
    ]
    bronze.bronze_workbook_load(
        spark,
        write_exports(tmp_path, files, first_id=2**63 - 61),
        str(tmp_path / "out"),
    )
    df = bronze.read_bronze_sheet(Warehouse(spark, tmp_path / "out"), PRICING).select(
        "row_id", "product_name"
    )
    assert sorted(df.collect()) == list(
        enumerate((name for batch in names for name in batch), start=1)
    )


def test_rejects_directory_without_exports(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="neither"):
        bronze.bronze_workbook_load(spark, str(tmp_path))
