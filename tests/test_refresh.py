"""Test refreshing, resuming and publishing the warehouse, and the reports that read from it."""

import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerloom.catalog import JOBS
from ledgerloom.controls.changes import refresh_change_log
from ledgerloom.controls.checks import ControlFailure
from ledgerloom.controls.reconciliation import layer_reconciliation
from ledgerloom.dashboard.kpis import dashboard_kpis
from ledgerloom.dashboard.slicers import Slicers
from ledgerloom.plans.layers import Layers, SourceChangedError
from ledgerloom.plans.refresh import (
    CONTROL_COLUMNS,
    GOLD_STEPS,
    REPORTING_TABLES,
    SILVER_STEPS,
    Refresh,
    warehouse_full_refresh,
    workbook_to_dashboard,
)
from ledgerloom.plans.tables import gold_fact_sales
from ledgerloom.sources.sheets import (
    CUSTOMERS,
    SALES,
    SHEETS,
    TARGETS,
    SheetSchemaError,
)
from ledgerloom.sources.warehouse import IncompleteTableError, Warehouse
from tests.comparing import (
    read_archived_files,
    assert_matches_sql,
    assert_same_rows,
    expected_bronze_rows,
)
from tests.made_up import (
    to_csv,
    customer,
    sale,
    target,
    write_loose_files,
    write_sheets,
)

SMALL_SALES = [
    sale("T1"),
    sale("T2", net_amount="(40)", pan="abcde1234f"),
    sale("t1", net_amount="7"),
]


@pytest.fixture
def small_dir(tmp_path):
    customers = [customer("C1"), customer("c1")]
    return write_sheets(
        tmp_path / "in",
        sales=SMALL_SALES,
        customers=customers,
        targets=[target("Asha Rao")],
    )


@pytest.fixture(scope="module")
def refreshed(spark, sample_dir, hostile_dir, tmp_path_factory):
    """Return a warehouse loaded with the sample data and then fully refreshed from the edge-case sheets."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
    warehouse_full_refresh(spark, sample_dir, warehouse.path, database="reporting")
    spark.table("reporting.gold_fact_sales").count()
    warehouse_full_refresh(
        spark, hostile_dir, warehouse.path, database="reporting", with_calendar=True
    )
    return warehouse


def data_files(warehouse, table):
    return sorted(Path(warehouse.location(table)).rglob("*.parquet"))


@pytest.mark.parametrize("table", CONTROL_COLUMNS)
def test_full_refresh_replaces_existing_rows(refreshed, hostile_dir, table):
    assert_matches_sql(refreshed.published().read(table), table, hostile_dir)


def test_reporting_tables_are_registered_in_catalog(spark, refreshed, hostile_dir):
    published_tables = refreshed.published().read_log()["published"]
    assert list(published_tables) == list(REPORTING_TABLES)
    for table in published_tables:
        assert_matches_sql(spark.table(f"reporting.{table}"), table, hostile_dir)


@pytest.mark.parametrize(
    "job",
    [
        "dashboard_kpis",
        "sales_breakdown",
        "layer_reconciliation",
        "duplicate_report",
        "reject_customer_recovery",
    ],
)
def test_report_from_warehouse_matches_report_from_sheets(
    spark, refreshed, hostile_dir, job
):
    assert_matches_sql(JOBS[job](spark, refreshed.path), job, hostile_dir)


def test_report_from_warehouse_does_not_read_raw_sheets(spark, refreshed):
    assert all(
        refreshed.path in file
        for file in dashboard_kpis(spark, refreshed.path).inputFiles()
    )


def test_filtered_view_prunes_reject_partitions_and_pushes_down_slicers(
    spark, refreshed, capsys
):
    Slicers("FY2025", status="Completed").apply(
        Layers.open(spark, refreshed.path).sale_facts
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*record_status#\d+ = VALID", plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(txn_date,2024-04-01\).*EqualTo\(status_clean",
        plan,
    )


def test_resume_skips_completed_tables_and_rebuilds_incomplete_table(
    spark, small_dir, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "out")
    interrupted = Refresh.from_sheets(small_dir, warehouse)
    interrupted.build(*SILVER_STEPS)
    completed_files = data_files(interrupted.edition, "silver_sales")
    Path(interrupted.edition.location("silver_targets"), "_complete.json").unlink()
    with pytest.raises(IncompleteTableError):
        dashboard_kpis(spark, warehouse.path)

    resumed = Refresh.from_sheets(small_dir, warehouse, resume=True)
    resumed.build(*SILVER_STEPS, *GOLD_STEPS)
    runs = {row.table_name: row.built_in_run for row in resumed.summary().collect()}
    assert runs == {
        table: 1 if table.startswith("silver") else 2 for table in CONTROL_COLUMNS
    } | {"silver_targets": 2}
    assert (
        completed_files
        and data_files(resumed.edition, "silver_sales") == completed_files
    )


def test_resume_rebuilds_all_tables_when_inputs_change(spark, small_dir, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "out")
    Refresh.from_sheets(small_dir, warehouse).build(SILVER_STEPS[0])
    write_sheets(Path(small_dir), sales=[sale("T9")])
    summary_df = warehouse_full_refresh(spark, small_dir, warehouse.path, resume=True)
    assert_matches_sql(summary_df, "warehouse_full_refresh", small_dir)


def test_missing_column_fails_schema_validation_before_any_write(
    spark, small_dir, tmp_path
):
    path = SALES.path_in(small_dir)
    pq.write_table(pq.read_table(path).drop_columns("pan"), path)
    with pytest.raises(SheetSchemaError, match="pan"):
        warehouse_full_refresh(spark, small_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    for job in ("dashboard_kpis", "silver_sales_incremental", "stream_load_quality"):
        with pytest.raises(SheetSchemaError, match="pan"):
            JOBS[job](spark, small_dir)


def test_readers_see_last_published_version_when_refresh_crashes_or_fails(
    spark, small_dir, tmp_path, monkeypatch
):
    def assert_published_rows_unchanged():
        assert spark.table("steady.gold_fact_sales").count() == 2
        assert dashboard_kpis(spark, warehouse.path).first().total_transactions == 2

    warehouse = Warehouse(spark, tmp_path / "out")
    warehouse_full_refresh(spark, small_dir, warehouse.path, database="steady")
    write_sheets(Path(small_dir), sales=[sale("T9")], customers=[customer("C1")] * 3)
    with pytest.raises(SourceChangedError, match="sales_transactions"):
        JOBS["sign_loss_impact"](spark, warehouse.path)

    monkeypatch.setattr(Layers, "valid_customers", Layers.cleaned_customers)
    Refresh.from_sheets(small_dir, warehouse).build(*SILVER_STEPS, GOLD_STEPS[0])
    assert_published_rows_unchanged()
    with pytest.raises(ControlFailure):
        warehouse_full_refresh(
            spark, small_dir, warehouse.path, database="steady", resume=True
        )
    # Simulate the truncated commit file left by a crash during publishing.
    Path(warehouse.path, "_published", "000000002.json").write_text('{"refresh_id": ')
    assert_published_rows_unchanged()


def test_change_log_reports_added_changed_and_removed_rows(spark, tmp_path):
    late_arrival = {"loaded_at": datetime(2024, 10, 1)}
    sales = [
        *(sale(f"T{i}", row_id=10 + i) for i in (1, 2, 3)),
        sale("T4", row_id=14, customer_id="C2"),
        sale("t1", row_id=1, net_amount="70", **late_arrival),
        sale("T2", row_id=2, invoice_no=None, **late_arrival),
        sale("T5", row_id=15, net_amount="5", pan=None, **late_arrival),
    ]
    tax_ids = {"pan": "ABCDE1234F", "gst_no": "27ABCDE1234F1Z5"}
    customers = [customer("C1", **tax_ids), customer("C2", **tax_ids, **late_arrival)]
    data_dir = write_sheets(
        tmp_path / "in", sales=sales, customers=customers, targets=[target("Asha Rao")]
    )
    changed_cols = ["actual_amount", "variance_amount", "variance_pct"]
    assert_same_rows(
        refresh_change_log(spark, data_dir, str(tmp_path / "out")).collect(),
        [
            (
                "gold_fact_sales",
                "T1",
                None,
                "changed",
                ["transaction_id", "net_amount"],
                100,
                70,
            ),
            ("gold_fact_sales", "T2", None, "removed", [], 100, None),
            ("gold_fact_sales", "T4", None, "changed", ["customer_name"], 100, 100),
            ("gold_fact_sales", "T5", None, "added", [], None, 5),
            ("gold_sales_vs_target", "May-24", 1, "changed", changed_cols, 400, 275),
            (
                "gold_compliance_exceptions",
                "Sales Transaction",
                15,
                "added",
                [],
                None,
                None,
            ),
        ],
    )
    prev_path = (
        Warehouse(spark, tmp_path / "out")
        .published()
        .record("refresh_change_log")["compared_with"]
    )
    assert (
        Layers.open(spark, prev_path).gold_fact_sales.count()
        == Layers.open(spark, prev_path).raw(SALES).count()
        == 4
    )


def test_join_fan_out_fails_controls_and_is_not_published(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(Layers, "valid_customers", Layers.cleaned_customers)
    with pytest.raises(ControlFailure, match="fact rows"):
        gold_fact_sales(spark, small_dir)
    with pytest.raises(ControlFailure, match="fact_net.*fact_rows"):
        warehouse_full_refresh(spark, small_dir, str(tmp_path / "out"))
    with pytest.raises(IncompleteTableError):
        dashboard_kpis(spark, str(tmp_path / "out"))


def test_reconciliation_detects_data_loss_after_publish_and_reports_all_checks(
    spark, small_dir, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "out")
    warehouse_full_refresh(spark, small_dir, warehouse.path)
    for file in data_files(warehouse.published(), "silver_sales_rejects"):
        file.unlink()
    checks = layer_reconciliation(spark, warehouse.path).collect()
    assert len(checks) == 9
    assert [tuple(check) for check in checks if not check.is_balanced] == [
        ("sales_rows", 3, 2, False)
    ]


def test_kpis_from_exports_match_kpis_from_bronze_records(spark, sample_dir, tmp_path):
    files = read_archived_files(sample_dir)
    records = {
        sheet.name: [
            dict(zip(sheet.fields, row[2:]))
            for row in expected_bronze_rows(files, sheet)
        ]
        for sheet in SHEETS
    }
    bronze_dir = write_sheets(tmp_path / "in", **records)
    warehouse = Warehouse(spark, tmp_path / "out")
    assert_matches_sql(
        workbook_to_dashboard(spark, sample_dir, warehouse.path),
        "dashboard_kpis",
        bronze_dir,
    )
    assert list(warehouse.published().read_log()["published"]) == list(REPORTING_TABLES)
    assert_matches_sql(warehouse.published().read("dim_date"), "dim_date", bronze_dir)


def test_options_keep_refunds_negative_and_flag_lowercase_tax_ids(spark, tmp_path):
    sheets = {
        SALES: SMALL_SALES,
        CUSTOMERS: [customer("C1")],
        TARGETS: [target("Asha Rao")],
    }
    files = [
        (sheet.name, f"{sheet.table}.csv", to_csv(sheet, records))
        for sheet, records in sheets.items()
    ]
    kpis_df = workbook_to_dashboard(
        spark, write_loose_files(tmp_path, files), keep_sign=True, case_sensitive=True
    )
    assert kpis_df.select(
        "total_net_sales", "total_actual", "sales_exceptions"
    ).collect() == [(60, 60, 1)]
