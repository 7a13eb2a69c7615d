"""Test incremental and streaming jobs for out-of-order input, crash recovery and idempotent reruns."""

import os
import time
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.catalog import JOBS
from ledgerloom.incremental.customers import (
    CurrentCustomers,
    customer_master_upsert,
    fact_late_customer_backfill,
)
from ledgerloom.incremental.sales import MergedSales, silver_sales_incremental
from ledgerloom.session import run_concurrently
from ledgerloom.sources.exports import ARCHIVE
from ledgerloom.sources.merge_table import MergeTable
from ledgerloom.sources.sheets import CUSTOMERS, SALES, SHEETS, TARGETS
from ledgerloom.sources.storage import CHECKPOINT_SETTING
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.facts import stream_fact_sales
from ledgerloom.streaming.feeds import read_parquet_stream
from ledgerloom.streaming.ingest import stream_export_ingest
from ledgerloom.streaming.monitoring import (
    live_unmastered_sales,
    start_unmastered_sales,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    parse_csv_records,
    expected_bronze_rows,
)
from tests.made_up import (
    LOADED_AT,
    to_csv,
    customer,
    make_edge_case_records,
    sale,
    target,
    write_exports,
    write_loose_files,
    write_rows,
    write_sheets,
)

RECORDS = make_edge_case_records(seed=1, sales=450)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "out")


@contextmanager
def crash_after_merging_into(table):
    """Inject and expect a failure after the merge into `table`, before the job writes other tables or checkpoints."""
    original_merge = MergeTable.merge

    def merge_and_crash(self, *args):
        result = original_merge(self, *args)
        if self.name == table:
            raise OSError("made-up crash")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (OSError, StreamingQueryException), match="made-up"
    ):
        patch.setattr(MergeTable, "merge", merge_and_crash)
        yield


def write_input_file(data_dir, sheet, name, records, days_old=0):
    path = Path(sheet.path_in(str(data_dir)), f"{name}.parquet")
    write_rows(path, sheet, records)
    backdate([path], days_old)


def backdate(paths, days):
    for path in paths:
        os.utime(path, (time.time() - timedelta(days).total_seconds(),) * 2)


def records_arrived_by(cutoff, sheet):
    return [record for record in RECORDS[sheet.name] if record["loaded_at"] <= cutoff]


def stored_files(warehouse):
    return sorted(Path(warehouse.path).rglob("*.parquet"))


def test_incremental_sales_resume_open_quarter_after_crash(spark, warehouse, tmp_path):
    data_dir = write_sheets(
        tmp_path / "in", sales=records_arrived_by(datetime(2025, 1, 3), SALES)
    )
    with crash_after_merging_into("merged_sales"):
        silver_sales_incremental(spark, data_dir, warehouse.path, "2025-01-01")
    merged_df = silver_sales_incremental(spark, data_dir, warehouse.path, "2025-01-01")
    assert_matches_sql(merged_df, "silver_sales", data_dir)

    write_sheets(tmp_path / "in", **RECORDS)
    assert_matches_sql(
        silver_sales_incremental(spark, data_dir, warehouse.path),
        "silver_sales",
        data_dir,
    )
    assert_matches_sql(
        MergedSales(warehouse).rejects.read(), "silver_sales_rejects", data_dir
    )

    files_before = stored_files(warehouse)
    silver_sales_incremental(spark, data_dir, warehouse.path)
    assert stored_files(warehouse) == files_before


def test_upsert_counts_each_record_exactly_once_across_runs(spark, warehouse, tmp_path):
    data_dir = write_sheets(
        tmp_path / "in", customers=records_arrived_by(datetime(2024, 10, 1), CUSTOMERS)
    )
    with crash_after_merging_into("current_customers"):
        customer_master_upsert(spark, data_dir, warehouse.path)

    write_sheets(tmp_path / "in", **RECORDS)
    current_df = customer_master_upsert(spark, data_dir, warehouse.path)
    assert_matches_sql(current_df, "customer_master_upsert", data_dir)
    quarantined = CurrentCustomers(warehouse).quarantine.read().collect()
    assert all(record.reasons for record in quarantined)
    assert len(quarantined) + sum(
        row.records_seen for row in current_df.collect()
    ) == len(RECORDS[CUSTOMERS.name])


def test_backfill_is_idempotent(spark, warehouse, hostile_dir):
    fact_late_customer_backfill(spark, hostile_dir, warehouse.path)
    files_before = stored_files(warehouse)
    rerun_df = fact_late_customer_backfill(spark, hostile_dir, warehouse.path)
    assert_matches_sql(rerun_df, "fact_late_customer_backfill", hostile_dir)
    assert stored_files(warehouse) == files_before


@pytest.mark.parametrize(
    ("job", "first_table"),
    [
        ("stream_sales_vs_target", "live_deciding_copies"),
        ("stream_load_quality", "live_load_quality"),
        ("stream_unmastered_sales", "live_mastered_at"),
        ("stream_compliance_exceptions", None),
    ],
)
def test_stream_handles_out_of_order_input_and_recovers_from_crash(
    spark, warehouse, tmp_path, job, first_table
):
    data_dir = str(tmp_path / "in")
    write_input_file(data_dir, TARGETS, "all", RECORDS[TARGETS.name])
    for part in range(2):
        for sheet in (SALES, CUSTOMERS):
            write_input_file(
                data_dir,
                sheet,
                f"part{part}",
                RECORDS[sheet.name][part::2],
                days_old=30 * part,
            )
        if part and first_table:
            with crash_after_merging_into(first_table):
                JOBS[job](spark, data_dir, warehouse.path)
        assert_matches_sql(JOBS[job](spark, data_dir, warehouse.path), job, data_dir)


def test_stream_from_single_file_sources_processes_only_new_rows(
    spark, warehouse, tmp_path
):
    job = "stream_compliance_exceptions"
    for cutoff in (
        datetime(2020, 1, 1),
        datetime(2024, 10, 1),
        datetime.max,
        datetime.max,
    ):
        records = {
            sheet.name: records_arrived_by(cutoff, sheet)
            for sheet in (SALES, CUSTOMERS)
        }
        data_dir = write_sheets(tmp_path / "in", **records)
        assert_matches_sql(JOBS[job](spark, data_dir, warehouse.path), job, data_dir)


def test_resumed_jobs_process_new_rows_with_equal_or_earlier_load_time(spark, tmp_path):
    jobs = [
        job
        for job in JOBS
        if job.startswith("stream_") and job != "stream_export_ingest"
    ]
    jobs += [
        "silver_sales_incremental",
        "customer_master_upsert",
        "fact_late_customer_backfill",
    ]
    earlier = {"loaded_at": LOADED_AT - timedelta(days=400)}
    later = {"loaded_at": datetime(2024, 11, 5)}
    sales = [
        sale("T1", pan=None),
        sale("T2", customer_id="C2"),
        sale("T3", customer_id="C3"),
        sale("T4"),
    ]
    new_sales = [
        sale("T5", pan=None, customer_id="C9"),
        sale("T6", gst_no=None, customer_id="C9", **earlier),
    ]
    new_sales += [
        sale("t1", row_id=-1, net_amount="7"),
        sale("T4", row_id=-2, invoice_no=None),
    ]
    new_customers = [
        customer("C2", **earlier),
        customer("C3", **later),
        customer("C1", risk_rating="High"),
    ]

    def run_and_verify(job):
        assert_matches_sql(
            JOBS[job](spark, data_dir, str(tmp_path / job)), job, data_dir
        )

    for extra_sales, extra_customers in (([], []), (new_sales, new_customers)):
        records = {
            "sales": sales + extra_sales,
            "customers": [customer("C1"), *extra_customers],
        }
        data_dir = write_sheets(
            tmp_path / "in", targets=[target("Asha Rao")], **records
        )
        run_concurrently(spark, [partial(run_and_verify, job) for job in jobs])


def test_resumed_ingest_processes_earlier_files_and_cleans_up_staging(
    spark, warehouse, tmp_path
):
    def list_staging_dirs():
        return set(Path(spark.conf.get(CHECKPOINT_SETTING)).glob("*/stage-*"))

    files = [("sales", f"{name}.csv", to_csv(SALES, [sale(name)])) for name in "ABC"]
    dirs_before = list_staging_dirs()
    for first_id, days in ((3, [1]), (1, [0, 1, 1])):
        write_exports(
            tmp_path / "in", files[first_id - 1 :], first_id=first_id, days=days
        )
        summary_df = stream_export_ingest(spark, str(tmp_path / "in"), warehouse.path)
    assert_same_rows(summary_df.collect(), [(*file[:2], 1, 1, 1, 0) for file in files])
    assert list_staging_dirs() == dirs_before


def test_late_duplicate_with_lower_row_id_replaces_or_retracts_fact(
    spark, warehouse, tmp_path
):
    data_dir = str(tmp_path / "in")
    write_input_file(data_dir, CUSTOMERS, "all", [customer("C1")])
    write_input_file(
        data_dir,
        SALES,
        "early",
        [sale("T1", row_id=11), sale("T2", row_id=12), sale("T3", row_id=13)],
    )
    assert stream_fact_sales(spark, data_dir, warehouse.path).count() == 3

    late_sales = [
        sale("t1", row_id=1, net_amount="5"),
        sale("T2", row_id=2, invoice_no=None),
        sale("T3", row_id=99),
    ]
    write_input_file(data_dir, SALES, "late", late_sales)
    with crash_after_merging_into("live_sales"):
        stream_fact_sales(spark, data_dir, warehouse.path)
    facts_df = stream_fact_sales(spark, data_dir, warehouse.path)
    assert sorted(facts_df.select("transaction_id", "net_amount").collect()) == [
        ("T3", 100),
        ("t1", 5),
    ]
    assert_matches_sql(
        MergedSales(warehouse, "live_sales").rejects.read(),
        "silver_sales_rejects",
        data_dir,
    )


def test_running_query_retracts_alert_only_if_customer_arrives_by_deadline(
    spark, warehouse, tmp_path
):
    deadline = datetime(2024, 6, 8)
    write_input_file(
        tmp_path,
        SALES,
        "first",
        [sale("T1", customer_id="C1"), sale("T2", customer_id="C2")],
    )
    write_input_file(tmp_path, CUSTOMERS, "first", [])
    streams = [
        read_parquet_stream(spark, sheet.path_in(str(tmp_path)), sheet.schema)
        for sheet in (SALES, CUSTOMERS)
    ]
    query = start_unmastered_sales(*streams, warehouse, interval="1 second")
    try:
        query.processAllAvailable()
        assert live_unmastered_sales(warehouse).read().count() == 2
        records = [
            customer("c1", loaded_at=deadline),
            customer("C2", loaded_at=deadline.replace(microsecond=1)),
        ]
        write_input_file(tmp_path, CUSTOMERS, "second", records)
        query.processAllAvailable()
    finally:
        query.stop()
    assert live_unmastered_sales(warehouse).read().collect() == [(2, "C2", deadline)]


def test_sample_exports_are_ingested_exactly_once(spark, sample_dir):
    files = (
        spark.read.parquet(f"{sample_dir}/{ARCHIVE}")
        .select("file_name", "sheet", "csv_text")
        .collect()
    )
    distinct_files = set(files)
    ingested_count = sum(
        len(expected_bronze_rows(distinct_files, sheet)) for sheet in SHEETS
    )
    record_count = sum(len(parse_csv_records(text)) for _, _, text in distinct_files)
    totals = stream_export_ingest(spark, sample_dir).groupBy().sum().first()
    assert totals == (
        len(files),
        len(distinct_files),
        ingested_count,
        record_count - ingested_count,
    )


@pytest.mark.parametrize("layout", ["archive", "loose files"])
def test_redelivered_file_is_skipped_after_restart(spark, warehouse, tmp_path, layout):
    def deliver_files(day, files):
        if layout == "archive":
            write_exports(
                tmp_path / "in" / ARCHIVE, files, f"day{day}.parquet", first_id=10 * day
            )
        else:
            write_loose_files(tmp_path / "in" / f"day {day}", files)
        backdate(
            [*tmp_path.rglob(f"day{day}.parquet"), *tmp_path.glob(f"in/day {day}/*")],
            30 * day,
        )

    sales_file = (
        "sales",
        "sales.csv",
        to_csv(SALES, [sale("T1"), sale("T2")]) + "too,short\n",
    )
    deliver_files(1, [sales_file, ("customers", "customers.csv", "")])
    with crash_after_merging_into("live_deliveries"):
        stream_export_ingest(spark, str(tmp_path / "in"), warehouse.path)

    deliver_files(
        2,
        [
            sales_file,
            ("customers", "customers.csv", to_csv(CUSTOMERS, [customer("C1")])),
        ],
    )
    summary_df = stream_export_ingest(spark, str(tmp_path / "in"), warehouse.path)
    assert_same_rows(
        summary_df.collect(),
        [(*sales_file[:2], 2, 1, 2, 1), ("customers", "customers.csv", 2, 2, 1, 0)],
    )
