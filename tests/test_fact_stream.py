"""Tests for scan counts, persistence and broadcast sizes in the fact stream's micro-batches."""

from datetime import datetime
from pathlib import Path

import pytest

from ledgerloom.incremental.sales import MergedSales
from ledgerloom.sources.sheets import CUSTOMERS, SALES
from ledgerloom.sources.storage import kept_on_disk
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.facts import stream_fact_sales
from tests.broadcasts import broadcast_rows
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import BLANKS, customer, sale, write_rows, write_sheets
from tests.scans import scanned_rows


def test_batch_replacing_all_facts_does_not_broadcast_keys_or_ranks(
    spark, spread_out, tmp_path, monkeypatch
):
    # Scale the broadcast limits down to match the small test dataset.
    monkeypatch.setattr("ledgerloom.operators.joins.BITMAP_WORDS", 50)
    monkeypatch.setattr("ledgerloom.incremental.sales.MAX_BROADCAST_RANKS", 50)
    ids = range(1, 301)
    sales = [
        sale(f"T{i}", row_id=1000 + i, loaded_at=datetime(2024, 1, 1)) for i in ids
    ]
    sales += [
        sale(f"T{i}", row_id=i, net_amount="7", loaded_at=datetime(2024, 9, 1))
        for i in ids
    ]
    with broadcast_rows(spark) as broadcast_sizes:
        facts_df = stream_fact_sales(
            spark, write_sheets(tmp_path, sales=sales, customers=[customer("C1")])
        )
    assert_same_rows(
        facts_df.select("transaction_id", "net_amount").collect(),
        [(f"T{i}", 7) for i in ids],
    )
    assert 0 < max(broadcast_sizes) <= 50


def test_batch_scans_are_bounded_and_blank_or_duplicate_keys_keep_ranks(
    spark, tmp_path
):
    data_dir = str(tmp_path / "in")
    warehouse = Warehouse(spark, tmp_path / "out")

    def ingest_batch(name, sales):
        write_rows(Path(SALES.path_in(data_dir), f"{name}.parquet"), SALES, sales)
        return stream_fact_sales(spark, data_dir, warehouse.path)

    write_rows(
        Path(CUSTOMERS.path_in(data_dir)), CUSTOMERS, [customer("C1"), customer(None)]
    )
    edge_case_ids = [*BLANKS, "A", " a", "B"]
    ingest_batch(
        "first",
        [sale(key, row_id=row_id) for row_id, key in enumerate(edge_case_ids, 100)],
    )
    late_sales = [
        sale(key, row_id=row_id, customer_id=None)
        for row_id, key in enumerate(edge_case_ids[:-1], 1)
    ]
    late_sales += [
        sale(key, row_id=row_id) for row_id, key in enumerate(edge_case_ids, 200)
    ]
    late_sales += [sale(f"T{row_id}", row_id=row_id) for row_id in range(1000, 3000)]
    with scanned_rows(spark) as rows_per_stage:
        ingest_batch("late", late_sales)
    # The raw batch is scanned twice, and the cleaned rows once each for rejects, customers and facts.
    assert len(late_sales) < sum(rows_per_stage) < 6 * len(late_sales)

    assert_matches_sql(ingest_batch("empty", []), "stream_fact_sales", data_dir)
    assert_matches_sql(
        MergedSales(warehouse, "live_sales").rejects.read(),
        "silver_sales_rejects",
        data_dir,
    )


def test_persists_to_disk_only_and_unpersists_on_failure(spark):
    with pytest.raises(OSError, match="made-up"), kept_on_disk(spark.range(7)) as df:
        assert df.storageLevel.useDisk and not df.storageLevel.useMemory
        raise OSError("made-up crash")
    assert not df.storageLevel.useDisk
