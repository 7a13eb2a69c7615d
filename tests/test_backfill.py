"""Tests for skew handling when backfilling late-arriving customer details."""

from datetime import datetime

import pyarrow.parquet as pq

from ledgerloom.incremental.customers import fact_late_customer_backfill
from tests.made_up import customer, sale, write_sheets
from tests.settings import setting


def test_distributes_skewed_customer_writes_and_updates_across_tasks(
    spark, spread_out, tmp_path
):
    sales = [sale(f"T{i}", customer_id=f"C{i if i % 3 else 0}") for i in range(3000)]
    data_dir = write_sheets(
        tmp_path / "in",
        sales=sales,
        customers=[customer("C0", loaded_at=datetime(2025, 1, 1))],
    )
    with setting(spark, "spark.sql.shuffle.partitions", 20):
        facts = fact_late_customer_backfill(
            spark, data_dir, str(tmp_path / "out")
        ).collect()
    assert len(facts) == 3000 and all(
        fact.was_backfilled == (fact.customer_id == "C0") for fact in facts
    )
    rows_per_task = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "out").rglob("part-*.parquet")
    ]
    assert sum(rows_per_task) == 4000 and max(rows_per_task) < 400
