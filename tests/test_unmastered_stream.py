"""Tests for the broadcast size of a micro-batch in the unknown-customer alert stream."""

from datetime import datetime

from ledgerloom.streaming.monitoring import stream_unmastered_sales
from tests.broadcasts import broadcast_rows
from tests.made_up import customer, sale, write_sheets


def test_batch_broadcasts_customers_instead_of_sales(spark, spread_out, tmp_path):
    metadata = {"loaded_at": datetime(2024, 1, 1)}
    sales = [sale(f"T{i}", customer_id=f"C{i % 3}", **metadata) for i in range(300)]
    data_dir = write_sheets(
        tmp_path,
        sales=sales,
        customers=[customer("C0", **metadata), customer("C1", **metadata)],
    )
    with broadcast_rows(spark) as broadcast_sizes:
        alerts = stream_unmastered_sales(spark, data_dir).collect()
    assert [alert.customer_key for alert in alerts] == ["C2"] * 100
    assert 0 < max(broadcast_sizes) <= 3
