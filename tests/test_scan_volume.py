"""Tests for the number of source scans a refresh needs to rank duplicates."""

from collections import Counter

import pytest

from ledgerloom.operators import duplicates
from ledgerloom.plans.layers import Layers
from tests.made_up import BLANKS, sale, write_sheets
from tests.scans import scanned_rows

pytestmark = pytest.mark.usefixtures("spread_out")


def expected_ranks(ids):
    seen = Counter()
    for row_id, raw_id in enumerate(ids, start=1):
        key = (raw_id or "").strip(" ").upper()
        seen[key] += 1
        yield row_id, seen[key]


@pytest.mark.parametrize(
    ("rounds", "repeated_ids", "scans"),
    [(0, (), 0), (10, (*BLANKS, "A", " a"), 3), (6000, (*BLANKS, "A", " a"), 4)],
    ids=["empty", "few copies", "crowded ids"],
)
def test_source_is_not_rescanned_to_count_or_sample_duplicates(
    spark, tmp_path, rounds, repeated_ids, scans
):
    ids = [
        *repeated_ids * rounds,
        *(f"T{i % 200_000}" for i in range(200_010 if rounds else 0)),
    ]
    layers = Layers.open(
        spark,
        write_sheets(tmp_path, sales=[{"transaction_id": raw_id} for raw_id in ids]),
    )
    with scanned_rows(spark) as row_counts:
        actual = layers.silver_sales.select("row_id", "dup_rank").collect()
    assert sorted(actual) == list(expected_ranks(ids))
    assert sum(row_counts) // max(len(ids), 1) == scans


def test_skewed_key_is_ranked_in_slices(spark, tmp_path, monkeypatch):
    sliced = []
    slice_keys = duplicates.slice_crowded_keys
    monkeypatch.setattr(
        duplicates,
        "slice_crowded_keys",
        lambda *args: sliced.append(slice_keys(*args)) or sliced[-1],
    )
    sales = [sale("A" if i % 3 else f"T{i // 6}") for i in range(45_000)]
    assert (
        Layers.open(spark, write_sheets(tmp_path, sales=sales))
        .silver_sales.where("dup_rank = 30000")
        .count()
        == 1
    )
    max_slice_rows = (
        sliced[0].groupBy("_key", "_slice").count().groupBy().max("count").first()[0]
    )
    assert max_slice_rows <= duplicates.MIN_SLICE_ROWS
