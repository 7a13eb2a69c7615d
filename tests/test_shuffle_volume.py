"""Tests for the shuffle volume of a refresh and its change log, using large synthetic cell values."""

import random
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import col, lit

from ledgerloom.controls.changes import _diff_table
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.reps import with_resolved_rep_names
from tests.comparing import assert_same_rows
from tests.made_up import sale, write_sheets

pytestmark = pytest.mark.usefixtures("spread_out")

CELLS = [random.Random(seed).randbytes(2000).hex() for seed in range(300)]
CELL_BYTES = sum(map(len, CELLS))


@contextmanager
def shuffling_less_than(spark, limit):
    def get_shuffle_write_bytes():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark.sparkContext._jsc.sc()
            .statusStore()
            .executorSummary("driver")
            .totalShuffleWrite()
        )

    bytes_before = get_shuffle_write_bytes()
    yield
    assert 0 < get_shuffle_write_bytes() - bytes_before < limit


def test_unique_sales_are_not_shuffled_as_full_rows(spark, tmp_path):
    sales = [
        sale(f"T{i % 290}", row_id=i, product_name=cell)
        for i, cell in enumerate(CELLS, 1)
    ]
    layers = Layers.open(spark, write_sheets(tmp_path, sales=sales))
    with shuffling_less_than(spark, CELL_BYTES / 4):
        actual = layers.silver_sales.select("product_name", "dup_rank").collect()
    assert_same_rows(actual, [(cell, 1 + i // 290) for i, cell in enumerate(CELLS)])


def test_rep_name_resolution_does_not_replicate_columns_per_suffix(spark):
    rows = [(f"A. Ranganathan{i:03}", cell) for i, cell in enumerate(CELLS)]
    targets_df = spark.createDataFrame(
        [(1, "Asha Ranganathan007")], ["row_id", "sales_rep"]
    )
    with shuffling_less_than(spark, 3 * CELL_BYTES):
        actual = with_resolved_rep_names(
            spark.createDataFrame(rows, ["sales_rep", "cell"]), targets_df
        ).collect()
    assert_same_rows([(row.sales_rep, row.cell) for row in actual], rows)
    assert [(row.sales_rep_clean, row.cell) for row in actual if row.is_matched] == [
        ("Asha Ranganathan007", CELLS[7])
    ]


def test_diff_compares_all_columns_only_for_changed_rows(spark):
    unchanged = [(f"K{i}", cell, None, 1) for i, cell in enumerate(CELLS)]
    old = [
        ("moved", "x", None, 1),
        ("blank", None, "x", 2),
        ("cut", "a,", "b", 3),
        ("gone", "x", "x", 4),
    ]
    new = [
        ("moved", None, "x", 1),
        ("blank", "", "x", 2),
        ("cut", "a", ",b", 3),
        ("new", "x", "x", 5),
    ]
    dfs = [
        spark.createDataFrame(
            unchanged + rows, "key string, a string, b string, net int"
        )
        for rows in (old, new)
    ]
    with shuffling_less_than(spark, CELL_BYTES / 4):
        actual = _diff_table(*dfs, col("key"), lit(None), col("net")).collect()
    assert_same_rows(
        actual,
        [
            ("moved", None, "changed", ["a", "b"], 1, 1),
            ("blank", None, "changed", ["a"], 2, 2),
            ("cut", None, "changed", ["a", "b"], 3, 3),
            ("gone", None, "removed", [], 4, None),
            ("new", None, "added", [], None, 5),
        ],
    )
