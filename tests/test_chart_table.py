"""Tests for how the chart table partitions its rollup and ranking."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from ledgerloom.dashboard import chart_table
from ledgerloom.dashboard.kpis import SLICERS
from ledgerloom.operators.ordered import rank_descending
from ledgerloom.operators.reshaping import roll_up
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import sale, write_sheets


def test_sizes_partitions_by_expanded_rollup_row_count(spark, tmp_path, monkeypatch):
    row_counts = []

    def roll_up_spy(df, levels, **measures):
        row_counts.extend(
            row["count"] * len(levels)
            for row in df.groupBy(spark_partition_id()).count().collect()
        )
        return roll_up(df, levels, **measures)

    monkeypatch.setattr(chart_table, "roll_up", roll_up_spy)
    monkeypatch.setattr(chart_table, "ROLLED_ROWS_PER_TASK", 1000)
    sales = [sale(f"T{i}", sales_rep=f"Rep {i}") for i in range(1000)]
    charts_df = chart_table.dashboard_charts_by_slicer(
        spark, write_sheets(tmp_path, sales=sales)
    )
    assert charts_df.where("chart = 'sales_rep'").count() == 8000 <= sum(row_counts)
    assert max(row_counts) < 1500


def test_roll_up_preserves_partitioning_and_distinguishes_null_from_all(
    spark, spread_out, capsys
):
    records = [("a", None, 1), ("a", "ALL", 2), ("a", "ALL", 2), (None, "x", 8)]
    df = spark.createDataFrame(records, "key string, label string, n int")
    totals_df = roll_up(
        df.repartition(4, "key"), [["key", "label"], ["key"]], n=F.sum("n")
    )
    totals_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    expected = [
        ("a", None, 1),
        ("a", "ALL", 4),
        ("a", "ALL", 5),
        (None, "x", 8),
        (None, "ALL", 8),
    ]
    assert_same_rows(totals_df.collect(), expected)
    assert roll_up(df.limit(0), [["key"], []], n=F.sum("n")).collect() == []


@pytest.mark.parametrize("keys", [["view"], []])
def test_ranking_avoids_sort_merge_join_and_splits_large_ties_across_partitions(
    spark, spread_out, capsys, keys
):
    values = [None] * 500 + [-1] * 3 + [7] * 900 + list(range(200))
    records = [("large", member, value) for member, value in enumerate(values)]
    records += [(None, member, 7 if member % 9 else None) for member in range(500)] + [
        ("twice", 1, 7)
    ] * 2

    def get_rank(view, value):
        group_values = (
            other
            for group, _, other in records
            if other is not None and (group == view or not keys)
        )
        return 1 + sum(value is None or other > value for other in group_values)

    df = spark.createDataFrame(records, "view string, member int, value int")
    ranked_df = rank_descending(df, keys, "value", "rank")
    ranked_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    partitions = ranked_df.rdd.glom().collect()
    assert_same_rows(
        [row for part in partitions for row in part],
        [(*row, get_rank(row[0], row[2])) for row in records],
    )
    assert (
        sum(
            any(row.view == "large" and row.value == 7 for row in part)
            for part in partitions
        )
        > 1
    )
    assert rank_descending(df.limit(0), keys, "value", "rank").collect() == []


def test_edge_case_charts_are_sorted_by_view_within_files(
    spark, spread_out, hostile_dir, tmp_path
):
    charts_df = chart_table.dashboard_charts_by_slicer(
        spark, hostile_dir, str(tmp_path)
    )
    assert_matches_sql(charts_df, "dashboard_charts_by_slicer", hostile_dir)
    for file in charts_df.inputFiles():
        views = [
            tuple(row.values())
            for row in pq.read_table(file, columns=["chart", *SLICERS]).to_pylist()
        ]
        assert views == sorted(views)
