"""Tests for work directories, table overwrites and table merges."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from ledgerloom.operators.joins import KeyFilter
from ledgerloom.sources.merge_table import UPDATE, MergeTable, with_change_type
from ledgerloom.sources.storage import (
    CHECKPOINT_SETTING,
    read_json,
    stage,
    new_work_dir,
)
from ledgerloom.sources.warehouse import IncompleteTableError, Warehouse
from tests.broadcasts import broadcast_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path)


def failing(df):
    return df.where(raise_error("made-up failure").isNull())


def make_changes_fn(spark, *rows):
    return lambda _: spark.createDataFrame(
        list(rows), "key string, value int, change string"
    ).coalesce(1)


def test_stage_writes_to_session_checkpoint_dir(spark):
    files = stage(spark.range(10)).inputFiles()
    assert files
    assert all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


def test_cluster_without_shared_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_work_dir(SimpleNamespace(sparkContext=spark_context, conf={}), "stage")


def test_truncated_json_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "note.json").write_text('{"run": ')
    assert read_json(spark, str(tmp_path / "note.json")) is None


def test_write_overwrites_entire_table(spark, warehouse):
    warehouse.write("numbers", spark.range(100))
    warehouse.write("numbers", spark.range(0))
    assert warehouse.read("numbers").collect() == []


def test_failed_write_leaves_table_incomplete(spark, warehouse):
    warehouse.write("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        warehouse.write("numbers", failing(spark.range(3)))
    with pytest.raises(IncompleteTableError):
        warehouse.read("numbers")


def test_unmanaged_directory_is_never_overwritten(spark, warehouse):
    unrelated_file = Path(warehouse.location("numbers"), "letter.txt")
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError):
        warehouse.write("numbers", spark.range(3))
    with pytest.raises(FileExistsError):
        MergeTable(warehouse, "numbers", ["id"]).append("first", spark.range(3))
    assert list(unrelated_file.parent.iterdir()) == [unrelated_file]


@pytest.mark.parametrize("snapshot_every", [2, 100])
def test_merge_applies_inserts_updates_and_deletes(spark, warehouse, snapshot_every):
    table = MergeTable(warehouse, "merged", ["key"], snapshot_every)
    table.merge(
        "one",
        make_changes_fn(
            spark, ("a", 1, "insert"), ("b", 1, "insert"), (None, 1, "insert")
        ),
    )
    table.merge(
        "two",
        make_changes_fn(
            spark, ("a", 2, "update"), ("b", None, "delete"), (None, 2, "update")
        ),
    )
    table.merge("three", make_changes_fn(spark))
    table.merge(
        "four",
        make_changes_fn(
            spark, ("b", 4, "insert"), ("a", 4, "update"), ("c", 4, "update")
        ),
    )
    assert table.read().sort("key").collect() == [
        (None, 2),
        ("a", 4),
        ("b", 4),
        ("c", 4),
    ]
    assert table.labels() == ["one", "two", "three", "four"]
    assert any("commit=1/" in file for file in table.read().inputFiles()) == (
        snapshot_every == 100
    )


def test_small_merges_never_rewrite_a_large_table(spark, warehouse):
    table = MergeTable(warehouse, "merged", ["id"], snapshot_every=2)
    bulk_files = set(table.append("bulk", spark.range(100_000)).inputFiles())
    for i in (1, 2):
        table.append(f"small{i}", spark.range(-i, 1 - i))
    assert bulk_files < set(table.read().inputFiles())

    table.compact()
    assert bulk_files.isdisjoint(table.read().inputFiles())
    assert table.read().count() == 100_002


@pytest.mark.usefixtures("spread_out")
def test_small_batch_filters_table_before_any_shuffle(spark, warehouse, capsys):
    table = MergeTable(warehouse, "merged", ["id"])
    table.append("bulk", spark.range(1000).withColumn("value", lit(1)))
    table.merge(
        "fix",
        lambda df: with_change_type(
            df.where("id < 500").withColumn("value", lit(2)), UPDATE
        ),
    )

    batch_df = spark.range(499, 501)
    filtered_df = table.read(KeyFilter(batch_df, "id"))
    filtered_df.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.index(") BroadcastHashJoin") < plan.index(") Exchange")
    assert sorted(filtered_df.collect()) == [(499, 2), (500, 1)]
    assert table.read(KeyFilter(batch_df, col("id"), max_keys=1)).count() == 1000
    assert table.read(KeyFilter(spark.range(10, 21, 5), "id", max_keys=1)).count() == 11


def test_key_broadcast_size_is_bounded_for_large_batch(spark, monkeypatch):
    monkeypatch.setattr("ledgerloom.operators.joins.BITMAP_WORDS", 500)
    with broadcast_rows(spark) as broadcast_sizes:
        retained_ids = {
            row.id
            for row in KeyFilter(spark.range(0, 30_000, 10), "id")(
                spark.range(30_000)
            ).collect()
        }
    assert retained_ids >= set(range(0, 30_000, 10)) and len(retained_ids) < 6000
    assert 0 < max(broadcast_sizes) <= 500


def test_merge_is_idempotent_per_label_and_returns_original_changes(spark, warehouse):
    table = MergeTable(warehouse, "merged", ["key"])
    table.merge("one", make_changes_fn(spark, ("a", 1, "insert")))
    assert table.merge("one", make_changes_fn(spark, ("b", 2, "insert"))).collect() == [
        ("a", 1, "insert")
    ]
    assert table.read().collect() == [("a", 1)]


def test_failed_merge_is_not_committed_and_can_be_retried(spark, warehouse):
    table = MergeTable(warehouse, "merged", ["id"])
    table.append("one", spark.range(1))
    with pytest.raises(PySparkException):
        table.append("two", failing(spark.range(1, 3)))
    assert table.read().count() == 1
    table.append("two", spark.range(1, 3))
    assert table.read().count() == 3
