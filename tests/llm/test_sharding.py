"""Tests for Hilbert curve indexing, shard invariants and shard pruning."""

import random
import zlib
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import array, col, lit

from ledgerloom.llm.queries import shard_assignments
from ledgerloom.llm.sharding import (
    assign_shards,
    read_shards,
    shards_to_read,
    with_hilbert_index,
    write_shards,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up import documents


def shard_sizes(rows):
    """Return the row count per shard, asserting that slots are contiguous and in Hilbert curve order."""
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    sizes = Counter()
    for row in sorted_rows:
        assert row.slot == sizes[row.shard]
        sizes[row.shard] += 1
    assert all(
        prev.curve_index <= curr.curve_index for prev, curr in pairwise(sorted_rows)
    )
    return sizes


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    axes = list("xyz"[:dimensions])
    grid_df = spark.createDataFrame(
        list(product(range(2**bits), repeat=dimensions)), axes
    )
    visited = (
        with_hilbert_index(grid_df.withColumn("cell", array(axes)), axes, bits)
        .sort("curve_index")
        .collect()
    )
    assert [row.curve_index for row in visited] == list(range(2 ** (bits * dimensions)))
    assert {
        sum(abs(a - b) for a, b in zip(prev.cell, curr.cell))
        for prev, curr in pairwise(visited)
    } == {1}


def test_balances_weights_with_skew_nulls_and_duplicates(spark, spread_out):
    rng = random.Random(0)
    rows = [
        (n, rng.choice([None, "", "same", "same", "x" * rng.randrange(90)]))
        for n in range(900)
    ]
    rows += [(None, "a")] * 9
    df = documents(spark, rows).withColumn("lang", lit(None).cast("string"))
    actual = assign_shards(
        df, ["lang", "text", "n_chars"], 7, weight=col("n_chars")
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.weight) for row in actual],
        [(*row, "weight") for row in rows],
    )
    weights = [
        sum(row.n_chars or 1 for row in actual if row.shard == shard)
        for shard in shard_sizes(actual)
    ]
    assert len(weights) == 7 and all(
        abs(weight - sum(weights) / 7) < 90 for weight in weights
    )


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    points_df = spark.range(4096).selectExpr(
        "id AS doc_id", "id % 64 AS x", "exp(id DIV 64) AS y"
    )
    path = str(tmp_path / "shards")
    bounds_df = write_shards(assign_shards(points_df, ["x", "y"], 16), ["x", "y"], path)
    assert {row.n_rows for row in bounds_df.collect()} == {256}
    ranges = {"x": (3, 9), "y": (1.0, 100.0)}
    filters = [{name: ranges[name]} for name in ranges] + [ranges]
    assert [
        len(shards_to_read(spark, path, range_filter)) for range_filter in filters
    ] == [4, 4, 1]
    assert read_shards(spark, path, ranges).count() == 7 * 5


def test_handles_empty_input_and_rejects_invalid_arguments(spark, tmp_path):
    path = str(tmp_path / "shards")
    write_shards(assign_shards(documents(spark, []), ["text"], 4), ["text"], path)
    assert read_shards(spark, path, {}).collect() == []
    with pytest.raises(ValueError, match="Sharding needs"):
        assign_shards(documents(spark, []), [], 4)


def test_query_balances_shards_by_row_count(spark, sample_dir, sample_texts):
    actual = shard_assignments(spark, sample_dir).collect()
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for n, text in sample_texts.items()
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    sizes = shard_sizes(actual)
    assert (
        list(sizes) == list(range(16))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


@pytest.mark.parametrize("name", ["row", "weight"])
def test_dimension_names_do_not_collide_with_internal_columns(spark, name):
    df = spark.range(40).selectExpr("id AS doc_id", f"100 - id AS {name}")
    assignments = assign_shards(df, [name], shards=4).sort(name).collect()
    assert [(row.shard, row.slot) for row in assignments] == [
        divmod(index, 10) for index in range(40)
    ]
