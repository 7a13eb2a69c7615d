"""Tests for the edit distance join against a brute-force comparison of all pairs."""

import random

import duckdb
import pytest

from ledgerloom.operators.similarity import edit_distance_join


def make_random_names(seed: int) -> list[tuple[int, str]]:
    """Generate short names, many sharing a prefix or suffix. A three-letter alphabet makes similar pairs common."""
    rng = random.Random(seed)
    templates = ("{}", "{} PVT LTD", "THE {} CO")
    stems = ("".join(rng.choices("ABC", k=rng.randrange(8))) for _ in range(700))
    return sorted(
        {
            (rng.choice([0, 0, 0, 1]), rng.choice(templates).format(stem))
            for stem in stems
        }
    )


def expected_similar_pairs(left, right, max_distance):
    return duckdb.sql(
        """
        SELECT a.g, a.text, b.text, levenshtein(a.text, b.text) AS distance
        FROM (SELECT unnest($1) AS g, unnest($2) AS text) AS a
        JOIN (SELECT unnest($3) AS g, unnest($4) AS text) AS b USING (g)
        WHERE distance BETWEEN 1 AND $5
        """,
        params=[*map(list, zip(*left)), *map(list, zip(*right)), max_distance],
    ).fetchall()


def make_texts_df(spark, names):
    return spark.createDataFrame(names, "group int, text string")


@pytest.mark.parametrize("small_block", [6, 1000])
def test_self_join_finds_each_similar_pair_once(spark, small_block):
    names = make_random_names(0)
    actual = edit_distance_join(
        make_texts_df(spark, names), None, 2, small_block
    ).collect()
    expected = [
        pair for pair in expected_similar_pairs(names, names, 2) if pair[1] < pair[2]
    ]
    assert sorted(
        (group, *sorted(texts), distance) for group, *texts, distance in actual
    ) == sorted(expected)


def test_two_sided_join_finds_longer_and_shorter_texts(spark):
    left = make_random_names(1)
    right = make_random_names(2)
    actual = edit_distance_join(
        make_texts_df(spark, left), make_texts_df(spark, right), 1, small_block=6
    ).collect()
    assert sorted(actual) == sorted(expected_similar_pairs(left, right, 1))


def test_edit_distance_counts_code_points_anywhere_in_long_text(spark):
    long_text = "É\N{BANK}" * 2000
    names = [(0, long_text + "A"), (0, long_text + "\N{BANK}"), (0, "XYZ" + long_text)]
    actual = edit_distance_join(
        make_texts_df(spark, names), None, 2, small_block=1
    ).collect()
    assert actual == [(0, long_text + "A", long_text + "\N{BANK}", 1)]
