"""Tests for Merkle tree fingerprints, using a pure Python implementation as the reference."""

import hashlib
import re

from pyspark.sql.functions import col

from ledgerloom.llm.fingerprints import (
    fingerprint,
    tree_similarity,
    locate_edits,
    with_merkle_trees,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text


def expected_root_hash(text):
    def sha256_hex(content):
        return hashlib.sha256(content.encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        leaf_hashes = "".join(
            sha256_hex(f"sentence:{sentence}")
            for sentence in re.split("(?<=[.!?] )", paragraph)
        )
        sections[-1] += (paragraph_hash := sha256_hex(f"paragraph:{leaf_hashes}"))
        if paragraph_hash[0] in "01" or not paragraph.strip():
            sections.append("")
    return sha256_hex(
        "root:"
        + "".join(sha256_hex(f"section:{hashes}") for hashes in sections if hashes)
    )


def test_root_hashes_match_reference_and_are_unique_per_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\na",
        "a\nb\n",
        "ab",
        "a. ",
        generate_text(1, 900),
        "\n".join(map(str, range(100_000))),
    ]
    rows = [*enumerate(texts), (None, "ab"), (None, "ab")]
    actual = fingerprint(documents(spark, rows)).select("doc_id", "tree.root").collect()
    assert_same_rows(
        actual, [(doc_id, expected_root_hash(text)) for doc_id, text in rows]
    )
    assert len({row.root for row in actual}) == len({text or "" for text in texts})


def test_similarity_matches_hand_computed_values(spark):
    cases = [
        (None, "", 1.0),
        ("abc\nde", "abc\nde", 1.0),
        ("abc", "abd", 0.0),
        ("ab. cd", "ab. xyz", 2 * 4 / (7 + 8)),
        ("", "\n", 0.0),
        ("abc\nde", "abc\nxyzw", 2 * 3 / (6 + 8)),
        ("abc\nde", "de\nabc\nde", 2 * 5 / (6 + 6)),
    ]
    pairs_df = with_merkle_trees(
        spark.createDataFrame(cases, ["one", "other", "tree"]),
        tree="one",
        theirs="other",
    )
    assert_same_rows(
        pairs_df.select(
            "one", "other", tree_similarity(col("tree"), col("theirs"))
        ).collect(),
        cases,
    )


def test_locates_edits_and_keeps_unedited_section_hashes_stable(spark):
    lines = generate_text(1, 3000).split("\n")
    edited_lines = [*lines[:10], "inserted", *lines[10:50], "changed", *lines[51:]]
    before_df = fingerprint(
        documents(
            spark, [(1, "\n".join(lines)), (2, "same"), (None, "same"), (3, "gone")]
        )
    )
    after_df = fingerprint(
        documents(spark, [(1, "\n".join(edited_lines)), (2, "same"), (None, "same")])
    )
    expected = [
        (1, "added", 10),
        (1, "removed", 50),
        (1, "added", 51),
        (3, "removed", 0),
    ]
    assert_same_rows(
        locate_edits(before_df, after_df).select("doc_id", "change", "line").collect(),
        expected,
    )
    old_hashes, new_hashes = (
        set(df.where("doc_id = 1").select("tree.sections.hash").first()[0])
        for df in (before_df, after_df)
    )
    assert len(old_hashes) > 6 and len(old_hashes - new_hashes) <= 3


def test_empty_input_returns_no_rows(spark):
    empty_df = fingerprint(documents(spark, []))
    assert locate_edits(empty_df, empty_df).collect() == []
