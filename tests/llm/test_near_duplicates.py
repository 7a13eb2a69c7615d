"""Tests for near-duplicate clustering, using a brute-force all-pairs comparison as the reference."""

import random
import re
from itertools import combinations

import pytest

from ledgerloom.llm.chosen_path import (
    min_signature_matches,
    passes_needed,
    trees_needed,
)
from ledgerloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from ledgerloom.llm.queries import near_duplicate_documents
from tests.broadcasts import broadcast_rows
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text


def brute_force_clusters(rows, size, min_percent):
    def build_shingles(text):
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
        )
        return {
            " ".join(words[n : n + size])
            for n in range(max(len(words) - size, 0) + 1)
            if words
        }

    shingle_sets = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    parents = {}

    def find_root(doc_id):
        return find_root(parents[doc_id]) if doc_id in parents else doc_id

    for (id_a, set_a), (id_b, set_b) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if 100 * min(len(set_a), len(set_b)) >= min_percent * max(
            len(set_a), len(set_b)
        ) and find_root(id_a) != find_root(id_b):
            overlap = len(set_a & set_b)
            if 100 * overlap >= min_percent * (len(set_a) + len(set_b) - overlap):
                parents[max(find_root(id_a), find_root(id_b))] = min(
                    find_root(id_a), find_root(id_b)
                )
    return [
        (doc_id, len(shingles), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def make_edge_case_corpus():
    rng = random.Random(0)
    base_words = generate_text(1, 120).split()
    chain_words = generate_text(2, 600).split()

    def make_variant(num_edits):
        edit_positions = set(rng.sample(range(len(base_words)), num_edits))
        return " ".join(
            f"new{rng.random()}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        )

    texts = [
        make_variant(num_edits) for num_edits in (1, 2, 3, 4, 5) for _ in range(30)
    ] + [" ".join(base_words)] * 100
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 480, 7)]
    # Threshold boundary cases: these pairs share exactly 85 and 84 of 100 shingles.
    texts += [
        " ".join(generate_text(seed, 102).split()[:n])
        for seed, prefix_len in ((3, 87), (4, 86))
        for n in (102, prefix_len)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "Two Words",
        "two\x0bwords",
        "two\xa0words",
        "É",
        "é",
    ]
    texts += [generate_text(5, 60_000), generate_text(5, 59_000)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [*rows, *rows[:3], (None, " ".join(base_words))]


@pytest.mark.parametrize("leaf_size", [128, 6])
def test_clusters_match_brute_force(spark, leaf_size):
    rows = make_edge_case_corpus()
    result_df = find_near_duplicate_groups(
        documents(spark, rows), shingle_words=3, min_percent=85, leaf_size=leaf_size
    )
    assert_same_rows(result_df.collect(), brute_force_clusters(rows, 3, 85))


def test_skewed_doc_id_links_near_duplicates_of_all_its_texts(spark):
    rows = [(50, generate_text(seed, 40)) for seed in range(150)]
    rows += [
        (
            doc_id,
            f"{generate_text(doc_id if doc_id % 9 == 0 else 1000 + doc_id, 40)} end",
        )
        for doc_id in range(1, 301)
    ]
    actual = find_near_duplicate_groups(
        documents(spark, rows), shingle_words=3, min_percent=85
    ).collect()
    assert_same_rows(actual, brute_force_clusters(rows, 3, 85))
    assert {row.doc_id for row in actual if row.component_id == 9} == {
        50,
        *range(9, 150, 9),
    }


def test_tree_nodes_are_not_broadcast(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id // 2, 80)} end{doc_id}")
        for doc_id in range(200)
    ]
    with broadcast_rows(spark) as broadcast_sizes:
        deduplicated = drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in deduplicated) == list(range(0, 200, 2))
    assert 0 < max(broadcast_sizes) <= len(rows)


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    assert_same_rows(
        near_duplicate_documents(spark, sample_dir).collect(),
        brute_force_clusters(sample_texts.items(), 3, 85),
    )


def test_higher_recall_larger_corpus_or_lower_threshold_needs_more_trees():
    assert (
        1
        == trees_needed(100, 0.999)
        < trees_needed(85, 0.9)
        < trees_needed(85, 0.999)
        < trees_needed(80, 0.999)
    )
    assert trees_needed(85, 0.999, passes_needed(0)) < trees_needed(
        85, 0.999, passes_needed(10**10)
    )
    assert (
        min_signature_matches(80, 0.999)
        < min_signature_matches(85, 0.999)
        < 0.7 * min_signature_matches(100, 0.999)
    )


def test_rejects_invalid_similarity_threshold(spark):
    with pytest.raises(ValueError, match="min_percent"):
        drop_near_duplicates(documents(spark, []), min_percent=0)
