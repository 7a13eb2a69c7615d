"""Tests that check bin packing plans against exhaustive search and packed sequences by exact round trips."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from ledgerloom.llm.bin_packing import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from ledgerloom.llm.packing import (
    build_sequences,
    split_into_pieces,
    pack_pieces,
    pack_documents,
)
from ledgerloom.llm.queries import packed_pieces
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, packed, generate_text
from tests.settings import setting


def optimal_bin_count(lengths, capacity):
    @cache
    def search(index, free_space):
        if index == len(lengths):
            return len(free_space)
        states = [
            (*free_space[:n], free - lengths[index], *free_space[n + 1 :])
            for n, free in enumerate((*free_space, capacity))
        ]
        return min(
            search(index + 1, tuple(sorted(state)))
            for state in states
            if min(state) >= 0
        )

    return search(0, ())


def count_pattern_items(patterns):
    return sum(
        (
            Counter({length: count * p.bins})
            for p in patterns
            for length, count in p.contents
        ),
        Counter(),
    )


def expected_pieces(ids, capacity):
    ends = range(len(ids), 0, -capacity)[::-1]
    return [
        (piece, max(end - capacity, 0), ids[max(end - capacity, 0) : end])
        for piece, end in enumerate(ends)
    ]


def sequence_sizes(packed_rows):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sizes = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sizes[row.sequence_id]
        sizes[row.sequence_id] += row.length
    return sizes


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, three_item_cases = random.Random(0), 0
    for _ in range(400):
        lengths = rng.choices(
            range(rng.randint(1, 8), rng.randint(12, 25)), k=rng.randint(1, 9)
        )
        fixed, remaining = reduce_by_dominance(Counter(lengths), 24)
        assert count_pattern_items(fixed) + Counter(remaining) == Counter(
            lengths
        ) and all(pattern.room >= 0 for pattern in fixed)
        bin_count = sum(pattern.bins for pattern in fixed) + optimal_bin_count(
            list(Counter(remaining).elements()), 24
        )
        assert bin_count == optimal_bin_count(lengths, 24)
        three_item_cases += any(
            sum(count for _, count in pattern.contents) == 3 for pattern in fixed
        )
    assert three_item_cases


def test_best_fit_on_counts_matches_per_item_best_fit():
    rng = random.Random(1)
    for _ in range(200):
        lengths, free_space = (
            rng.choices(range(1, rng.randint(2, 41)), k=rng.randint(1, 90)),
            [],
        )
        for length in sorted(lengths, reverse=True):
            best_fit = min(
                (free for free in free_space if free >= length), default=None
            )
            free_space.append(
                (40 if best_fit is None else free_space.pop(free_space.index(best_fit)))
                - length
            )
        patterns = best_fit_decreasing(Counter(lengths), 40)
        assert sorted(p.room for p in patterns for _ in range(p.bins)) == sorted(
            free_space
        )
        assert count_pattern_items(patterns) == Counter(lengths)


def test_plan_for_a_trillion_pieces_stays_small():
    rng = random.Random(2)
    counts = {length: rng.randrange(1, 2 * 10**9) for length in range(1, 1025)}
    patterns = plan_bins(counts, 1024)
    assert len(patterns) < 4096 and count_pattern_items(patterns) == counts


def test_packing_preserves_all_tokens_regardless_of_partitioning(
    spark, spread_out, ids_of
):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 3000),
                *(generate_text(n, n % 9) for n in range(90)),
            ]
        ),
        *[(None, "again")] * 3,
    ]
    pieces_df = split_into_pieces(documents(spark, rows), capacity=32)
    packed_df = pack_pieces(
        pieces_df.withColumns(
            {name: pieces_df.piece for name in ("rank", "slice", "row", "offset")}
        ),
        32,
    )
    actual = packed_df.collect()
    expected = [
        (n, *piece)
        for n, text in rows
        for piece in expected_pieces([*ids_of(text), 2], 32)
    ]
    assert_same_rows(
        [row[:5] for row in actual],
        [(*piece[:3], len(piece[3]), packed(piece[3])) for piece in expected],
    )
    sizes = sequence_sizes(actual)
    assert max(sizes.values()) == 32 and sorted(sizes) == list(range(len(sizes)))

    sorted_rows = sorted(actual, key=lambda row: row.offset)
    expected_sequences = [
        (
            n,
            sizes[n],
            b"".join(row.token_ids for row in sorted_rows if row.sequence_id == n),
        )
        for n in sizes
    ]
    assert_same_rows(
        build_sequences(packed_df).drop("pieces").collect(), expected_sequences
    )
    with setting(spark, "spark.sql.shuffle.partitions", 3):
        assert_same_rows(
            pack_pieces(pieces_df, 32).collect(),
            [(*row[:5], *row[-2:]) for row in actual],
        )


def test_packing_with_null_doc_ids_is_independent_of_input_order(spark):
    rows = [(None, generate_text(seed, 12)) for seed in range(60)]
    forward_rows, reverse_rows = (
        pack_documents(documents(spark, docs), capacity=32).collect()
        for docs in (rows, rows[::-1])
    )
    assert_same_rows(forward_rows, reverse_rows)
    assert max(sequence_sizes(forward_rows).values()) == 32


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(split_into_pieces(documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 9), (2, 0, None)], "doc_id bigint, piece int, length bigint"
            ),
            8,
        )


def test_query_matches_reference_tokenizer_and_packs_near_optimally(
    spark, sample_dir, sample_ids
):
    actual = packed_pieces(spark, sample_dir).collect()
    expected = [
        (doc_id, piece, start, len(piece_tokens), zlib.crc32(packed(piece_tokens)))
        for doc_id, ids in sample_ids.items()
        for piece, start, piece_tokens in expected_pieces([*ids, 2], 1024)
    ]
    assert_same_rows([row[:5] for row in actual], expected)
    sizes = sequence_sizes(actual).values()
    lower_bound = max(
        math.ceil(sum(sizes) / 1024), sum(row.length > 512 for row in actual)
    )
    assert max(sizes) == 1024 and len(sizes) <= 1.02 * lower_bound
