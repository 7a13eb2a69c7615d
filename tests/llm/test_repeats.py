"""Tests for suffix arrays and repeated passage removal, using brute force as the reference."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import repeats
from ledgerloom.llm.queries import repeated_passages
from ledgerloom.llm.repeats import remove_repeated_spans, drop_repeated_passages
from ledgerloom.llm.suffix_array import repeated_windows, suffix_array
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)


def brute_force_remove_repeats(rows, length=50):
    """Yield (doc_id, text, removed spans, retained bytes) per row by indexing every window of ``length`` bytes."""
    texts = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(texts):
        for start in range(len(data) - length + 1):
            min_rank_by_window.setdefault(data[start : start + length], rank)
    for row, (rank, data) in zip(rows, texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_rank_by_window[data[start : start + length]] < rank:
                removal_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield *row, spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def make_edge_case_corpus():
    rng = random.Random(1)
    passage = generate_text(0, 60)
    long_text = generate_text(1, 30_000)
    texts = [
        f"{generate_text(10 + n, 12)} {passage[rng.randrange(40) :]} {generate_text(500 + n, 9)}"
        for n in range(300)
    ]
    texts += [passage] * 300 + [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[7:90_000] + "!" + long_text[90_000:],
    ]
    texts += [
        "a" * 100_000,
        "a" * 49,
        "a" * 50,
        "ab" * 40_000,
        "ba" * 30,
        "é" + "q" * 49,
        "©" + "q" * 49 + "è",
    ]
    texts += [
        generate_text(2, 20) * 3,
        generate_text(3, 40)[:30],
        generate_text(3, 40)[30:60],
        generate_text(3, 40)[:60],
    ]
    rows = list(zip(rng.sample(range(-400, 400), len(texts)), texts))
    return [
        *rows,
        (None, passage),
        (None, generate_text(4, 20)),
        (900, generate_text(5, 20)),
        (900, generate_text(5, 20)),
        (900, passage),
    ]


@given(st.lists(st.integers(1, 3), max_size=120), st.sampled_from([1, 2**29]))
@settings(deadline=None, database=None)
def test_suffix_array_sorts_all_suffixes(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64) * scale).tolist() == expected


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"shard_bytes": 20_000, "popular": 3, "crowded": 40},
        {"min_bytes": 8, "crowded": 1},
    ],
)
def test_span_removal_matches_brute_force_on_every_code_path(
    spark, spread_out, options
):
    rows = make_edge_case_corpus()
    deduplicated = remove_repeated_spans(documents(spark, rows), **options).collect()
    actual = [
        (*row.document[:2], [tuple(span) for span in row.removed], row.kept_bytes)
        for row in deduplicated
    ]
    assert_same_rows(
        actual, brute_force_remove_repeats(rows, options.get("min_bytes", 50))
    )


def test_long_single_character_run_is_sorted_in_bounded_chunks(monkeypatch):
    chunk_sizes, count = [], 20_000

    def spy_repeated_windows(data, *args):
        chunk_sizes.append(len(data))
        return repeated_windows(data, *args)

    monkeypatch.setattr(repeats, "repeated_windows", spy_repeated_windows)
    windows = pa.record_batch(
        {
            "route": [7] * count,
            "doc_id": [1] * (count - 1) + [2],
            "bytes": [b"a" * 50] * count,
        }
    )
    repeat_mask = np.concatenate(
        [is_repeat for _, is_repeat in repeats._mark_repeats_in_parts([windows], 50)]
    )
    assert np.flatnonzero(repeat_mask).tolist() == [50 * (count - 1)]
    assert max(chunk_sizes) < 70_000


def test_duplicate_rows_exceeding_shard_size_are_processed_once(spark, monkeypatch):
    passage = generate_text(0, 30)
    row_counts = []
    original_cut_in_shards = repeats._cut_in_shards

    def spy_cut_in_shards(df, **options):
        row_counts.append(df.count())
        return original_cut_in_shards(df, **options)

    monkeypatch.setattr(repeats, "_cut_in_shards", spy_cut_in_shards)
    rows = [
        (1, passage),
        (2, f"{generate_text(1, 20)} {passage}"),
        (None, passage),
        (None, None),
    ] * 200 + [(2, ""), (3, "x")]
    deduplicated = remove_repeated_spans(
        documents(spark, rows), shard_bytes=10_000
    ).collect()
    actual = [
        (*row.document[:2], [tuple(span) for span in row.removed], row.kept_bytes)
        for row in deduplicated
    ]
    assert_same_rows(actual, brute_force_remove_repeats(rows))
    assert row_counts == [6]


def test_query_matches_brute_force_and_scans_input_once(
    spark, sample_dir, sample_texts
):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, text, spans, retained in brute_force_remove_repeats(
            list(sample_texts.items())
        )
    ]
    result_df = repeated_passages(spark, sample_dir)
    assert_same_rows(result_df.collect(), expected)
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1


def test_preserves_columns_and_utf8_character_boundaries(spark):
    shared = "q" * 49
    input_df = documents(
        spark,
        [
            (1, f"é{shared}"),
            (2, f"one ©{shared} two"),
            (3, f" é{shared}\n"),
            (4, None),
            (5, ""),
        ],
    )
    result_df = drop_repeated_passages(input_df)
    assert result_df.dtypes == input_df.dtypes
    expected = [(1, f"é{shared}", 50), (2, "one  two", 8), (4, None, None), (5, "", 0)]
    assert_same_rows(
        result_df.collect(), [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected]
    )


def test_handles_empty_input_and_rejects_short_windows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 8"):
        remove_repeated_spans(documents(spark, []), min_bytes=7)
