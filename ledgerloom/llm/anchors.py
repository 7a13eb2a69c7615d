"""Partitioning of corpus suffixes into small groups, so that suffixes with a common prefix are co-located.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* is its minimizer: the smallest hash among
its substrings of a fixed, shorter length (Roberts et al., Bioinformatics 2004). Equal windows have equal
anchors, as do most adjacent ones. Each anchor is assigned a *route* that determines how its windows are grouped:

- An anchor found in only one document gets no route, as no other document can contain its windows.
- Most anchors are routed to one of the text regions that contain them. The anchors of a duplicated
  passage select the same region, so the passage is shuffled as one contiguous span.
- An anchor whose load exceeds ``popular`` is its own route, spreading a heavily duplicated passage across tasks.
- If the load exceeds ``crowded``, each window is routed individually by its own hash.

Hashes are used only for routing. A collision shuffles some extra windows but does not affect the result.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerloom.llm.batches import to_binary_array, mark_group_starts, flatten_binary
from ledgerloom.llm.suffix_array import WORD_BYTES, word_shifts, words_at

# Schemas for a shard's per-bucket anchor statistics and assigned routes. Binary columns hold packed integer arrays.
ANCHOR_STATS_SCHEMA = "bucket bigint, shard bigint, anchors binary, regions binary, holders binary, loads binary"
ROUTES_SCHEMA = "shard bigint, bucket bigint, anchors binary, routes binary"
BY_WINDOW, BY_ANCHOR = 0, 1

_CHUNK_BYTES = 2**15
_REGION_BYTES = 2**12
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_BITS = np.uint64(32)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor: document row, start offset in the shard and window count."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def anchor_length(length: int) -> int:
    """Return an anchor length long enough to rarely match unrelated texts, yet short enough to cover many windows."""
    return max(WORD_BYTES, length * 3 // 5)


def anchors_per_byte(length: int) -> float:
    """Return the expected density of anchors in text."""
    return 2 / (length - anchor_length(length) + 2)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> _HALF_BITS)


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes, in order of start offset."""
    words = words_at(data)
    count = len(data) - length + 1
    hashes = np.zeros(count, np.uint64)
    for shift in word_shifts(length):
        hashes = _mix_hash(hashes ^ words[shift : shift + count])
    return _mix_hash(hashes)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def iter_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, buckets: int
) -> Iterator[AnchorRuns]:
    """Yield the anchor runs of concatenated documents, chunk by chunk. An anchor's upper 32 bits are its bucket."""
    for base in range(0, len(data) - length + 1, _CHUNK_BYTES):
        hashes = substring_hashes(
            data[base : base + _CHUNK_BYTES + length - 1], anchor_length(length)
        )
        minimizers = _sliding_minimum(hashes, length - anchor_length(length) + 1)
        is_run_start = mark_group_starts(minimizers)
        ends = (
            offsets[
                slice(
                    *np.searchsorted(offsets, [base, base + len(minimizers) + length])
                )
            ]
            - base
        )
        boundaries = np.concatenate([ends, ends - length + 1])
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(minimizers))]] = (
            True
        )
        starts = np.flatnonzero(is_run_start)
        rows = np.searchsorted(offsets, starts + base, side="right") - 1
        anchors = (minimizers[starts] % np.uint64(buckets << 32)).view(np.int64)
        runs = AnchorRuns(
            rows, starts + base, np.diff(starts, append=len(minimizers)), anchors
        )
        is_within_document = runs.start + length <= offsets[rows + 1]
        if is_within_document.any():
            yield AnchorRuns(*(column[is_within_document] for column in runs))


def take_census(shard: pa.Table, length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Yield per-anchor statistics for a shard: minimum region hash, document count (capped at 2) and load."""
    data, offsets = flatten_binary(shard["bytes"])
    chunks = list(iter_anchor_runs(data, offsets, length, buckets))
    if not chunks:
        return
    runs = AnchorRuns(*map(np.concatenate, zip(*chunks)))
    region_keys = (
        shard["row_key"].to_numpy()[runs.row]
        + (runs.start - offsets[runs.row]) // _REGION_BYTES
    )
    regions = np.maximum(
        _mix_hash(region_keys.view(np.uint64)).astype(np.uint32), BY_ANCHOR + 1
    )
    # A run exceeds the window length only in periodic text, where it counts as ceil(windows / length) runs.
    loads = -(-runs.windows // length)

    order = np.argsort(runs.anchor)
    starts = np.flatnonzero(mark_group_starts(runs.anchor[order]))
    anchors = runs.anchor[order[starts]]
    rows = runs.row[order]
    arrays = {
        "anchors": anchors.astype(np.uint32),
        "regions": np.minimum.reduceat(regions[order], starts),
        "holders": 1
        + (
            np.minimum.reduceat(rows, starts) < np.maximum.reduceat(rows, starts)
        ).astype(np.uint8),
        "loads": np.minimum(
            np.add.reduceat(loads[order], starts), np.iinfo(np.uint16).max
        ).astype(np.uint16),
    }
    yield _pack_batch(
        "bucket", anchors >> 32, {"shard": shard["shard"][0].as_py()}, arrays
    )


def choose_routes(
    bucket: pa.Table, popular: int, crowded: int
) -> Iterator[pa.RecordBatch]:
    """Assign routes to a bucket's anchors that occur in multiple documents, and yield them grouped by shard."""
    anchors = _unpack_column(bucket, "anchors", np.uint32)
    shards = _repeat_per_anchor(bucket, "shard")
    sorted_keys = np.sort(
        anchors.astype(np.uint64) << _HALF_BITS
        | np.arange(len(anchors), dtype=np.uint64)
    )
    order = sorted_keys.astype(np.uint32)
    starts = np.flatnonzero(mark_group_starts(sorted_keys >> _HALF_BITS))
    doc_counts = np.add.reduceat(
        _unpack_column(bucket, "holders", np.uint8)[order], starts, dtype=np.int64
    )
    loads = np.add.reduceat(
        _unpack_column(bucket, "loads", np.uint16)[order], starts, dtype=np.int64
    )
    group_routes = np.minimum.reduceat(
        _unpack_column(bucket, "regions", np.uint32)[order], starts
    )
    group_routes[loads > popular], group_routes[loads > crowded] = BY_ANCHOR, BY_WINDOW

    group_sizes = np.diff(starts, append=len(order))
    routes = np.empty_like(anchors)
    is_shared = np.empty(len(anchors), bool)
    routes[order], is_shared[order] = np.repeat(group_routes, group_sizes), np.repeat(
        doc_counts > 1, group_sizes
    )
    if is_shared.any():
        arrays = {"anchors": anchors[is_shared], "routes": routes[is_shared]}
        yield _pack_batch(
            "shard", shards[is_shared], {"bucket": bucket["bucket"][0].as_py()}, arrays
        )


def read_routes(route_table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a shard's shared anchors and their routes."""
    anchors = _repeat_per_anchor(route_table, "bucket") << 32 | _unpack_column(
        route_table, "anchors", np.uint32
    )
    return anchors, _unpack_column(route_table, "routes", np.uint32)


def _pack_batch(
    key_col: str,
    keys: np.ndarray,
    constants: dict[str, int],
    arrays: dict[str, np.ndarray],
) -> pa.RecordBatch:
    """Pack each run of equal keys into one row. Unpacked rows would make the shuffle five times as large."""
    starts = np.flatnonzero(mark_group_starts(keys))
    columns = {key_col: keys[starts]} | {
        name: np.full(len(starts), value) for name, value in constants.items()
    }
    offsets = np.append(starts, len(keys))
    return pa.record_batch(
        columns
        | {name: to_binary_array(values, offsets) for name, values in arrays.items()}
    )


def _unpack_column(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    return flatten_binary(table[column])[0].view(dtype)


def _repeat_per_anchor(table: pa.Table, column: str) -> np.ndarray:
    return np.repeat(
        table[column].to_numpy(), np.diff(flatten_binary(table["anchors"])[1]) // 4
    )
