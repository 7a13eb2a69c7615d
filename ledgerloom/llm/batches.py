"""Working on Arrow batches inside tasks, in portions whose size does not depend on the session's settings."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

MAX_BATCH_BYTES = 2 * 2**20
_ROWS_PER_BATCH = 10_000


def count_rows_within_limit(values: pa.Array, max_bytes: int) -> int:
    """How many of the first values fit into ``max_bytes``; one at least."""
    sizes = np.cumsum(pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64)
    return max(int(np.searchsorted(sizes, max_bytes, side="right")), 1)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold at most ``max_bytes`` of a column, or a single longer value."""
    for batch in batches:
        while batch.num_rows:
            count = count_rows_within_limit(batch[column], max_bytes)
            yield batch.slice(0, count)
            batch = batch.slice(count)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive items of these lengths start, followed by where the last one ends."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])


def flatten_binary(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null binary values end to end, and the offsets of the values in them."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = values.buffers()
    width = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(offset_buffer, width, len(values) + values.offset + 1)[
        values.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``items`` between neighbouring offsets as binary values, without a copy."""
    byte_offsets = (
        pa.array(np.asarray(offsets) * items.itemsize).cast(pa.int32()).buffers()[1]
    )
    data = pa.py_buffer(np.ascontiguousarray(items))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each place is the first, or differs from the one before in any column."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def map_groups(
    rows: DataFrame,
    key: str,
    work: Callable[[pa.RecordBatch], Iterable[tuple]],
    *names: str,
) -> DataFrame:
    """Give ``work`` the rows of each bigint key, which must be few, and gather the tuples of numbers that it yields.

    Unlike ``applyInArrow``, this passes many groups to Python in one batch, so tiny groups cost little.
    """

    def pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(mark_group_starts(keys)), len(keys)]
            ):
                yield keys[start], batch.slice(start, end - start)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = (
            [piece for _, piece in group]
            for _, group in groupby(pieces(batches), itemgetter(0))
        )
        results = (row for group in groups for row in work(pa.concat_batches(group)))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(np.array(chunk, np.int64).T), names=names)

    schema = ", ".join(f"{name} bigint" for name in names)
    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)
