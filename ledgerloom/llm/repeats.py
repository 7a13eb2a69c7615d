"""Exact substring deduplication: use suffix arrays to remove spans that also occur in an earlier document.

Only suffixes that share their first ``min_bytes`` need to be adjacent, so the corpus suffix array is
built in independent parts. Spark partitions the suffixes by content (see ``anchors``), in *segments*
of consecutive suffixes. Tasks sort each part with the difference-cover algorithm and compare adjacent
suffixes byte for byte (see ``suffix_array``). Only this exact comparison marks a repeat.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, pmod, size, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.functions.aggregates import or_zero
from ledgerloom.llm import anchors
from ledgerloom.llm.batches import (
    to_binary_array,
    mark_group_starts,
    flatten_binary,
    lengths_to_offsets,
    count_rows_within_limit,
)
from ledgerloom.llm.corpus import as_struct, doc_id, utf8_bytes, with_new_text
from ledgerloom.llm.suffix_array import WORD_BYTES, repeated_windows, mark_window_starts
from ledgerloom.operators.duplicates import first_copies
from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.storage import stage

SHARD_BYTES = 4 * 2**20
# Occurrence thresholds above which an anchor is treated as frequent (POPULAR) or skewed (CROWDED).
POPULAR, CROWDED = 256, 4096

_ANCHORS_PER_BUCKET = 500_000
# Small enough for a part to be sorted within the CPU cache.
_PART_BYTES = 2**16
# Batch size for deduplicating a shard's skewed windows locally.
_BATCH_BYTES = 2**20
_MAX_DOC_ID = 2**63 - 1
# Per-row overhead on top of the text, so that a shard of empty texts is bounded too.
_BYTES_PER_ROW = 32
_ROW_KEY_COLUMNS = ["doc_id", "row_key"]

# A segment with null bytes is a known repeat and bypasses the suffix sort.
_SEGMENT_SCHEMA = "route bigint, doc_id bigint, row_key bigint, start bigint, end bigint, bytes binary"
_SPAN_SCHEMA = "doc_id bigint, row_key bigint, start bigint, end bigint"
_RESULT_SCHEMA = "removed array<struct<start: bigint, end: bigint>>, kept_bytes binary, kept_text string"


def remove_repeated_spans(
    documents: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = SHARD_BYTES,
    popular: int = POPULAR,
    crowded: int = CROWDED,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` UTF-8 window that also occurs in a document with a smaller id.

    Each output row has ``document``, a struct of the input columns; ``removed``, the maximal removed
    byte ranges with exclusive ends; ``kept_bytes``; and ``kept_text``, which also drops partially
    removed characters. Matches are evaluated on the original input and never span documents.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Repeats within a
    document or between rows with the same id are kept. Null ids sort last. Texts are never
    truncated, other columns may have any name, and empty input returns an empty result.
    The last three parameters tune memory use and load balancing without affecting the result.
    """
    if min_bytes < WORD_BYTES:
        raise ValueError(f"min_bytes must be at least {WORD_BYTES}")
    rows = documents.select(
        as_struct(documents).alias("document"), doc_id(), "text"
    ).select(
        coalesce("doc_id", lit(_MAX_DOC_ID)).alias("doc_id"),
        xxhash64("doc_id", "text").alias("row_key"),
        utf8_bytes().alias("bytes"),
        col("document").withField("text", F.left("text", lit(0))).alias("document"),
    )
    total_bytes, max_duplicate_bytes = _measure_input_bytes(rows)
    remove_repeats = partial(
        _cut_in_shards,
        length=min_bytes,
        n_shards=total_bytes // shard_bytes + 1,
        buckets=int(total_bytes * anchors.anchors_per_byte(min_bytes))
        // _ANCHORS_PER_BUCKET
        + 1,
        choose_routes=partial(anchors.choose_routes, popular=popular, crowded=crowded),
    )
    if max_duplicate_bytes <= shard_bytes:
        result_df = remove_repeats(rows)
    else:
        # Duplicate rows hash to the same shard and would overflow it, so process one copy and join the result back.
        distinct_result_df = remove_repeats(
            first_copies(rows, _ROW_KEY_COLUMNS, "row_key")
        ).drop("document", "bytes")
        result_df = lookup_join(rows, stage(distinct_result_df), *_ROW_KEY_COLUMNS)
    text = concat("document.text", col("bytes").cast("string"))
    return result_df.withColumn(
        "document", col("document").withField("text", text)
    ).drop(*_ROW_KEY_COLUMNS, "bytes")


def drop_repeated_passages(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Apply :func:`remove_repeated_spans` and return the documents with their original columns.

    Documents reduced to empty or whitespace-only text are dropped. Those with nothing removed are kept unchanged.
    """
    deduped_df = remove_repeated_spans(documents, min_bytes)
    return with_new_text(
        deduped_df.where((size("removed") == 0) | col("kept_text").rlike(r"\S")),
        "kept_text",
    )


def _measure_input_bytes(rows: DataFrame) -> tuple[int, int]:
    """Return the total input bytes and the maximum bytes used by the duplicates of any single row."""
    row_size = F.length("bytes") + _BYTES_PER_ROW
    sizes_df = rows.groupBy("row_key").agg(
        F.sum(row_size).alias("all"), F.max(row_size).alias("one")
    )
    return tuple(
        sizes_df.agg(
            or_zero(F.sum("all")), or_zero(F.max(col("all") - col("one")))
        ).first()
    )


def _cut_in_shards(
    rows: DataFrame, length: int, n_shards: int, buckets: int, choose_routes: Callable
) -> DataFrame:
    """Shard the rows and return each with its removed spans and remaining content."""
    # Every step reads all columns of the shards, so that Spark shuffles the texts once and reuses the shuffle files.
    shard = pmod("row_key", lit(n_shards))
    sharded_df = rows.withColumn("shard", shard)
    compute_anchor_stats = partial(anchors.take_census, length=length, buckets=buckets)
    anchor_stats_df = _apply(
        sharded_df, "shard", compute_anchor_stats, anchors.ANCHOR_STATS_SCHEMA
    )
    routes_df = _apply(anchor_stats_df, "bucket", choose_routes, anchors.ROUTES_SCHEMA)
    segments_df = _apply(
        sharded_df,
        "shard",
        partial(_route_shard_segments, length=length, buckets=buckets),
        _SEGMENT_SCHEMA,
        routes_df,
    )
    spans_df = (
        segments_df.repartition("route")
        .sortWithinPartitions("route", "doc_id")
        .mapInArrow(partial(_find_repeated_spans, length=length), _SPAN_SCHEMA)
    )
    output_schema = StructType([*rows.schema, *StructType.fromDDL(_RESULT_SCHEMA)])
    return _apply(
        sharded_df,
        "shard",
        _remove_spans,
        output_schema,
        spans_df.withColumn("shard", shard),
    )


def _apply(
    rows: DataFrame,
    key: str,
    func: Callable[..., Iterable[pa.RecordBatch]],
    schema: StructType | str,
    other_df: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func`` to each ``key`` group, cogrouped with ``other_df`` if given, and combine the output batches."""
    output_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    empty_table = to_arrow_schema(output_schema).empty_table()

    def process_group(*tables: pa.Table) -> pa.Table:
        batches = list(func(*tables))
        return (
            pa.Table.from_batches(batches).cast(empty_table.schema)
            if batches
            else empty_table
        )

    if other_df is None:
        return rows.groupBy(key).applyInArrow(
            lambda group: process_group(group), output_schema
        )
    return (
        rows.groupBy(key)
        .cogroup(other_df.groupBy(key))
        .applyInArrow(lambda left, right: process_group(left, right), output_schema)
    )


def _route_shard_segments(
    shard: pa.Table, replies: pa.Table, length: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's candidate duplicate segments with their routing keys."""
    if not replies.num_rows:
        return
    data, offsets = flatten_binary(shard["bytes"])
    row, start, end, route = map(
        np.concatenate,
        zip(*_iter_routed_segments(data, offsets, replies, length, buckets)),
    )
    text = data.tobytes()
    segments = pa.record_batch(
        {
            "route": route,
            "doc_id": shard["doc_id"].to_numpy()[row],
            "row_key": shard["row_key"].to_numpy()[row],
            "start": start - offsets[row],
            "end": end - offsets[row],
            "bytes": pa.array(
                [text[lo:hi] for lo, hi in zip(start.tolist(), end.tolist())],
                pa.binary(),
            ),
        }
    )
    yield segments.filter(route != anchors.BY_WINDOW)
    yield from _split_skewed_segments(
        segments.filter(route == anchors.BY_WINDOW).sort_by("doc_id"), length
    )


def _iter_routed_segments(
    data: np.ndarray, offsets: np.ndarray, replies: pa.Table, length: int, buckets: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row, start, end and route arrays for the maximal runs of windows that share a route."""
    shared_anchors, routes = anchors.read_routes(replies)
    anchor_index = pd.Index(shared_anchors)
    for runs in anchors.iter_anchor_runs(data, offsets, length, buckets):
        positions = anchor_index.get_indexer(runs.anchor)
        is_shared = positions >= 0
        route = np.where(
            routes[positions] == anchors.BY_ANCHOR, ~runs.anchor, routes[positions]
        )
        group_starts = np.flatnonzero(mark_group_starts(runs.row, is_shared, route))
        end = (
            runs.start[group_starts]
            + np.add.reduceat(runs.windows, group_starts)
            + length
            - 1
        )
        yield tuple(
            column[is_shared[group_starts]]
            for column in (
                runs.row[group_starts],
                runs.start[group_starts],
                end,
                route[group_starts],
            )
        )


def _split_skewed_segments(
    segments: pa.RecordBatch, length: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate skewed segments locally, yielding known repeats as spans and first occurrences as single windows."""
    batch_ids = (
        np.cumsum(pc.binary_length(segments["bytes"]).to_numpy(), dtype=np.int64)
        // _BATCH_BYTES
    )
    for part, is_repeat in _mark_repeats_in_parts(
        [segments.set_column(0, "route", pa.array(batch_ids))], length
    ):
        spans = _repeat_mask_to_spans(part, is_repeat, length)
        yield spans.add_column(0, "route", spans["row_key"]).append_column(
            "bytes", pa.nulls(len(spans), pa.binary())
        )

        data, offsets = flatten_binary(part["bytes"])
        starts = np.flatnonzero(mark_window_starts(offsets, length) & ~is_repeat)
        windows = to_binary_array(
            sliding_window_view(data, length)[starts].ravel(),
            np.arange(len(starts) + 1) * length,
        )
        routes = pa.array(anchors.substring_hashes(data, length)[starts].view(np.int64))
        yield _to_document_spans(part, offsets, starts, starts + length).add_column(
            0, "route", routes
        ).append_column("bytes", windows)


def _mark_repeats_in_parts(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield segments with a mask of the bytes that start a repeat. The input must be sorted by route and id.

    A route may span many parts. Segments that contain a first occurrence are carried over and sorted
    with the next part, while duplicates are discarded, so memory stays bounded for any number of duplicates.
    """
    carryover, carryover_bytes = [], 0
    for batch in batches:
        while batch.num_rows:
            count = count_rows_within_limit(
                batch["bytes"], max(_PART_BYTES, carryover_bytes)
            )
            new_segments = batch.slice(0, count)
            batch = batch.slice(count)
            if carryover and carryover[0]["route"][0] != new_segments["route"][0]:
                carryover, carryover_bytes = [], 0
            part = pa.concat_batches([*carryover, new_segments])
            data, offsets = flatten_binary(part["bytes"])
            is_repeat = repeated_windows(
                data, offsets, part["doc_id"].to_numpy(), length
            )
            yield new_segments, is_repeat[carryover_bytes:]

            sizes = np.diff(offsets)
            route = part["route"].to_numpy()
            repeat_counts = np.add.reduceat(is_repeat, offsets[:-1], dtype=np.int64)
            retained = part.filter(
                (route == route[-1]) & (repeat_counts <= sizes - length)
            )
            # Duplicates within the first document are not marked as repeats, but one copy is enough to match later documents.
            retained = retained.take(
                np.unique(
                    retained["bytes"].dictionary_encode().indices, return_index=True
                )[1]
            )
            carryover = [retained] if retained.num_rows else []
            carryover_bytes = retained["bytes"].total_values_length


def _find_repeated_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    known_spans = []

    def iter_candidate_segments() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known_spans.append(
                batch.filter(batch["bytes"].is_null()).drop_columns(["route", "bytes"])
            )
            yield batch.drop_null()

    for part, is_repeat in _mark_repeats_in_parts(iter_candidate_segments(), length):
        yield _repeat_mask_to_spans(part, is_repeat, length)
        while known_spans:
            yield known_spans.pop()
    yield from known_spans


def _repeat_mask_to_spans(
    segments: pa.RecordBatch, is_repeat: np.ndarray, length: int
) -> pa.RecordBatch:
    """Convert runs of repeated windows to byte spans. No window starts at a segment's end, so runs never cross segments."""
    boundaries = np.flatnonzero(np.diff(is_repeat, prepend=False))
    offsets = lengths_to_offsets(pc.binary_length(segments["bytes"]).to_numpy())
    return _to_document_spans(
        segments, offsets, boundaries[::2], boundaries[1::2] + length - 1
    )


def _to_document_spans(
    segments: pa.RecordBatch, offsets: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.RecordBatch:
    """Convert ranges in the concatenated segments to document-relative ranges."""
    row = np.searchsorted(offsets, start, side="right") - 1
    shift = segments["start"].to_numpy()[row] - offsets[row]
    key_columns = {
        name: segments[name].to_numpy()[row] for name in ("doc_id", "row_key")
    }
    return pa.record_batch(key_columns | {"start": start + shift, "end": end + shift})


def _remove_spans(shard: pa.Table, spans: pa.Table) -> list[pa.RecordBatch]:
    merged_spans: dict[tuple[int, int], list[tuple[int, int]]] = {}
    sorted_spans = (
        spans.sort_by("start").select(["doc_id", "row_key", "start", "end"]).to_pydict()
    )
    for document_id, row_key, start, end in zip(*sorted_spans.values()):
        row_spans = merged_spans.setdefault((document_id, row_key), [])
        if row_spans and start <= row_spans[-1][1]:
            row_spans[-1] = row_spans[-1][0], max(row_spans[-1][1], end)
        else:
            row_spans.append((start, end))

    removed, kept_bytes, kept_texts = [], [], []
    for document_id, row_key, text in zip(
        *shard.select(["doc_id", "row_key", "bytes"]).to_pydict().values()
    ):
        removed.append(row_spans := merged_spans.get((document_id, row_key), []))
        boundaries = [
            0,
            *(boundary for span in row_spans for boundary in span),
            len(text),
        ]
        fragments = [
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        kept_bytes.append(b"".join(fragments))
        kept_texts.append(
            "".join(fragment.decode(errors="ignore") for fragment in fragments)
        )
    columns = {
        **{name: shard[name] for name in (*_ROW_KEY_COLUMNS, "bytes", "document")},
        "removed": pa.array(
            removed, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        ),
        "kept_bytes": pa.array(kept_bytes, pa.binary()),
        "kept_text": pa.array(kept_texts, pa.string()),
    }
    return pa.table(columns).to_batches()
