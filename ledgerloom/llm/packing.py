"""Pack documents into as few training sequences as possible, splitting only those that exceed the capacity.

The whole corpus is treated as one bin packing problem. Spark builds a histogram of piece lengths, with at
most ``capacity`` entries, from which ``bin_packing`` computes a plan. Each piece is then placed by its rank
among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from ledgerloom.functions.aggregates import or_zero
from ledgerloom.llm.batches import to_binary_array, flatten_binary, lengths_to_offsets
from ledgerloom.llm.bin_packing import BinPattern, plan_bins
from ledgerloom.llm.bpe import (
    ID_BYTES,
    ID_TYPE,
    prepare_for_encoding,
    encode_batches,
    load_vocabulary,
    token_count,
)
from ledgerloom.llm.corpus import as_struct
from ledgerloom.session import get_shuffle_partitions
from ledgerloom.sources.storage import stage

SEQUENCE_CAPACITY = 1024

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    documents: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    tokenizer: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of ``capacity`` tokens.

    Only the first piece may be shorter. Each piece has ``doc_id``, a zero-based ``piece`` index, its
    ``start`` token offset in the document, its ``length`` and the packed ``token_ids``. A null or empty
    text produces one piece containing only ``end_id``. Rows are processed independently, so null and
    duplicate ids pass through.
    """
    vocabulary = load_vocabulary(tokenizer)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encode_batches(batches, vocabulary, end_id):
            token_bytes, offsets = flatten_binary(batch["token_ids"])
            token_counts = np.diff(offsets) // ID_BYTES
            piece_counts = -(-token_counts // capacity)
            row_index = np.repeat(np.arange(len(token_counts)), piece_counts)
            piece_index = (
                np.arange(len(row_index)) - lengths_to_offsets(piece_counts)[row_index]
            )
            end = (
                token_counts[row_index]
                - (piece_counts[row_index] - 1 - piece_index) * capacity
            )
            length = np.minimum(end, capacity)
            token_ids = to_binary_array(
                token_bytes.view(ID_TYPE), lengths_to_offsets(length)
            )
            columns = (
                batch["doc_id"].take(row_index),
                piece_index.astype(np.int32),
                end - length,
                length,
                token_ids,
            )
            yield pa.record_batch(
                list(columns), names=["doc_id", "piece", "start", "length", "token_ids"]
            )

    return prepare_for_encoding(documents).mapInArrow(split_batches, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    hash_columns: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    The input needs ``doc_id``, ``piece`` and ``length``. Existing ``sequence_id`` and ``offset`` columns
    are replaced, and all others are preserved. Pieces of equal length are ordered by a hash of
    ``hash_columns``, so sequences mix unrelated documents and the result is deterministic. Duplicate
    rows are placed separately, and empty input produces empty output. A null or out-of-range length
    raises an error.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    staged = stage(pieces)
    # Full-length pieces may dominate, so rank each length within hash-range buckets to avoid skew.
    bucket_bits = (4 * get_shuffle_partitions(spark)).bit_length()
    sort_key = xxhash64(*hash_columns)
    bucketed = staged.select(
        as_struct(staged).alias("row"),
        or_zero("length").cast("bigint").alias("length"),
        sort_key.alias("order"),
        shiftright(sort_key, 64 - bucket_bits).alias("slice"),
    )
    bucket_counts = stage(bucketed.groupBy("length", "slice").count())
    length_counts = bucket_counts.groupBy(
        greatest(least("length", lit(capacity + 1)), lit(0))
    ).sum("count")
    placements = spark.createDataFrame(
        _build_placement_table(plan_bins(dict(length_counts.collect()), capacity))
    )

    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - col("count")
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "slice").orderBy(
            "order", "row.doc_id", "row.piece"
        )
    )
    ranked = (
        bucketed.withColumn("in_slice", rank_in_bucket)
        .join(
            bucket_counts.select("length", "slice", bucket_offset.alias("earlier")),
            ["length", "slice"],
        )
        .withColumn("rank", col("earlier") + col("in_slice") - 1)
    )
    relative_rank = col("rank") - col("first_rank")
    return (
        ranked.join(broadcast(placements), "length")
        .where((relative_rank >= 0) & (col("rank") < col("end_rank")))
        .select(
            "row.*",
            (
                col("first_sequence")
                + call_function("div", relative_rank, col("copies"))
            ).alias("sequence_id"),
            (col("first_offset") + relative_rank % col("copies") * col("length")).alias(
                "offset"
            ),
        )
    )


def pack_documents(
    documents: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    tokenizer: str | None = None,
    keep_ids: bool = True,
) -> DataFrame:
    """Run :func:`split_into_pieces`, add an ``ids_crc32`` checksum to each piece, then run :func:`pack_pieces`.

    The checksum is part of the hash key, so different texts with the same id or a null id are
    distributed across all tasks and ordered deterministically. Other input columns are ignored.
    """
    pieces = split_into_pieces(documents, capacity, tokenizer).withColumn(
        "ids_crc32", crc32("token_ids")
    )
    return pack_pieces(
        pieces if keep_ids else pieces.drop("token_ids"),
        capacity,
        ("doc_id", "piece", "ids_crc32"),
    )


def build_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with ``n_tokens``, ``token_ids`` and the ordered ``pieces``.

    Each entry of ``pieces`` has ``offset``, ``doc_id`` and ``piece``, which can be used to build attention masks.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "piece", "token_ids"))
    )
    token_ids = aggregate(
        "parts", lit(b""), lambda acc, piece: concat(acc, piece["token_ids"])
    )
    piece_metadata = transform("parts", lambda piece: piece.dropFields("token_ids"))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id", token_ids.alias("token_ids"), piece_metadata.alias("pieces")
        )
        .select(
            "sequence_id",
            token_count("token_ids").alias("n_tokens"),
            "token_ids",
            "pieces",
        )
    )


def _build_placement_table(patterns: list[BinPattern]) -> pa.Table:
    """Return one row per pattern and piece length, with its rank range and its starting sequence and offset."""
    placements = []
    next_rank = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.contents:
            placements.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + copies * pattern.bins,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += copies * pattern.bins
            offset += copies * length
        sequence_id += pattern.bins
    columns = np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return pa.table(list(columns), names=_PLACEMENT_COLUMNS)
