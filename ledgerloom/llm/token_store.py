"""A tokenized corpus stored as one stream of token ids, sorted by ``doc_id``, with random access by position.

A store is a directory with ``token_file`` files under ``data`` and a Parquet ``manifest`` that records
each file's offset in the stream. Each task attempt writes to unique file names, and only files from
attempts that Spark commits are listed in the manifest, so executor loss cannot corrupt a store.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, floor, sequence, substring

from ledgerloom.llm.batches import to_binary_array, flatten_binary, split_batches
from ledgerloom.llm.bpe import (
    ID_BYTES,
    ID_TYPE,
    prepare_for_encoding,
    encode_batches,
    load_vocabulary,
)
from ledgerloom.llm.token_file import TokenFile, serialize_token_file
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import RangePartitionedGroups
from ledgerloom.session import get_shuffle_partitions
from ledgerloom.sources.storage import exists, qualify_path, stage

TOKENS_PER_FILE = 2**22

_WRITTEN_FILES_SCHEMA = (
    "first_doc_id bigint, part bigint, file string, n_documents bigint, n_tokens bigint"
)
# Bucket size, in tokens, for the range join between positions and files.
_RANGE_TOKENS = 2**20
# Length of the text prefix in the range partition key, so rows sharing a doc_id can span partitions in sort order.
_BOUND_BYTES = 64


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = 0,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, write them to a new directory and return its manifest.

    Each file holds whole documents and about ``tokens_per_file`` tokens, unless one document is longer.
    A null or empty text is encoded as just ``end_id``. Rows are sorted by ``doc_id``, nulls first, then
    by text. Other columns are ignored, and empty input produces a store with no data files.
    Executors write through Arrow, so the directory must be on a shared mount, HDFS, S3, GCS or Azure storage.
    """
    spark = documents.sparkSession
    vocabulary = load_vocabulary(tokenizer)
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    folder = _get_data_dir(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, dir_path = _resolve_file_system(folder)
        file_system.create_dir(dir_path)
        file_batches = _coalesce_batches(
            encode_batches(batches, vocabulary, end_id), tokens_per_file
        )
        for part, batch in enumerate(
            file_batches, start=TaskContext.get().partitionId() << 32
        ):
            packed, offsets = flatten_binary(batch["token_ids"])
            name = f"{uuid.uuid4().hex}.dac"
            with file_system.open_output_stream(f"{dir_path}/{name}") as file:
                file.writelines(
                    serialize_token_file(
                        batch["doc_id"], offsets[1:] // ID_BYTES, packed.view(ID_TYPE)
                    )
                )
            counts = {
                "n_documents": [batch.num_rows],
                "n_tokens": [len(packed) // ID_BYTES],
            }
            yield pa.record_batch(
                {"first_doc_id": batch["doc_id"][:1], "part": [part], "file": [name]}
                | counts
            )

    partitioned_df = prepare_for_encoding(documents).repartitionByRange(
        "doc_id", substring("bytes", 1, _BOUND_BYTES)
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "bytes")
    files = RangePartitionedGroups.of(
        stage(sorted_df.mapInArrow(write_partition, _WRITTEN_FILES_SCHEMA)),
        [],
        ["first_doc_id", "part"],
    )
    manifest = files.with_running_sums(end=col("n_tokens")).rows.withColumn(
        "start", col("end") - col("n_tokens")
    )
    manifest.select(
        "file", "first_doc_id", "n_documents", "start", "n_tokens"
    ).write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per ``file``: ``first_doc_id``, ``n_documents``, stream offset ``start`` and ``n_tokens``."""
    return spark.read.parquet(f"{path}/manifest")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, stream offset ``start`` and packed ``token_ids``."""
    folder = _get_data_dir(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with _open_token_file(folder, entry["file"]) as token_file:
                doc_ids, end_offsets = token_file.document_index()
                offsets = np.append(0, end_offsets)
                ids = to_binary_array(token_file.all_ids(), offsets)
            doc_batch = pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": entry["start"] + offsets[:-1],
                    "token_ids": ids,
                }
            )
            yield from split_batches([doc_batch], "token_ids")

    files = (
        read_manifest(spark, path)
        .select("file", "start")
        .repartition(get_shuffle_partitions(spark))
    )
    return files.mapInArrow(
        read_partition, "doc_id bigint, start bigint, token_ids binary"
    )


def tokens_at(positions: DataFrame, path: str) -> DataFrame:
    """Look up the ``token_id`` at each distinct stream ``position``. Null and out-of-range positions are dropped."""
    spark = positions.sparkSession
    folder = _get_data_dir(spark, path)
    position = col("position")
    start = col("start")

    def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids = []
            for name, requests in groupby(
                batch.to_pylist(), lambda request: request["file"]
            ):
                with _open_token_file(folder, name) as token_file:
                    token_ids += [
                        token_file[request["position"] - request["start"]]
                        for request in requests
                    ]
            yield pa.record_batch(
                {
                    "position": batch["position"],
                    "token_id": pa.array(token_ids, pa.int64()),
                }
            )

    last_position = start + col("n_tokens") - 1
    buckets = explode(
        sequence(floor(start / _RANGE_TOKENS), floor(last_position / _RANGE_TOKENS))
    )
    requests_df = (
        positions.select(position.cast("bigint"))
        .distinct()
        .withColumn("range", floor(position / _RANGE_TOKENS))
    )
    return (
        lookup_join(
            requests_df,
            read_manifest(spark, path).withColumn("range", buckets),
            "range",
            how="inner",
        )
        .where(position.between(start, last_position))
        .select("file", "start", "position")
        .sortWithinPartitions("position")
        .mapInArrow(fetch_tokens, "position bigint, token_id bigint")
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_tokens = [], 0
    for batch in split_batches(batches, "token_ids", target_tokens * ID_BYTES):
        buffer.append(batch)
        buffered_tokens += batch["token_ids"].total_values_length // ID_BYTES
        if buffered_tokens >= target_tokens:
            yield pa.concat_batches(buffer)
            buffer, buffered_tokens = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _get_data_dir(spark: SparkSession, path: str) -> str:
    return f"{qualify_path(spark, path)}/data"


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop directory URI to an Arrow file system and path."""
    if folder.startswith("file:"):
        return LocalFileSystem(), folder.removeprefix("file:")
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


@contextmanager
def _open_token_file(folder: str, name: str) -> Iterator[TokenFile]:
    file_system, dir_path = _resolve_file_system(folder)
    with file_system.open_input_file(f"{dir_path}/{name}") as file:
        yield TokenFile(file)
