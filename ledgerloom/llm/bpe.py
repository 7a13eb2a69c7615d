"""Byte-level BPE encoding and decoding by splitting at forced boundaries.

If a byte pair appears in no vocabulary token, no merge can join it, so it always forms a token
boundary. Together with the pre-tokenizer's word boundaries, these split a text into short fragments
that are encoded independently and concatenated. Most fragments repeat, so they are deduplicated
within each batch and then encoded with vectorized operations.

Token ids are packed into one binary value per text as little-endian uint32. Trainers read this
format directly, and Spark can slice, concatenate and hash it without unpacking.
"""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    conv,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from ledgerloom.llm.batches import (
    to_binary_array,
    mark_group_starts,
    flatten_binary,
    lengths_to_offsets,
    split_batches,
)
from ledgerloom.llm.boundaries import build_char_classifier, mark_word_starts
from ledgerloom.llm.corpus import doc_id, resolve_tokenizer_path, utf8_bytes

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

# Sentinel ranks for merging with the next symbol: lookup pending, no such merge, end of fragment.
_STALE, _NO_MERGE, _END = -1, 2**31 - 2, 2**31 - 1
_FRAGMENT_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class Vocabulary:
    """Array representation of a byte-level BPE tokenizer. ``pairs`` and ``merged`` are ordered by merge rank."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    special_ids: dict[bytes, int]
    is_forced_cut: np.ndarray


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a ``tokenizers`` JSON file. Raise ``ValueError`` if this module cannot reproduce its token ids."""
    with open(resolve_tokenizer_path(path), encoding="utf-8") as file:
        config = json.load(file)
    _check_supported(config)
    ids = config["model"]["vocab"]
    alphabet = _byte_alphabet()
    char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
    id_to_bytes = {
        token_id: token.translate(char_to_byte).encode("latin-1")
        for token, token_id in ids.items()
    }
    special_ids = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }

    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    left, right, merged = (
        np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64)
        .reshape(-1, 3)
        .T
    )
    rank_by_id = np.full(max(id_to_bytes) + 1, -1)
    rank_by_id[merged] = ranks = np.arange(len(merged))
    if (np.maximum(rank_by_id[left], rank_by_id[right]) >= ranks).any():
        raise ValueError(
            "The tokenizer has a merge that comes before one that makes its parts"
        )

    is_forced_cut = np.ones(2**16, bool)
    is_forced_cut[
        [
            first << 8 | second
            for token in id_to_bytes.values()
            for first, second in pairwise(token)
        ]
    ] = False
    id_to_bytes |= {token_id: token for token, token_id in special_ids.items()}
    return Vocabulary(
        tokens=pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        ),
        byte_ids=np.array([ids[char] for char in alphabet], ID_TYPE),
        pairs=pd.Index(left << 32 | right),
        merged=merged.astype(ID_TYPE),
        special_ids=special_ids,
        is_forced_cut=is_forced_cut,
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    ) != ("BPE", "ByteLevel", True):
        raise ValueError("The tokenizer is not a byte-level BPE tokenizer")
    if any(unsupported_options):
        raise ValueError(
            "The tokenizer changes its input or its merges in a way that is not supported"
        )


def _byte_alphabet() -> list[str]:
    """Return each byte's character in a tokenizer file: itself if visible, else the next code point from 256 up."""
    substitutes = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != ord(" ") else next(substitutes))
        for byte in range(256)
    ]


def encode(
    documents: DataFrame, tokenizer_path: str | None = None, end_id: int | None = None
) -> DataFrame:
    """Tokenize each row and return its ``doc_id`` and packed ``token_ids``, appending ``end_id`` if given.

    Token ids match the tokenizers library. Null or empty text yields no ids other than ``end_id``.
    Special tokens in the text map to their ids, and invalid UTF-8 is replaced with U+FFFD.
    Rows are encoded independently, so null and duplicate ``doc_id`` values pass through.
    Text is never truncated, other columns are ignored, and empty input gives an empty result.
    The tokenizer file is read once on the driver and shipped with the tasks, so executors need no local copy.
    """
    vocabulary = load_vocabulary(tokenizer_path)
    return prepare_for_encoding(documents).mapInArrow(
        lambda batches: encode_batches(batches, vocabulary, end_id),
        "doc_id bigint, token_ids binary",
    )


def decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the decoded ``text``, including special tokens.

    Null ``token_ids`` are treated as empty, unknown ids are skipped, and truncated characters become U+FFFD.
    """
    tokens = load_vocabulary(tokenizer_path).tokens

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "token_ids"):
            packed, offsets = flatten_binary(batch["token_ids"])
            data, token_offsets = flatten_binary(
                tokens.take(np.minimum(packed.view(ID_TYPE), len(tokens) - 1))
            )
            texts = to_binary_array(
                data, token_offsets[offsets // ID_BYTES]
            ).to_pylist()
            yield batch.append_column(
                "text",
                pa.array(
                    [text.decode(errors="replace") for text in texts], pa.string()
                ),
            )

    token_ids_df = encoded_df.select(
        doc_id(), coalesce("token_ids", lit(b"")).alias("token_ids")
    )
    return token_ids_df.mapInArrow(
        decode_batches, "doc_id bigint, token_ids binary, text string"
    )


def token_count(token_ids: Column | str) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (length(token_ids) / ID_BYTES).cast("bigint")


def unpack_ids(token_ids: Column | str) -> Column:
    """Unpack binary token ids into an array of bigints."""
    hex_ids = regexp_extract_all(F.hex(token_ids), lit(".{8}"), 0)
    return transform(
        hex_ids,
        lambda id_: conv(regexp_replace(id_, "(..)" * 4, "$4$3$2$1"), 16, 10).cast(
            "bigint"
        ),
    )


def prepare_for_encoding(documents: DataFrame) -> DataFrame:
    """Select the input columns for :func:`encode_batches`: ``doc_id`` and the text as valid UTF-8 ``bytes``."""
    return documents.select(
        doc_id(), utf8_bytes(make_valid_utf8("text")).alias("bytes")
    )


def encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, end_id: int | None
) -> Iterator[pa.RecordBatch]:
    """Run the per-task step of :func:`encode`, for operators that consume the ids in the same Python process."""
    classify = build_char_classifier()
    for batch in split_batches(batches, "bytes"):
        data, offsets = flatten_binary(batch["bytes"])
        split_offsets = _fragment_offsets(data, offsets, vocabulary, classify)
        fragments = to_binary_array(data, split_offsets).dictionary_encode()
        distinct = fragments.dictionary
        chunk_starts = range(0, len(distinct), _FRAGMENT_BATCH_SIZE)
        chunks = [
            _encode_fragments(distinct.slice(start, _FRAGMENT_BATCH_SIZE), vocabulary)
            for start in chunk_starts
        ]
        packed, packed_offsets = flatten_binary(
            pa.concat_arrays([pa.array([], pa.binary()), *chunks]).take(
                fragments.indices
            )
        )
        ids = packed.view(ID_TYPE)
        doc_offsets = (
            packed_offsets[np.searchsorted(split_offsets, offsets)] // ID_BYTES
        )
        if end_id is not None:
            ids = np.insert(ids, doc_offsets[1:], end_id)
            doc_offsets = doc_offsets + np.arange(len(doc_offsets))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "token_ids": to_binary_array(ids, doc_offsets)}
        )


def _fragment_offsets(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary, classify: Callable
) -> np.ndarray:
    """Return the byte offsets in the concatenated texts that no token can span."""
    special_spans = _find_special_token_spans(data.tobytes(), offsets, vocabulary)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[
        [offset for span in special_spans for offset in span]
    ] = True
    is_split = mark_word_starts(data, is_boundary, classify)
    is_split[1:-1] |= vocabulary.is_forced_cut.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    for start, end in special_spans:
        is_split[start + 1 : end] = False
    return np.flatnonzero(is_split)


def _find_special_token_spans(
    texts: bytes, offsets: np.ndarray, vocabulary: Vocabulary
) -> list[tuple[int, int]]:
    present_tokens = sorted(
        (token for token in vocabulary.special_ids if token in texts),
        key=len,
        reverse=True,
    )
    if not present_tokens:
        return []
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    return [
        match.span()
        for start, end in pairwise(offsets)
        for match in pattern.finditer(texts, start, end)
    ]


def _encode_fragments(fragments: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each fragment to packed ids by repeatedly applying its lowest-rank merge until none is left."""
    data, offsets = flatten_binary(fragments)
    symbols = vocabulary.byte_ids.take(data)
    ranks = np.full(len(data), _STALE, np.int32)
    ranks[offsets[1:] - 1] = _END
    active_indices = np.arange(len(fragments))
    lengths = np.diff(offsets)
    finished_indices, finished_ids = [], []
    while len(active_indices):
        stale = np.flatnonzero(ranks == _STALE)
        pair_ranks = vocabulary.pairs.get_indexer(
            symbols[stale].astype(np.int64) << 32 | symbols[stale + 1]
        )
        ranks[stale] = np.where(pair_ranks < 0, _NO_MERGE, pair_ranks)
        min_ranks = np.minimum.reduceat(ranks, lengths_to_offsets(lengths)[:-1])
        is_finished = min_ranks >= _NO_MERGE
        min_ranks = np.repeat(min_ranks, lengths)
        keep_mask = min_ranks < _NO_MERGE
        finished_indices.append(active_indices[is_finished])
        finished_ids.append(
            to_binary_array(
                symbols[~keep_mask], lengths_to_offsets(lengths[is_finished])
            )
        )

        merge_positions = _select_non_overlapping_pairs(
            np.flatnonzero((ranks == min_ranks) & keep_mask)
        )
        symbols[merge_positions] = vocabulary.merged[ranks[merge_positions]]
        ranks[merge_positions] = np.where(
            ranks[merge_positions + 1] == _END, _END, _STALE
        )
        ranks[merge_positions - 1] = np.where(
            ranks[merge_positions - 1] == _END, _END, _STALE
        )
        keep_mask[merge_positions + 1] = False
        remaining = np.flatnonzero(keep_mask)
        symbols = symbols[remaining]
        ranks = ranks[remaining]
        active_indices = active_indices[~is_finished]
        lengths = np.diff(np.flatnonzero(ranks == _END), prepend=-1)

    encoded = pa.concat_arrays(finished_ids).take(
        np.argsort(np.concatenate(finished_indices), kind="stable")
    )
    for token, token_id in vocabulary.special_ids.items():
        if (is_special := pc.equal(fragments, token)).true_count:
            encoded = pc.if_else(
                is_special, token_id.to_bytes(ID_BYTES, "little"), encoded
            )
    return encoded


def _select_non_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Select every other pair in each run of overlapping pairs (as in 'aaaaa'), starting with the first."""
    indices = np.arange(len(positions))
    is_run_start = mark_group_starts(positions - indices)
    if is_run_start.all():
        return positions
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]
