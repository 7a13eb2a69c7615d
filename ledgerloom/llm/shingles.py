"""MinHash signatures of word shingle sets, and exact Jaccard comparison within small groups.

Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than the
shingle size produces a single shingle, and a text with no words produces none.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ledgerloom.llm.batches import mark_group_starts, lengths_to_offsets, split_batches

SIGNATURE_SIZE = 128
SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, set_digest binary, signature array<smallint>"
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Multiplying by an odd number permutes the 32-bit hashes. There is one permutation per signature entry.
_PERMUTATIONS = np.array(
    [xxh3_64_intdigest(bytes([n])) % 2**32 | 1 for n in range(SIGNATURE_SIZE)],
    np.uint32,
)
_SHINGLES_PER_STEP = 512


def _split_words(text: bytes, size: int) -> list[bytes]:
    """Split text into lowercase words, padding a non-empty result with empty words up to the shingle size."""
    words = text.lower().split()
    return words + [b""] * (size - len(words)) if 0 < len(words) < size else words


def _shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of a text's shingles in ascending order."""
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, _split_words(text, size)), np.uint64
    )
    n_shingles = max(len(word_hashes) - size + 1, 0)
    hashes = np.zeros(n_shingles, np.uint64)
    for shift in range(size):
        hashes = (hashes ^ word_hashes[shift : shift + n_shingles]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    hashes.sort()
    return hashes[mark_group_starts(hashes)]


def sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Compute the shingle set's size, 128-bit digest and MinHash signature for each row of ``doc_id`` and ``bytes``."""
    for batch in split_batches(batches, "bytes"):
        shingle_sets = [
            _shingle_hashes(text, size) for text in batch["bytes"].to_pylist()
        ]
        signatures = np.full((len(shingle_sets), SIGNATURE_SIZE), 2**32 - 1, np.uint32)
        for signature, hashes in zip(signatures, shingle_sets):
            for start in range(0, len(hashes), _SHINGLES_PER_STEP):
                permuted = (
                    hashes[start : start + _SHINGLES_PER_STEP, None].astype(np.uint32)
                    * _PERMUTATIONS
                )
                np.minimum(signature, permuted.min(axis=0), out=signature)
        offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * SIGNATURE_SIZE
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "set_digest": [xxh3_128_digest(hashes) for hashes in shingle_sets],
                "signature": pa.ListArray.from_arrays(
                    offsets, signatures.astype(np.int16).ravel()
                ),
            }
        )


def _exact_shingle_sets(
    texts: Sequence[bytes], size: int
) -> tuple[list[np.ndarray], int]:
    """Return each text's shingle set as collision-free integer ids, along with an exclusive upper bound on the ids."""
    words_per_text = [
        pa.array(_split_words(text, size), pa.large_binary()) for text in texts
    ]
    word_ids = pa.concat_arrays(words_per_text).dictionary_encode().indices.to_numpy()
    shingle_ids = word_ids.astype(np.int64)
    for shift in range(1, size):
        shingle_ids = pd.factorize(shingle_ids[:-1] * len(word_ids) + word_ids[shift:])[
            0
        ]
    offsets = lengths_to_offsets([len(words) for words in words_per_text])
    return [
        pd.unique(shingle_ids[start : max(end - size + 1, start)])
        for start, end in zip(offsets, offsets[1:])
    ], len(word_ids)


def find_connected_groups(
    texts: Sequence[bytes], size: int, threshold_percent: int
) -> Iterator[list[int]]:
    """Yield the connected components of texts linked by a Jaccard similarity of at least ``threshold_percent``.

    Each component is a list of text indices that starts with the smallest. Every pair is compared
    on its full shingle sets, unless it is already known to be in the same component.
    """
    shingle_sets, id_bound = _exact_shingle_sets(texts, size)
    in_current_set = np.zeros(id_bound, bool)

    def is_similar(current: np.ndarray, other: np.ndarray) -> bool:
        if 100 * min(len(current), len(other)) < threshold_percent * max(
            len(current), len(other)
        ):
            return False
        intersection_size = np.count_nonzero(in_current_set[other])
        return 100 * intersection_size >= threshold_percent * (
            len(current) + len(other) - intersection_size
        )

    unvisited = [i for i, shingles in enumerate(shingle_sets) if len(shingles)]
    while unvisited:
        component = [unvisited.pop(0)]
        for member in component:
            in_current_set[shingle_sets[member]] = True
            matches = {
                other
                for other in unvisited
                if is_similar(shingle_sets[member], shingle_sets[other])
            }
            in_current_set[shingle_sets[member]] = False
            component += matches
            unvisited = [other for other in unvisited if other not in matches]
        yield component
