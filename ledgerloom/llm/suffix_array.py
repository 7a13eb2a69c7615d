"""Suffix array construction with DC3, the difference cover modulo 3 (Kärkkäinen, Sanders and Burkhardt, JACM 2006)."""

import numpy as np

from ledgerloom.llm.batches import mark_group_starts

WORD_BYTES = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a sequence of positive integers, in lexicographic suffix order.

    The suffixes at positions 1 and 2 modulo 3 form the sample. Their leading triples are sorted and
    ranked, and if ranks tie, the sequence of ranks is sorted recursively. Every other suffix is
    one or two symbols away from the sample, so it is merged in using those symbols and a sample rank.
    """
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols.astype(np.uint64), np.zeros(3, np.uint64)])
    # An empty suffix acts as a sentinel between the mod-1 and mod-2 ranks in the reduced sequence.
    padding = int(size % 3 == 1)
    mod1 = np.arange(1, size + padding, 3)
    mod2 = np.arange(2, size, 3)
    sample = np.concatenate([mod1, mod2])

    triples = _key(text[:-2], text[1:-1], text[2:])[sample]
    order = _order(triples)
    triple_ranks = np.cumsum(mark_group_starts(triples[order]))
    if triple_ranks[-1] < len(sample):
        reduced = np.empty_like(triple_ranks)
        reduced[order] = triple_ranks
        order = suffix_array(reduced)

    order = order[padding:]
    sorted_sample = sample[order]
    is_mod1 = order < len(mod1)
    rank = np.zeros(size + 3, np.uint64)
    rank[sorted_sample] = np.arange(1, len(order) + 1, dtype=np.uint64)
    one_symbol_keys = _key(text[:-1], rank[1:])
    two_symbol_keys = _key(text[:-2], text[1:-1], rank[2:])
    sorted_mod0 = 3 * _order(one_symbol_keys[:size:3])
    n_smaller_mod1 = np.searchsorted(
        one_symbol_keys[sorted_sample.compress(is_mod1)], one_symbol_keys[sorted_mod0]
    )
    n_smaller_mod2 = np.searchsorted(
        two_symbol_keys[sorted_sample.compress(~is_mod1)], two_symbol_keys[sorted_mod0]
    )
    return np.insert(sorted_sample, n_smaller_mod1 + n_smaller_mod2, sorted_mod0)


def _key(*columns: np.ndarray) -> np.ndarray:
    """Pack the columns into one order-preserving 64-bit sort key per row."""
    key, *remaining_columns = columns
    for column in remaining_columns:
        width = int(column.max()).bit_length()
        if int(key.max()).bit_length() + width > 64:
            key = np.unique(key, return_inverse=True)[1].astype(np.uint64)
        key = key << np.uint64(width) | column
    return key


def _order(keys: np.ndarray) -> np.ndarray:
    """Return the permutation that sorts the keys. Sorting keys packed with their indices is several times faster than argsort."""
    index_bits = (len(keys) - 1).bit_length()
    if int(keys.max()).bit_length() + index_bits > 64:
        return np.argsort(keys)
    packed = np.sort(
        keys << np.uint64(index_bits) | np.arange(len(keys), dtype=np.uint64)
    )
    return (packed & np.uint64(2**index_bits - 1)).view(np.int64)


def words_at(data: np.ndarray) -> np.ndarray:
    """Return the little-endian 64-bit word starting at each byte offset."""
    return np.ndarray(
        max(len(data) - WORD_BYTES + 1, 0), "<u8", np.ascontiguousarray(data), strides=1
    ).copy()


def word_shifts(length: int) -> list[int]:
    """Return the offsets of the eight-byte words that together cover ``length`` bytes."""
    return [*range(0, length - WORD_BYTES, WORD_BYTES), length - WORD_BYTES]


def mark_window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions in concatenated texts where a ``length``-byte window fits within one text."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1]) >= length


def repeated_windows(
    data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions in concatenated texts whose ``length``-byte window also occurs under a smaller document id.

    Suffixes with a common prefix are adjacent in the suffix array, so only adjacent entries are compared.
    """
    order = suffix_array(data.astype(np.uint16) + 1)
    starts = order.compress(mark_window_starts(offsets, length)[order])
    words = words_at(data)
    group_starts = np.flatnonzero(
        mark_group_starts(*(words[shift:][starts] for shift in word_shifts(length)))
    )
    window_doc_ids = np.repeat(doc_ids, np.diff(offsets))[starts]
    is_repeat = np.zeros(len(data), bool)
    is_repeat[starts] = window_doc_ids > np.repeat(
        np.minimum.reduceat(window_doc_ids, group_starts),
        np.diff(group_starts, append=len(starts)),
    )
    return is_repeat
