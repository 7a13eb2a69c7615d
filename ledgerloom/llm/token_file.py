"""Token id files encoded as directly addressable codes (Brisaboa, Ladra and Navarro, IPM 2013).

Each id is split into chunks of bits, least significant first. Level 0 stores the first chunk of every
id, and each later level stores the next chunk of the ids that need one. A level's bitmap marks which
ids continue, and a bit's rank (the number of set bits before it) is that id's index in the next level.
A rank directory gives random access to any id from a few bytes per level, without decoding other ids.

All numbers are little-endian, and bits are packed least significant first. The file layout is:

- the 8 bytes ``MAGIC``, the number of documents and the number of levels (64 bits each);
- per level, the chunk width in bits and the number of chunks (64 bits each);
- the document ids, their cumulative token counts (64 bits each), and their id validity flags (one byte each);
- per level, the chunks and, except on the last level, the bitmap and the rank of every 512th bit (32 bits each).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerloom.llm.bpe import ID_TYPE

MAGIC = b"LLDAC001"
# Chunk width in bits for each level. Each width divides 8, and they sum to the 32 bits of an id.
CHUNK_BITS = (8, 4, 4, 4, 4, 8)

_BLOCK_BYTES = 64
_COUNT, _RANK = np.dtype("<i8"), np.dtype("<u4")


def serialize_token_file(
    doc_ids: pa.Array, end_offsets: np.ndarray, token_ids: np.ndarray
) -> list[bytes]:
    """Return the serialized file sections for documents whose tokens are concatenated in ``token_ids``."""
    level_shapes, level_sections = [], []
    for bits in CHUNK_BITS:
        level_shapes += [bits, len(token_ids)]
        level_sections.append(
            _pack_bits(token_ids.astype(np.uint8) & (2**bits - 1), bits)
        )
        token_ids = token_ids >> bits
        has_next_chunk = token_ids > 0
        if not has_next_chunk.any():
            break
        bitmap = np.packbits(has_next_chunk, bitorder="little")
        popcounts = np.add.reduceat(
            np.bitwise_count(bitmap),
            np.arange(0, len(bitmap), _BLOCK_BYTES),
            dtype=np.int64,
        )
        level_sections += [bitmap, (np.cumsum(popcounts) - popcounts).astype(_RANK)]
        token_ids = token_ids.compress(has_next_chunk)
    header = np.concatenate(
        [
            [len(end_offsets), len(level_shapes) // 2],
            level_shapes,
            doc_ids.fill_null(0).to_numpy(),
            end_offsets,
        ]
    )
    has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    return [
        MAGIC,
        *(
            section.tobytes()
            for section in (header.astype(_COUNT), has_id, *level_sections)
        ),
    ]


def _pack_bits(chunks: np.ndarray, bits: int) -> np.ndarray:
    chunks_per_byte = 8 // bits
    padded = np.pad(chunks, (0, -len(chunks) % chunks_per_byte))
    return np.bitwise_or.reduce(
        [padded[i::chunks_per_byte] << i * bits for i in range(chunks_per_byte)]
    )


def _unpack_bits(packed: np.ndarray, bits: int) -> np.ndarray:
    return np.column_stack(
        [packed >> shift & (2**bits - 1) for shift in range(0, 8, bits)]
    ).ravel()


class _Level(NamedTuple):
    """A level's chunk width and count, and the file offsets of its three sections."""

    bits: int
    size: int
    chunks: int
    bitmap: int
    ranks: int


class TokenFile:
    """A random-access token file reader that fetches only the bytes it needs."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file = file
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("This is not a token file")
        self.documents, n_levels = self._read(len(MAGIC), 2, _COUNT).tolist()
        self.index = len(MAGIC) + (2 + 2 * n_levels) * _COUNT.itemsize
        self.levels, offset = [], self.index + self.documents * (
            2 * _COUNT.itemsize + 1
        )
        for bits, size in (
            self._read(len(MAGIC) + 2 * _COUNT.itemsize, 2 * n_levels, _COUNT)
            .reshape(-1, 2)
            .tolist()
        ):
            bitmap_offset = offset + -(-size * bits // 8)
            ranks_offset = bitmap_offset + -(-size // 8)
            self.levels.append(_Level(bits, size, offset, bitmap_offset, ranks_offset))
            offset = ranks_offset + -(-size // (8 * _BLOCK_BYTES)) * _RANK.itemsize

    def __len__(self) -> int:
        return self.levels[0].size

    def __getitem__(self, position: int) -> int:
        """Return the token id at a zero-based position, reading at most 69 bytes per level."""
        if not 0 <= position < len(self):
            raise IndexError(position)
        value = shift = 0
        for level in self.levels:
            byte, bit = divmod(position * level.bits, 8)
            value |= (
                self.file.read_at(1, level.chunks + byte)[0] >> bit
                & (2**level.bits - 1)
            ) << shift
            if level is self.levels[-1]:
                break
            block, bit = divmod(position, 8 * _BLOCK_BYTES)
            flags = int.from_bytes(
                self.file.read_at(bit // 8 + 1, level.bitmap + block * _BLOCK_BYTES),
                "little",
            )
            if not flags >> bit & 1:
                break
            block_rank = int(
                self._read(level.ranks + block * _RANK.itemsize, 1, _RANK)[0]
            )
            position = block_rank + (flags & (2**bit - 1)).bit_count()
            shift = shift + level.bits
        return value

    def document_index(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and each document's exclusive end offset in tokens."""
        doc_ids, end_offsets = self._read(
            self.index, 2 * self.documents, _COUNT
        ).reshape(2, -1)
        has_id = self._read(
            self.index + 2 * self.documents * _COUNT.itemsize,
            self.documents,
            np.dtype(bool),
        )
        return pa.array(doc_ids, mask=~has_id), end_offsets

    def all_ids(self) -> np.ndarray:
        """Decode all token ids, working from the last level back to the first."""
        high_bits = None
        for level in reversed(self.levels):
            chunks = self._read(level.chunks, level.bitmap - level.chunks)
            token_ids = _unpack_bits(chunks, level.bits)[: level.size].astype(ID_TYPE)
            if high_bits is not None:
                has_next_chunk = np.unpackbits(
                    self._read(level.bitmap, level.ranks - level.bitmap),
                    bitorder="little",
                )
                token_ids[np.flatnonzero(has_next_chunk.view(bool))] |= (
                    high_bits << level.bits
                )
            high_bits = token_ids
        return high_bits

    def _read(
        self, offset: int, count: int, dtype: np.dtype = np.dtype(np.uint8)
    ) -> np.ndarray:
        return np.frombuffer(
            self.file.read_at(count * dtype.itemsize, offset), dtype, count
        )
