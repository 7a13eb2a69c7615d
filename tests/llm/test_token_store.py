"""Round-trip tests for token files and token stores."""

import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm.queries import stored_tokens
from ledgerloom.llm.token_file import TokenFile, serialize_token_file
from ledgerloom.llm.token_store import read_token_store, tokens_at, write_token_store
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, packed, generate_text


class CountingFile(io.BytesIO):
    bytes_read = 0

    def read_at(self, nbytes, offset):
        self.bytes_read += nbytes
        return bytes(self.getbuffer()[offset : offset + nbytes])


@pytest.mark.parametrize(
    ("count", "bits"), [(1, 1), (511, 8), (512, 9), (513, 16), (20_001, 32)]
)
def test_random_access_reads_bounded_number_of_bytes(count, bits):
    rng = np.random.default_rng(count)
    ids = (
        rng.integers(2**bits, size=count) >> rng.integers(bits, size=count)
    ).astype(np.uint32)
    file = CountingFile(
        b"".join(serialize_token_file(pa.array([5]), np.array([count]), ids))
    )
    tokens = TokenFile(file)
    assert tokens.all_ids().tolist() == list(tokens) == ids.tolist()
    file.bytes_read = 0
    assert tokens[int(ids.argmax())] == ids.max() and file.bytes_read <= 69 * len(
        tokens.levels
    )


def test_rejects_invalid_file_format():
    with pytest.raises(ValueError, match="not a token file"):
        TokenFile(CountingFile(b"something else entirely"))


def test_store_round_trips_documents_and_supports_random_access(
    spark, spread_out, tmp_path, ids_of
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 5000),
        *(generate_text(n, n) for n in range(60)),
    ]
    rows = [
        (None, "first"),
        *enumerate(texts, start=-5),
        (2**62, "a"),
        (2**62, "a"),
        (2**62, "b"),
    ]
    store = str(tmp_path / "a store")
    assert (
        write_token_store(
            documents(spark, rows[::-1]), store, tokens_per_file=300
        ).count()
        > 12
    )
    # Simulate an orphaned file from a failed task attempt.
    (tmp_path / "a store" / "data" / "abandoned.dac").write_bytes(b"half written")

    ids = [[*ids_of(text), 0] for _, text in rows]
    offsets = accumulate(map(len, ids), initial=0)
    tokens = [token for doc_tokens in ids for token in doc_tokens]
    assert_same_rows(
        read_token_store(spark, store).collect(),
        zip((row[0] for row in rows), offsets, map(packed, ids)),
    )
    in_range = [*range(0, len(tokens), 7), len(tokens) - 1]
    positions_df = spark.createDataFrame(
        [(n,) for n in (*in_range, 0, -1, len(tokens), None)], "position bigint"
    )
    assert_same_rows(
        tokens_at(positions_df, store).collect(), {(n, tokens[n]) for n in in_range}
    )
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, rows), store)


def test_rows_with_same_id_are_split_across_tasks_in_text_order(
    spark, spread_out, tmp_path, ids_of
):
    texts = [generate_text(seed, 20) for seed in range(200)]
    store = str(tmp_path / "store")
    manifest = write_token_store(
        documents(spark, [(None, text) for text in texts]), store
    ).collect()
    assert max(file.n_documents for file in manifest) < 60
    stored = [
        row.token_ids
        for row in sorted(
            read_token_store(spark, store).collect(), key=lambda row: row.start
        )
    ]
    assert stored == [packed([*ids_of(text), 0]) for text in sorted(texts)]


def test_empty_input_creates_empty_store(spark, tmp_path):
    assert write_token_store(documents(spark, []), str(tmp_path / "store")).count() == 0
    assert read_token_store(spark, str(tmp_path / "store")).collect() == []


def test_query_matches_reference_tokenizer(spark, sample_dir, sample_ids):
    with_eos = {doc_id: [*ids, 0] for doc_id, ids in sorted(sample_ids.items())}
    offsets = accumulate(map(len, with_eos.values()), initial=0)
    expected = [
        (n, offset, len(ids), zlib.crc32(packed(ids)))
        for (n, ids), offset in zip(with_eos.items(), offsets)
    ]
    assert_same_rows(stored_tokens(spark, sample_dir).collect(), expected)
