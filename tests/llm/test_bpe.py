"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from ledgerloom.llm import bpe
from ledgerloom.llm.corpus import resolve_tokenizer_path
from ledgerloom.llm.queries import token_round_trip
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, packed, generate_text

TEXT_FRAGMENTS = [*"''' \n\t\rstmdlaS19!.é日😀\xa0\u2028\u3000\x85\x1c\x00²\u0301"]
TEXT_FRAGMENTS += ["  ", "re", "ve", "ll", "<|endoftext|>", "<|", "|>"]


@pytest.fixture(scope="module")
def encode_locally():
    vocabulary = bpe.load_vocabulary()

    def encode_texts(texts):
        batch = pa.record_batch(
            {
                "doc_id": list(range(len(texts))),
                "bytes": [text.encode() for text in texts],
            }
        )
        return [
            ids
            for encoded in bpe.encode_batches([batch], vocabulary, None)
            for ids in encoded["token_ids"].to_pylist()
        ]

    return encode_texts


def test_encoding_matches_reference_on_random_edge_cases(encode_locally, ids_of):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(30_000)
    ] + ["<|endof", "text|>"]
    assert [
        text
        for text, ids in zip(texts, encode_locally(texts))
        if ids != packed(ids_of(text))
    ] == []


def test_encoding_matches_reference_across_unicode_planes(encode_locally, ids_of):
    code_points = [
        cp
        for cp in (*range(0x3100), *range(0x3100, 0x110000, 101))
        if not 0xD800 <= cp < 0xE000
    ]
    texts = ["a{0}1{0} {0}'s{0}{0}!".format(chr(cp)) for cp in code_points]
    assert [
        text
        for text, ids in zip(texts, encode_locally(texts))
        if ids != packed(ids_of(text))
    ] == []


def test_forces_split_only_at_byte_pairs_no_token_contains():
    vocabulary = bpe.load_vocabulary()
    assert (
        vocabulary.is_forced_cut[ord("a") << 8 | ord(" ")]
        and not vocabulary.is_forced_cut[ord("t") << 8 | ord("h")]
    )


def test_edge_case_and_long_texts_round_trip(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 100_001,
        " " * 5000 + "x",
        "the" * 9000 + "ing" * 777,
    ]
    texts += [generate_text(1, 350_000), "<|endoftext|>"]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    actual = bpe.decode(bpe.encode(documents(spark, rows))).collect()
    assert_same_rows(
        actual, [(doc_id, packed(ids_of(text)), text or "") for doc_id, text in rows]
    )


def test_decoding_matches_reference_on_invalid_token_ids(spark, library_tokenizer):
    id_lists = [
        [],
        [127],
        [50256, 70_000, 2**32 - 1, 64],
        random.Random(0).choices(range(300), k=400),
    ]
    tokens_df = spark.createDataFrame(
        [*enumerate(map(packed, id_lists)), (9, None)],
        "doc_id bigint, token_ids binary",
    )
    actual = (
        bpe.decode(tokens_df)
        .select("doc_id", bpe.unpack_ids("token_ids"), "text")
        .collect()
    )
    expected = [
        (n, ids, library_tokenizer.decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(id_lists)
    ]
    assert_same_rows(actual, [*expected, (9, [], "")])


def test_handles_invalid_utf8_and_empty_input(spark, ids_of):
    invalid_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xf0").cast("string").alias("text")
    )
    assert bpe.encode(invalid_df, end_id=7).first().token_ids == packed(
        [*ids_of("a\ufffd"), 7]
    )
    assert bpe.decode(bpe.encode(documents(spark, []))).collect() == []


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(Path(resolve_tokenizer_path()).read_text(encoding="utf-8")) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lower.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not supported"):
        bpe.load_vocabulary(str(tmp_path / "lower.json"))


def test_query_matches_reference_tokenizer(spark, sample_dir, sample_texts, sample_ids):
    def sha256_hex(data):
        return hashlib.sha256(data).hexdigest()

    expected = [
        (n, len(ids), sha256_hex(packed(ids)), sha256_hex(sample_texts[n].encode()))
        for n, ids in sample_ids.items()
    ]
    assert_same_rows(token_round_trip(spark, sample_dir).collect(), expected)
