"""Shared corpus and tokenizer fixtures for the LLM tests."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm.corpus import resolve_tokenizer_path


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path())


@pytest.fixture(scope="session")
def ids_of(library_tokenizer):
    return lambda text: library_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="session")
def sample_ids(sample_texts, library_tokenizer) -> dict[int, list[int]]:
    encodings = library_tokenizer.encode_batch_fast(
        list(sample_texts.values()), add_special_tokens=False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(sample_texts, encodings)}
