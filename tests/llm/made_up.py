"""Helpers for building small synthetic test corpora."""

import random
import struct
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

# Names that collide with the operators' internal columns, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *"bytes blob document row shard node label length failures findings kept tree token_ids weight new".split(),
    "a.b",
    "c`d",
)
EDGE_CASE_TEXTS = (None, "", " \t\n", "x", "Zwölf Boxkämpfer 日本語 😀\r\n\x00", "\n\n")


def generate_text(seed: int, num_words: int) -> str:
    """Generate seeded random text with ten words per sentence and three sentences per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abcdeghiklmnoprstué", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )
    separators = (
        ".\n" if i % 30 == 29 else ". " if i % 10 == 9 else " "
        for i in range(num_words)
    )
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).rstrip()


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows, adding ``n_chars`` and the conflicting columns."""
    doc_ids, texts = list(zip(*rows)) or ((), ())
    df = spark.createDataFrame(
        pa.table(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "text": pa.array(texts, pa.string()),
            }
        )
    )
    extra_columns = (lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return df.repartition(3).select(
        "*", length("text").cast("bigint").alias("n_chars"), *extra_columns
    )


def packed(ids: Sequence[int]) -> bytes:
    """Pack token IDs as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)
