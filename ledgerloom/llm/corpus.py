"""Corpus readers and shared column helpers. All operators treat null text as an empty string."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    struct,
    when,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``documents.parquet``, which has at least a whole-number ``doc_id`` and a ``text``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``pages.parquet``, which has at least an integer ``page_id``, a ``url`` and an ``html`` column."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def resolve_tokenizer_path(path: str | None = None) -> str:
    """Return ``path`` if given, otherwise the path of the default tokenizer under ``$TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(column: Column | str = "text") -> Column:
    """Coalesce null text to an empty string."""
    return coalesce(column, lit(""))


def utf8_bytes(column: Column | str = "text") -> Column:
    """Cast text to binary, treating null as empty."""
    return text_or_empty(column).cast("binary")


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted to handle special characters in their names."""
    return [col(f"`{name.replace('`', '``')}`") for name in df.columns]


def as_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's working columns."""
    return struct(quoted_columns(df))


def with_new_text(df: DataFrame, text: Column | str) -> DataFrame:
    """Unpack the ``document`` struct with its text replaced. Null text stays null; ``n_chars`` is updated on change."""
    document = col("document")
    old_text = col("document.text")
    new_text = when(old_text.isNotNull(), text_or_empty(text))
    updated = document.withField("text", new_text)
    if "n_chars" in (document_schema := df.schema["document"].dataType).names:
        updated = updated.withField(
            "n_chars", length(new_text).cast(document_schema["n_chars"].dataType)
        )
    return df.select(
        inline(array(when(new_text.eqNullSafe(old_text), document).otherwise(updated)))
    )
