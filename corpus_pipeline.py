"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is written as Parquet to the shared
checkpoint directory and read back, so losing an executor recomputes tasks from at most one stage. All
stages except the last preserve the input columns, regardless of their names, types and nulls.
Every stage processes texts of any length without truncation, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.corpus import read_documents
from ledgerloom.llm.near_duplicates import drop_near_duplicates
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.quality import filter_by_policy
from ledgerloom.llm.repeats import drop_repeated_passages
from ledgerloom.llm.secrets import redact_secrets
from ledgerloom.sources.storage import stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including those with null or empty text.

    Rows are evaluated independently, so null ids and duplicate rows get no special handling.
    """
    return filter_by_policy(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the smallest id in each cluster.

    Rows with a null id or no words never match. Rows with the same id are kept or dropped together.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that occur in an earlier document, and drop documents this empties.

    Null and empty input texts are kept. Null ids sort last, and rows with the same id are not
    deduplicated against each other.
    """
    return drop_repeated_passages(docs, min_bytes=50)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. All rows are kept, including duplicates, and null text stays null."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, with its token ids and their checksum, a position in a 1024-token sequence.

    Null or empty text is encoded as just the EOS token. Rows with null or duplicate ids are all packed.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("secret_scans", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents.parquet`` in a folder, and return the packed pieces."""
    docs = read_documents(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
