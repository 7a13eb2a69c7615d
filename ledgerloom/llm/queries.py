"""Queries that run each operator on a full table with production settings and summarize the output per document.

Results contain counts and digests instead of texts and token ids, so they are small enough to store
and compare between runs. The operators themselves return the full outputs.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    transform,
)

from ledgerloom.llm import bpe, packing, quality
from ledgerloom.llm.corpus import doc_id, read_documents, read_pages, utf8_bytes
from ledgerloom.llm.extraction import extract_main_text
from ledgerloom.llm.near_duplicates import find_near_duplicate_groups
from ledgerloom.llm.repeats import remove_repeated_spans
from ledgerloom.llm.secrets import RULES, find_secrets
from ledgerloom.llm.sharding import assign_shards
from ledgerloom.llm.token_store import read_token_store, write_token_store
from ledgerloom.sources.storage import stage, new_work_dir

BASE_SECRET_KINDS = ("assign", "access", "hex")
REPORTED_SECRET_RULES = tuple(
    replace(rule, whole_match=rule.kind == "assign") for rule in RULES
)
SHARD_DIMENSIONS = ("lang", "source", "size")


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 50
) -> DataFrame:
    """Remove passages that appear in an earlier document and report how much was removed from each document."""
    n_bytes = length(utf8_bytes("document.text")).cast("bigint")
    return remove_repeated_spans(
        read_documents(spark, data_dir).select(doc_id(), "text"), min_bytes
    ).select(
        "document.doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Count and list the secrets in each document. Given a ledger from previous runs, only new content is scanned.

    For assignments, the reported span runs from the start of the name to the end of the value.
    """

    def format_findings(findings: Column | str) -> Column:
        return array_join(
            transform(
                findings,
                lambda finding: concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    documents = read_documents(spark, data_dir).select(doc_id(), "text")
    return find_secrets(documents, ledger_dir, REPORTED_SECRET_RULES).select(
        "document.doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        sha2(format_findings(filter_by_kind(*BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_findings("findings").alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the token ids and decoded text."""
    return bpe.decode(
        bpe.encode(read_documents(spark, data_dir), tokenizer), tokenizer
    ).select(
        "doc_id",
        bpe.token_count("token_ids").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_pages(spark, data_dir)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = 16
) -> DataFrame:
    """Assign documents to shards with equal row counts, clustered by language, source and size."""
    size = (length(utf8_bytes()).cast("bigint") + 1).alias("size")
    checksum = crc32(utf8_bytes()).alias("text_crc32")
    metadata = stage(
        read_documents(spark, data_dir).select(
            doc_id(), "lang", "source", size, checksum
        )
    )
    return assign_shards(
        metadata, SHARD_DIMENSIONS, shards, tie_break=("text_crc32", "doc_id")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write token ids to a token store, then read back each document's offset, token count and checksum."""
    store_dir = store_dir or new_work_dir(spark, "tokens")
    write_token_store(read_documents(spark, data_dir), store_dir, tokenizer)
    return read_token_store(spark, store_dir).select(
        "doc_id",
        "start",
        bpe.token_count("token_ids").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, min_percent: int = 85
) -> DataFrame:
    """Group near-duplicate documents into connected components and mark the smallest id in each as ``kept``."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words, min_percent
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Write each document's quality metrics and rule failures, then apply the base and standard policies."""
    policy_results = quality.apply_policy(
        quality.write_ledger(read_documents(spark, data_dir), ledger_dir)
    )
    base_failed = (~quality.BASE_POLICY.keeps(col("failures"))).alias("base_failed")
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return policy_results.select(
        "doc_id", *metric_columns, base_failed, "kept", "failures", "policy_version"
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = packing.SEQUENCE_CAPACITY,
    tokenizer: str | None = None,
) -> DataFrame:
    """Pack documents into training sequences and return each piece's checksum, sequence id and offset."""
    return packing.pack_documents(
        read_documents(spark, data_dir), capacity, tokenizer, keep_ids=False
    )
