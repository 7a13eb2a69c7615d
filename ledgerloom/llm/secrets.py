"""Incremental secret scanning across all file versions, scanning each distinct text once per rule version.

Each text is a *blob*, addressed by its SHA-256. A ledger records which blobs each rule version has
scanned, along with the findings. A run scans only the (blob, rule) pairs missing from the ledger and
joins the findings back to every row with that blob. The ledger stores offsets, never the secrets.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    flatten,
    inline,
    lit,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    udf,
    unhex,
    when,
)

from ledgerloom.llm.batches import split_batches
from ledgerloom.llm.corpus import as_struct, text_or_empty, with_new_text
from ledgerloom.operators.duplicates import first_copies
from ledgerloom.operators.joins import KeyFilter, lookup_join
from ledgerloom.sources.storage import glob_paths, stage, new_work_dir, write_note

REDACTED = "[REDACTED]"

_SCAN_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: bigint, end: bigint>>"
_FINDINGS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
_COMPLETION_MARKER = "_complete.json"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that flags ``group`` of each leftmost, non-overlapping match if it has at least ``min_chars`` characters.

    A finding spans only the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A fingerprint of every field that affects the findings, so that any rule change triggers a rescan."""
        scope_prefix = "whole " if self.whole_match else ""
        definition = (
            f"{scope_prefix}{self.group} {self.min_chars} {self.pattern}".encode()
        )
        return f"{self.kind}@{hashlib.sha256(definition).hexdigest()[:12]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end of each finding, in code points."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_chars:
                yield match.span() if self.whole_match else (start, end)


# Values assigned to credential-like names, access key ids and long hexadecimal strings; then private keys,
# JWTs, tokens with a well-known prefix, bearer tokens, and passwords in URLs.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f][0-9a-f]{23,}"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\w\s+/=\\]+(?:-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("bearer", r"Bearer ([\w.~+/-]{20,}=*)", group=1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@\[\]]+)@", group=1),
)


class BlobLedger:
    """A directory of completed scans. Uses a new work directory if no path is given.

    Each run writes a Parquet directory and then a completion marker, so interrupted runs are
    ignored. Concurrent runs may scan a (blob, rule) pair twice, which does not affect the results.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(path) if path else new_work_dir(spark, "blobs")

    def scans(self) -> DataFrame:
        """Return one row per run and ``blob``, with the versions of the ``rules`` applied and their ``findings``."""
        return self.spark.read.schema(_SCAN_SCHEMA).parquet(*self._runs())

    def update(
        self, documents: DataFrame, rules: Sequence[SecretRule] = RULES
    ) -> DataFrame:
        """Scan each blob in the ``text`` column with the rules not yet applied to it, and return the new scans."""
        blobs_df = documents.select(
            blob_id("text").alias("blob"),
            make_valid_utf8(text_or_empty()).alias("text"),
        )
        all_rules = lit([rule.version for rule in rules]).cast("array<string>")
        if self._runs():
            scanned_df = (
                self.scans()
                .groupBy("blob")
                .agg(flatten(collect_list("rules")).alias("seen"))
            )
            pending_rules = coalesce(array_except(all_rules, "seen"), all_rules).alias(
                "rules"
            )
            blob_rules_df = (
                blobs_df.select("blob")
                .distinct()
                .join(scanned_df, "blob", "left")
                .select("blob", pending_rules)
            )
            pending_df = stage(blob_rules_df.where(size("rules") > 0))
            to_scan_df = first_copies(
                KeyFilter(pending_df, "blob")(blobs_df), "blob", "blob"
            ).join(pending_df, "blob")
        else:
            to_scan_df = first_copies(blobs_df, "blob", "blob").withColumn(
                "rules", all_rules
            )

        run_dir = f"{self.path}/run-{uuid.uuid4().hex}"
        to_scan_df.mapInArrow(
            lambda batches: _scan(batches, rules), _SCAN_SCHEMA
        ).write.parquet(run_dir)
        write_note(
            self.spark,
            f"{run_dir}/{_COMPLETION_MARKER}",
            {rule.version: rule.pattern for rule in rules},
        )
        return self.spark.read.schema(_SCAN_SCHEMA).parquet(run_dir)

    def findings(self, rules: Sequence[SecretRule] = RULES) -> DataFrame:
        """Return each ``blob`` matched by these rules, with its ``findings`` sorted by start, then by rule order."""
        versions = lit([rule.version for rule in rules]).cast("array<string>")
        kinds = lit([rule.kind for rule in rules]).cast("array<string>")
        rule_position = array_position(versions, col("rule")).cast("int")
        findings_df = (
            self.scans()
            .select("blob", inline("findings"))
            .withColumn("place", rule_position)
        )
        sorted_findings = sort_array(collect_set(struct("start", "place", "end")))
        labeled_findings = transform(
            sorted_findings,
            lambda x: struct(element_at(kinds, x["place"]), x["start"], x["end"]),
        )
        return (
            findings_df.where(col("place") > 0)
            .groupBy("blob")
            .agg(labeled_findings.cast(_FINDINGS_TYPE).alias("findings"))
        )

    def _runs(self) -> list[str]:
        return [
            path.removesuffix(f"/{_COMPLETION_MARKER}")
            for path in glob_paths(
                self.spark, f"{self.path}/run-*/{_COMPLETION_MARKER}"
            )
        ]


def blob_id(text: Column | str) -> Column:
    """Return the SHA-256 content hash of a text."""
    return unhex(sha2(text_or_empty(text), 256))


def find_secrets(
    documents: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Update the ledger from the ``text`` column and return the findings for each row.

    The result has ``document``, a struct of the input columns such as path and version; ``blob``;
    and ``findings``, each with ``kind``, ``start`` and exclusive ``end`` in code points, sorted by
    start, then by the order of ``rules``. Findings of different kinds may overlap. Null text is
    treated as empty and has no findings. Every row is returned, including duplicates, and empty input
    returns an empty result. Texts are never truncated, and other columns may have any name and contain nulls.
    """
    ledger = BlobLedger(documents.sparkSession, ledger_dir)
    ledger.update(documents, rules)
    keyed_df = documents.select(
        as_struct(documents).alias("document"), blob_id("text").alias("blob")
    )
    joined_df = lookup_join(keyed_df, stage(ledger.findings(rules)), "blob")
    return joined_df.withColumn(
        "findings", coalesce("findings", array().cast(_FINDINGS_TYPE))
    )


def redact_secrets(
    documents: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Replace each secret, or run of overlapping secrets, with ``REDACTED``, preserving all rows and columns."""
    findings_df = find_secrets(documents, ledger_dir, rules)
    text = col("document.text")
    redact_udf = udf(_redact, "string", useArrow=True)
    redacted = redact_udf(when(size("findings") > 0, make_valid_utf8(text)), "findings")
    return with_new_text(
        findings_df.select(
            "document", explode(array(coalesce(redacted, text))).alias("new")
        ),
        "new",
    )


def _scan(
    batches: Iterator[pa.RecordBatch], rules: Sequence[SecretRule]
) -> Iterator[pa.RecordBatch]:
    rules_by_version = {rule.version: rule for rule in rules}
    finding_type = pa.struct(
        {"rule": pa.string(), "start": pa.int64(), "end": pa.int64()}
    )
    for batch in split_batches(batches, "text"):
        findings = [
            [
                (version, *span)
                for version in pending_versions
                for span in rules_by_version[version].spans(text)
            ]
            for text, pending_versions in zip(
                batch["text"].to_pylist(), batch["rules"].to_pylist()
            )
        ]
        yield batch.select(["blob", "rules"]).append_column(
            "findings", pa.array(findings, pa.list_(finding_type))
        )


def _redact(text: str | None, findings: Sequence) -> str | None:
    if text is None:
        return None
    fragments, redacted_end = [], 0
    for finding in findings:
        if not fragments or finding["start"] > redacted_end:
            fragments.append(text[redacted_end : finding["start"]])
        redacted_end = max(redacted_end, finding["end"])
    return REDACTED.join([*fragments, text[redacted_end:]])
