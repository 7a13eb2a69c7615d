"""Tests for secret detection, redaction and the blob ledger. All credentials here are fake."""

import hashlib

from ledgerloom.llm.queries import secret_findings
from ledgerloom.llm.secrets import (
    RULES,
    BlobLedger,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)
from tests.llm.statements import assert_matches_statement

HEX_SECRET = "0123456789abcdef" * 2
AWS_ACCESS_KEY = "AKIA" + "X" * 16
CASES = {
    f'😀 token = "{HEX_SECRET}"': [("assign", 11, 43), ("hex", 11, 43)],
    "API_KEY:abcdef passwd='short'": [("assign", 8, 14)],
    "token:token: abcdefg": [],
    "paſſword=abcdefg": [],
    f"{AWS_ACCESS_KEY} {AWS_ACCESS_KEY[:-1]}": [("access", 0, 20)],
    f"{HEX_SECRET[:23]} x{HEX_SECRET[:24]}x": [("hex", 25, 49)],
    "db://user:made-up@host": [("url_password", 10, 17)],
    "Bearer " + "z" * 20: [("bearer", 7, 27)],
    "-----BEGIN PRIVATE KEY-----\nnone\n-----END PRIVATE KEY-----": [
        ("private_key", 0, 58)
    ],
    "word " * 200_000 + AWS_ACCESS_KEY: [("access", 1_000_000, 1_000_020)],
}


def collect_findings(df, *args):
    return [
        (row.document[0], list(map(tuple, row.findings)))
        for row in find_secrets(df, *args).collect()
    ]


def test_reports_findings_for_every_row_including_duplicates(spark, spread_out):
    rows = [*enumerate([*CASES, *EDGE_CASE_TEXTS]), *[(None, AWS_ACCESS_KEY)] * 50]
    expected = [
        (doc_id, [("access", 0, 20)] if doc_id is None else CASES.get(text, []))
        for doc_id, text in rows
    ]
    assert_same_rows(collect_findings(documents(spark, rows)), expected)


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    history = [
        ("a.txt", 1, AWS_ACCESS_KEY),
        ("a.txt", 2, "removed"),
        ("copy.txt", 1, AWS_ACCESS_KEY),
    ]
    versions_df = spark.createDataFrame(history, ["path", "version", "text"])
    ledger = BlobLedger(spark, tmp_path)
    assert ledger.update(versions_df).count() == 2

    extended_df = versions_df.union(
        spark.createDataFrame([("b.txt", 1, HEX_SECRET[:10])])
    )
    new_rules = [
        rule if rule.kind != "hex" else SecretRule("hex", "[0-9a-f]{10,}")
        for rule in RULES
    ]
    assert sorted(
        len(scan.rules) for scan in ledger.update(extended_df, new_rules).collect()
    ) == [1, 1, len(RULES)]
    assert ledger.update(extended_df, new_rules).count() == 0

    access_findings = [("access", 0, 20)]
    unchanged = [
        ("a.txt", access_findings),
        ("a.txt", []),
        ("copy.txt", access_findings),
    ]
    assert_same_rows(
        collect_findings(extended_df, tmp_path, new_rules),
        [*unchanged, ("b.txt", [("hex", 0, 10)])],
    )
    assert_same_rows(
        collect_findings(extended_df, tmp_path), [*unchanged, ("b.txt", [])]
    )


def test_rescans_when_commit_marker_is_missing(spark, tmp_path, monkeypatch):
    df = documents(spark, [(1, AWS_ACCESS_KEY)])
    ledger = BlobLedger(spark, tmp_path)
    with monkeypatch.context() as patch:
        patch.setattr("ledgerloom.llm.secrets.write_note", lambda *_: None)
        ledger.update(df)
    assert ledger.scans().count() == 0
    assert ledger.update(df).count() == 1


def test_redaction_removes_secrets_and_preserves_other_content(spark):
    texts = {
        f'😀 token = "{HEX_SECRET}" and {AWS_ACCESS_KEY}.': '😀 token = "[REDACTED]" and [REDACTED].',
        HEX_SECRET + AWS_ACCESS_KEY: "[REDACTED]",
        "db://user:made-up@host": "db://user:[REDACTED]@host",
    } | {text: text for text in (*EDGE_CASE_TEXTS, generate_text(1, 80))}
    redacted_df = redact_secrets(documents(spark, enumerate(texts)))
    lengths = [None if text is None else len(text) for text in texts.values()]
    assert_same_rows(
        redacted_df.collect(),
        [
            (n, text, lengths[n], *CONFLICTING_COLUMN_NAMES)
            for n, text in enumerate(texts.values())
        ],
    )
    assert not any(
        span
        for text in texts.values()
        for rule in RULES
        for span in rule.spans(text or "")
    )


def test_empty_input_returns_no_rows(spark):
    assert redact_secrets(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = secret_findings(spark, sample_dir)
    assert_matches_statement(result_df, "base_secret_counts", sample_dir)
    flagged = result_df.where("n_assign > 0").collect()
    assert flagged and all(
        row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        for row in flagged
    )


def test_query_assignment_spans_include_name_after_value_only_scan(spark, tmp_path):
    expected = {
        f'😀 token = "{HEX_SECRET}"': (1, 0, 1, "assign:2:43,hex:11:43"),
        f"Secret:{AWS_ACCESS_KEY}": (1, 1, 0, "assign:0:27,access:7:27"),
        "API_KEY:abcdef passwd='short'": (1, 0, 0, "assign:0:14"),
        None: (0, 0, 0, ""),
    }
    df = documents(spark, enumerate(expected))
    ledger = BlobLedger(spark, tmp_path / "ledger")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    ledger.update(df)
    assert_same_rows(
        secret_findings(spark, str(tmp_path), ledger.path).collect(),
        [
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
            for doc_id, (*counts, spans) in enumerate(expected.values())
        ],
    )
