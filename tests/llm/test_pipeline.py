"""Integration tests for the five-stage corpus pipeline. The texts and the credential are synthetic."""

import struct
from collections import defaultdict

import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from ledgerloom.sources.storage import stage
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)


def test_each_stage_changes_only_targeted_documents(spark, library_tokenizer):
    clean_text = generate_text(1, 300)
    passage = generate_text(2, 60)
    secret = "0123456789abcdef" * 2
    texts = {
        1: clean_text,
        2: clean_text,
        3: f"{clean_text} One more sentence.",
        4: f"{generate_text(3, 200)}\n{passage}",
        5: f"{passage} {generate_text(4, 200)}",
        6: f'{generate_text(5, 100)} token = "{secret}".',
        7: "spam " * 80,
        8: generate_text(6, 40_000),
    }
    input_df = docs_df = documents(
        spark, [*texts.items(), *enumerate(EDGE_CASE_TEXTS, start=20)]
    )
    stage_outputs = []
    for _, apply in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(apply(spark, docs_df, ""))
        rows = docs_df.collect()
        assert docs_df.dtypes == input_df.dtypes and all(
            row[2:] == (len(row.text), *CONFLICTING_COLUMN_NAMES) for row in rows
        )
        stage_outputs.append({row.doc_id: row.text for row in rows})

    assert stage_outputs[0] == {n: text for n, text in texts.items() if n != 7}
    assert stage_outputs[1] == {
        n: text for n, text in stage_outputs[0].items() if n not in (2, 3)
    }
    assert stage_outputs[2] == stage_outputs[1] | {5: f" {generate_text(4, 200)}"}
    assert stage_outputs[3] == stage_outputs[2] | {
        6: texts[6].replace(secret, "[REDACTED]")
    }

    tokens_by_doc = defaultdict(list)
    for piece in (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, "").sort("piece").collect()
    ):
        tokens_by_doc[piece.doc_id] += struct.unpack(
            f"<{piece.length}I", piece.token_ids
        )
    assert {
        doc_id: library_tokenizer.decode(ids[:-1])
        for doc_id, ids in tokens_by_doc.items()
    } == stage_outputs[3]


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES[:-1])
def test_each_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, name, apply
):
    clean_rows = [
        (1, generate_text(1, 90)),
        (1, generate_text(1, 90)),
        (None, generate_text(2, 90)),
        (-(2**63), generate_text(3, 90)),
    ]
    rows = [*clean_rows, (None, None), *enumerate(EDGE_CASE_TEXTS, start=20)]
    extra_columns = {
        "lang": lit(None).cast("string"),
        "ROW_KEY": lit(7),
        "tags": create_map(lit("a"), lit(1)),
    }
    input_df = documents(spark, rows).withColumns(extra_columns)
    result_df = apply(spark, input_df, "")
    assert result_df.dtypes == input_df.dtypes
    actual = result_df.select("doc_id", "text", "lang", "ROW_KEY", "tags.a").collect()
    assert_same_rows(
        actual,
        [
            (*row, None, 7, 1)
            for row in (clean_rows if name == "quality_rules" else rows)
        ],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
