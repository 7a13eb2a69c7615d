"""Tests for quality measurements, filtering policies and rule ablations."""

import pytest
from pyspark.sql.functions import avg, col

from ledgerloom.llm import quality
from ledgerloom.llm.queries import quality_verdicts
from tests.comparing import assert_same_rows
from tests.llm.made_up import CONFLICTING_COLUMN_NAMES, documents, generate_text
from tests.llm.statements import assert_matches_statement

BASE_MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def test_measurements_match_hand_computed_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        "": (0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0),
        "😀\xa0é\x0b<#>": (2, 6, 3, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x a b\nc A b c": (10, 10, 0, 0, 6),
        "a\na\na \na\r\n\n": (4, 4, 0, 1, 4),
        " ".join(f"{n % 150_000:06}" for n in range(200_000)): (
            200_000,
            1_200_000,
            0,
            0,
            100_000,
        ),
    }
    rows = [*enumerate(cases), (None, "a a a"), (None, "a a a")]
    result_df = quality.evaluate_quality(documents(spark, rows)).select(
        "doc_id", *BASE_MEASUREMENTS
    )
    assert_same_rows(
        result_df.collect(), [(doc_id, *cases[text]) for doc_id, text in rows]
    )


def test_rules_set_failure_bits_and_policy_filters_on_them(spark):
    clean_text = generate_text(1, 90)
    # The variants deliberately corrupt the clean text to trigger specific rules.
    cases = {
        clean_text: ([], True),
        None: (["too_few_words"], False),
        clean_text.replace("\n", " ") * 2: (["repeated_words"], False),
        clean_text.replace(" ", " #"): (["many_symbols"], False),
        " ".join(word[:2] for word in clean_text.split())
        + ".": (["short_words"], False),
        clean_text.replace(" ", "abcdefghij "): (["long_words"], False),
        clean_text.replace(" ", "12345 "): (["few_letters"], False),
        clean_text.upper(): (["mostly_capitals"], False),
        clean_text + "\nYes.\nNo.\nNo.\nYes.\nYes.": (["repeated_lines"], True),
        clean_text.replace(".", ""): (["unfinished_lines"], True),
        clean_text.replace(".", "").replace(" ", "\n"): (
            ["unfinished_lines", "short_lines"],
            False,
        ),
    }
    input_df = documents(spark, enumerate(cases))
    evaluated_df = quality.apply_policy(quality.evaluate_quality(input_df)).select(
        "doc_id", "failures", "kept"
    )
    expected = [
        (n, quality.rule_bitmask(rules), passes)
        for n, (rules, passes) in enumerate(cases.values())
    ]
    assert_same_rows(evaluated_df.collect(), expected)
    passing_rows = [
        (n, text, len(text), *CONFLICTING_COLUMN_NAMES)
        for n, text in enumerate(cases)
        if cases[text][1]
    ]
    assert_same_rows(quality.filter_by_policy(input_df).collect(), passing_rows)


def test_ablation_matches_hand_computed_values(spark):
    failed_rules = [
        [],
        ["many_symbols"],
        ["many_symbols"],
        ["many_symbols", "too_few_words"],
        ["short_lines"],
    ]
    failed_rules += [["short_lines", "repeated_lines"]]
    failures_df = spark.createDataFrame(
        [(quality.rule_bitmask(rules), 10) for rules in failed_rules],
        ["failures", "n_words"],
    )
    actual = {row[:2]: row[2:] for row in quality.ablate(failures_df).collect()}
    assert actual["v2", "many_symbols"] == (2, 3, 2, 20, 0)
    assert actual["v2", "short_lines"] == (2, 2, 1, 10, 1)
    assert actual["v1", "many_symbols"] == (5, 3, 0, 0, 2)


def test_handles_empty_input_and_rejects_unknown_rules(spark):
    assert quality.ablate(quality.write_ledger(documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="too_dull"):
        quality.QualityPolicy("v3", ("too_dull",)).keeps(col("failures"))


def test_filter_parses_text_once_without_python_udf_or_shuffle(spark, sample_dir):
    filtered_df = quality.filter_by_policy(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("regexp_extract_all") == 1
        and "Exchange" not in plan
        and "Python" not in plan
    )


def test_query_matches_cross_check_sql_and_labels(spark, sample_dir):
    result_df = quality_verdicts(spark, sample_dir)
    assert_matches_statement(result_df, "base_quality_measurements", sample_dir)
    labelled_df = result_df.where("NOT base_failed").join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    assert (
        labelled_df.agg(
            avg((col("kept") == (col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.99
    )
