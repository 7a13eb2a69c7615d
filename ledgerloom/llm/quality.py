"""Evaluate quality rules once into a ledger table of metrics and failure bitmasks. No Python runs on executors.

Reading the texts is the expensive step. Policies decide which failures reject a document and are applied
to the ledger, so they can be changed, compared and ablated without rereading the texts.
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    col,
    concat_ws,
    count,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ledgerloom.llm.corpus import as_struct, doc_id, text_or_empty
from ledgerloom.llm.expressions import let
from ledgerloom.sources.storage import new_work_dir

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Failure predicate for each rule, given a struct of metrics. A rule's position is its bit index in
# stored ledgers, so new rules or thresholds must be appended at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_few_words": lambda m: m.n_words < 50,
    "repeated_words": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "many_symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "short_words": lambda m: m.word_chars < 3 * m.n_words,
    "long_words": lambda m: m.word_chars > 12 * m.n_words,
    "few_letters": lambda m: 100 * m.n_letters < 60 * m.word_chars,
    "mostly_capitals": lambda m: 100 * m.n_capitals > 60 * m.n_letters,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "repeated_line_text": lambda m: 100 * m.dup_line_chars > 30 * m.line_chars,
    "unfinished_lines": lambda m: 100 * m.n_finished_lines < 12 * m.n_lines,
    "short_lines": lambda m: m.n_words < 3 * m.n_lines,
}


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    if unknown := set(rules := list(rules)) - RULES.keys():
        raise ValueError(f"There are no rules {sorted(unknown)}")
    return sum(1 << bit for bit, name in enumerate(RULES) if name in rules)


@dataclass(frozen=True)
class QualityPolicy:
    """A document is rejected if it fails any ``fatal`` rule, or more than ``tolerated`` of the ``warnings``."""

    version: str
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        passes_fatal_rules = failures.bitwiseAND(rule_bitmask(self.fatal)) == 0
        return passes_fatal_rules & (
            bit_count(failures.bitwiseAND(rule_bitmask(self.warnings)))
            <= self.tolerated
        )


BASE_POLICY = QualityPolicy("v1", fatal=("too_few_words", "repeated_words"))
STANDARD_POLICY = QualityPolicy(
    "v2",
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "short_words",
        "long_words",
        "few_letters",
        "mostly_capitals",
    ),
    warnings=(
        "repeated_lines",
        "repeated_line_text",
        "unfinished_lines",
        "short_lines",
    ),
    tolerated=1,
)


def evaluate_quality(documents: DataFrame) -> DataFrame:
    """Build the quality ledger, with ``doc_id``, full-text metrics and a ``failures`` bitmask for each row.

    A null or empty text scores 0 on every metric and fails only ``too_few_words``. Rows are processed
    independently, so null and duplicate ids pass through. Runtime is roughly linear in text length.
    Other columns are ignored, and empty input produces empty output.
    """
    return documents.select(
        doc_id(), inline(array(_build_ledger_entry(text_or_empty())))
    )


def write_ledger(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Write the :func:`evaluate_quality` ledger to a new path (a work directory by default) and read it back."""
    ledger = evaluate_quality(documents)
    path = path or new_work_dir(documents.sparkSession, "quality")
    ledger.write.parquet(path)
    return documents.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` used to compute it."""
    return ledger.withColumns(
        {"kept": policy.keeps(col("failures")), "policy_version": lit(policy.version)}
    )


def filter_by_policy(
    documents: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, preserving the schema. Rules are evaluated inline to avoid a shuffle."""
    evaluated = documents.select(
        as_struct(documents).alias("document"),
        inline(array(_build_ledger_entry(text_or_empty()))),
    )
    return apply_policy(evaluated, policy).where("kept").select("document.*")


def ablate(
    ledger: DataFrame,
    policies: Sequence[QualityPolicy] = (BASE_POLICY, STANDARD_POLICY),
) -> DataFrame:
    """Measure each rule's impact on each policy, using only the totals per distinct failure bitmask.

    For each ``policy_version`` and ``rule``, count the documents ``kept``, those ``failing`` the rule,
    those ``regained`` if it is removed (and their ``regained_words``), and those ``lost`` if it is made
    fatal. An empty ledger produces no rows.
    """
    failures = col("failures")
    doc_count = col("documents")
    bitmask_counts = ledger.groupBy("failures").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = (
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule).alias("rule"),
            (failures.bitwiseAND(rule_bitmask([rule])) != 0).alias("fails"),
            policy.keeps(failures).alias("is_kept"),
            policy.keeps(failures.bitwiseAND(~rule_bitmask([rule]))).alias(
                "is_kept_without"
            ),
        )
        for policy in policies
        for rule in RULES
    )
    fails_rule = col("fails")
    is_kept = col("is_kept")
    is_regained = col("is_kept_without") & ~is_kept
    conditional_sums = {
        "kept": (is_kept, doc_count),
        "failing": (fails_rule, doc_count),
        "regained": (is_regained, doc_count),
        "regained_words": (is_regained, col("words")),
        "lost": (is_kept & fails_rule, doc_count),
    }
    return (
        bitmask_counts.select("documents", "words", inline(array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            *(
                F.sum(when(condition, value).otherwise(0)).alias(name)
                for name, (condition, value) in conditional_sums.items()
            )
        )
    )


def _build_ledger_entry(text: Column) -> Column:
    def with_failures(metrics: Column) -> Column:
        bits = (
            when(predicate(metrics), rule_bitmask([name])).otherwise(0)
            for name, predicate in RULES.items()
        )
        return metrics.withField("failures", reduce(operator.add, bits).cast("bigint"))

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        let(
            words,
            lambda word_array: let(
                lines,
                lambda line_array: _compute_text_metrics(text, word_array, line_array),
            ),
        ),
        with_failures,
    )


def _compute_text_metrics(text: Column, words: Column, lines: Column) -> Column:
    def count_chars(strings: Column) -> Column:
        return length(concat_ws("", strings))

    def count_matching_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    metrics = {
        "n_words": size(words),
        "word_chars": count_chars(words),
        "n_symbols": count_matching_chars(SYMBOLS),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_trigrams(words),
        "n_letters": count_matching_chars(r"\p{L}\p{M}"),
        "n_capitals": count_matching_chars(r"\p{Lu}"),
        "n_lines": size(lines),
        "n_finished_lines": size(
            F.filter(lines, lambda line: line.rlike(r"""[.!?…。"'”’»)]\s*+\z"""))
        ),
        "line_chars": count_chars(lines),
        "dup_line_chars": count_chars(lines) - count_chars(array_distinct(lines)),
    }
    return struct(
        *(value.cast("bigint").alias(name) for name, value in metrics.items())
    )


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once. Sorting makes duplicate trigrams adjacent."""

    def find_duplicates(sorted_trigrams: Column) -> Column:
        def matches_at(entry: Column, index: Column) -> Column:
            return entry["triple"].eqNullSafe(get(sorted_trigrams, index)["triple"])

        return F.filter(
            sorted_trigrams,
            lambda entry, index: matches_at(entry, index - 1)
            | matches_at(entry, index + 1),
        )

    def count_covered_words(trigrams: Column) -> Column:
        indexed_trigrams = transform(
            trigrams,
            lambda trigram, start: struct(
                trigram.alias("triple"), start.alias("start")
            ),
        )
        word_positions = transform(
            let(sort_array(indexed_trigrams), find_duplicates)["start"],
            lambda i: array(i, i + 1, i + 2),
        )
        all_distinct = size(array_distinct(trigrams)) == size(trigrams)
        return when(all_distinct, 0).otherwise(
            size(array_distinct(flatten(word_positions)))
        )

    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return let(
        transform(
            start_words,
            lambda word, i: concat_ws(" ", word, words[i + 1], words[i + 2]),
        ),
        count_covered_words,
    )
