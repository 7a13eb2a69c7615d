"""Document fingerprints as Merkle trees over paragraphs and sections. No Python runs on executors.

Each line is a paragraph, hashed from its sentence hashes (the leaves), so even a single-paragraph
text stays similar to its edited versions. Sections use content-defined chunking: a section ends at a
blank paragraph or at one selected by its hash (about one in eight), so an insertion does not shift
later section boundaries. Sections are hashed from their paragraphs, and the root from the sections.
Equal roots mean equal texts; otherwise, edits are located by following the subtrees that differ.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from ledgerloom.llm.corpus import quoted_columns, doc_id, text_or_empty
from ledgerloom.llm.expressions import array_sum, let

# Domain separation: each node type has its own hash prefix, so text cannot collide with a list of hashes.
_SENTENCE = "sentence:"
_PARAGRAPH = "paragraph:"
_SECTION = "section:"
_ROOT = "root:"
_HASH_CHARS = 64
_SENTENCE_BOUNDARY_PATTERN = "(?<=[.!?] )"
# A paragraph whose hex hash sorts before this value ends a section (2 of the 16 possible leading digits).
_SECTION_END = "2"


def build_merkle_tree(text: Column | str) -> Column:
    """Build a struct of the ``root`` hash and the ``sections``, each with its ``hash`` and ``paragraphs``.

    Each paragraph has a ``hash``, a zero-based ``line`` number, ``n_chars`` and ``sentences``.
    All hashes are hex-encoded SHA-256. Null text is treated as empty and yields one empty paragraph.
    """

    def build_leaf(sentence: Column) -> Column:
        return struct(
            _digest(_SENTENCE, sentence).alias("hash"),
            length(sentence).alias("n_chars"),
        )

    def build_paragraph(content: Column, line: Column) -> Column:
        metadata = (
            line.alias("line"),
            length(content).alias("n_chars"),
            (~content.rlike(r"\S")).alias("is_blank"),
        )
        return let(
            transform(split(content, _SENTENCE_BOUNDARY_PATTERN), build_leaf),
            lambda leaves: struct(
                _digest(_PARAGRAPH, leaves["hash"]).alias("hash"),
                *metadata,
                leaves.alias("sentences")
            ),
        )

    def build_root(sections: Column) -> Column:
        return struct(
            _digest(_ROOT, sections["hash"]).alias("root"), sections.alias("sections")
        )

    return let(
        let(
            transform(split(text_or_empty(text), "\n"), build_paragraph),
            _split_into_sections,
        ),
        build_root,
    )


def _digest(prefix: str, content: Column) -> Column:
    return sha2(concat_ws("", lit(prefix), content), 256)


def _split_into_sections(paragraphs: Column) -> Column:
    def is_section_end(paragraph: Column) -> Column:
        return (
            paragraph["is_blank"]
            | (paragraph["hash"] < _SECTION_END)
            | (paragraph["line"] == size(paragraphs) - 1)
        )

    def build_section(children: Column) -> Column:
        return struct(
            _digest(_SECTION, children["hash"]).alias("hash"),
            children.alias("paragraphs"),
        )

    def split_at(end_lines: Column) -> Column:
        def slice_paragraphs(end: Column, section_idx: Column) -> Column:
            start = coalesce(get(end_lines, section_idx - 1) + 1, lit(0))
            return transform(
                sequence(start, end),
                lambda line: paragraphs[line].dropFields("is_blank"),
            )

        return transform(transform(end_lines, slice_paragraphs), build_section)

    return let(F.filter(paragraphs, is_section_end)["line"], split_at)


def tree_similarity(left_tree: Column, right_tree: Column) -> Column:
    """Return the weighted Dice coefficient (0 to 1) of two materialized trees: shared weight over mean weight.

    Each distinct sentence is weighted by its character count, and the root has weight 1. Only
    identical texts score 1, and texts with no sentence in common score 0.
    """

    def distinct_leaf_keys(tree: Column) -> Column:
        leaves = flatten(flatten(tree["sections"]["paragraphs"])["sentences"])
        return array_distinct(
            transform(leaves, lambda leaf: concat_ws("", leaf["hash"], leaf["n_chars"]))
        )

    def sum_weights(leaf_keys: Column) -> Column:
        return array_sum(
            transform(
                leaf_keys, lambda key: substr(key, lit(_HASH_CHARS + 1)).cast("bigint")
            )
        )

    def dice(left: Column, right: Column) -> Column:
        return (
            2
            * sum_weights(array_intersect(left, right))
            / (sum_weights(left) + sum_weights(right) + 2)
        )

    score = let(
        distinct_leaf_keys(left_tree),
        lambda left: let(
            distinct_leaf_keys(right_tree), lambda right: dice(left, right)
        ),
    )
    return when(left_tree["root"] == right_tree["root"], 1.0).otherwise(score)


def fingerprint(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the Merkle ``tree`` of each row's full text, of any length. Null text is treated as empty.

    Rows are processed independently, so null and duplicate ids pass through. Other columns are
    ignored, and empty input gives an empty result.
    """
    return documents.select(
        doc_id(), explode(array(build_merkle_tree("text"))).alias("tree")
    )


def with_merkle_trees(df: DataFrame, **texts: Column | str) -> DataFrame:
    """Add a Merkle tree column for each keyword argument, replacing any existing column of that name.

    Using a generator expression stops Spark from recomputing a tree in each downstream expression or filter.
    """
    trees = struct(
        *(build_merkle_tree(text).alias(name) for name, text in texts.items())
    )
    return df.select(*quoted_columns(df.drop(*texts)), inline(array(trees)))


def locate_edits(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Diff two :func:`fingerprint` results by paragraph: ``doc_id``, ``change``, ``section``, ``line``, ``n_chars``.

    A node is expanded only if its hash is missing from the other version. Paragraphs are reported as
    'removed' at their old position or 'added' at their new one; moves are not reported. If a document
    exists on only one side, all its paragraphs are reported. The join on ``doc_id`` is null-safe.
    """

    def anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
        keys_df = right.select(
            col("doc_id").alias("their_id"), col("node.hash").alias("their_hash")
        ).distinct()
        join_condition = col("doc_id").eqNullSafe(col("their_id")) & (
            col("node.hash") == col("their_hash")
        )
        return left.join(keys_df, join_condition, "left_anti")

    def diff_level(dfs: list[DataFrame], *columns: Column | str) -> list[DataFrame]:
        return [
            anti_join(left, right).select("doc_id", *columns)
            for left, right in (dfs, dfs[::-1])
        ]

    root = struct(col("tree.root").alias("hash"), "tree.sections").alias("node")
    roots = [df.select("doc_id", root) for df in (before_df, after_df)]
    sections = diff_level(roots, posexplode("node.sections").alias("section", "node"))
    paragraphs = diff_level(
        sections, "section", explode("node.paragraphs").alias("node")
    )
    removed_df, added_df = diff_level(
        paragraphs, "section", "node.line", "node.n_chars"
    )
    edits_df = removed_df.withColumn("change", lit("removed")).unionByName(
        added_df.withColumn("change", lit("added"))
    )
    return edits_df.select("doc_id", "change", "section", "line", "n_chars")
