"""Near-duplicate detection using a Chosen Path similarity join on MinHash signatures.

1. Documents with identical shingle sets are deduplicated, and each remaining document is assigned to
   nodes in several independent trees (see ``chosen_path``).
2. Splitting nodes cannot separate documents that collide in many trees, so they are compared once for
   all trees, as a candidate cluster keyed by its smallest id (``hub``). Comparing each document with
   the few leaders of its nodes resolves most of a cluster in linear time, and gives connected members
   the same ``label``.
3. The remaining comparisons are between different labels within a cluster, and between different
   clusters within a tree node. Every cluster (flagged by ``is_circle``) is a leaf, as is any node with
   few members outside its largest group; those members are compared with all others. Other nodes are
   split further. At the maximum depth every node is a leaf, so no document or candidate is dropped.

Leaves are compared in bounded-size tiles, first by signature. Candidates that pass are verified on full
shingle sets in verification batches (``panel``). For pairs across clusters, the batch key is derived from
the two documents' buckets (``home``), which are bounded-size partitions of their clusters. The key is thus
the same in every tree, and a text is sent to each batch once. No step builds a DataFrame of all pairs.

A document belongs to dozens of nodes and any number of tiles. Spark greatly underestimates the size of
these tables, so broadcast joins are prevented for them.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm import chosen_path
from ledgerloom.llm.batches import map_groups
from ledgerloom.llm.corpus import as_struct, doc_id, utf8_bytes
from ledgerloom.llm.shingles import (
    SIGNATURE_SIZE,
    SKETCH_SCHEMA,
    find_connected_groups,
    sketch,
)
from ledgerloom.operators.duplicates import first_copies
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.joins import KeyFilter, lookup_join, shuffled, union_all
from ledgerloom.sources.storage import stage

LEAF_SIZE = 128
# For size limits, a document with more shingles than this is weighted as multiple documents.
_TYPICAL_SHINGLE_COUNT = 2048
# At the similarity threshold, two documents collide in about one node per tree. This fraction or more is a close match.
_CLOSE_MATCH_FRACTION = 0.2
# Broadcast up to this many candidate rows to avoid shuffling the texts.
_MAX_BROADCAST_CANDIDATES = 100_000


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    recall: float = 0.999,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    Documents are linked if their shingle sets have a Jaccard similarity of at least ``min_percent``.
    There are no false positives, and even a pair at the threshold is found with probability ``recall``.
    Rows with a null id, a null text or no words are never linked and are always kept. Rows that share
    an id are treated as one document, which can be linked through any of its texts. Texts are never
    truncated, other columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 50 <= min_percent <= 100 or not 0 < recall < 1:
        raise ValueError(
            "Shingles need a word, min_percent must be from 50 to 100, and recall between 0 and 1"
        )
    texts = documents.select(doc_id(), utf8_bytes().alias("bytes"))
    find_links = partial(
        _find_links,
        shingle_words=shingle_words,
        min_percent=min_percent,
        recall=recall,
        leaf_size=leaf_size,
    )
    duplicate_ids = (
        texts.groupBy("doc_id")
        .agg(count("doc_id").alias("rows"))
        .where(col("rows") > 1)
    )
    shingle_counts, links = (
        find_links(texts)
        if duplicate_ids.isEmpty()
        else _link_with_surrogate_ids(texts, find_links)
    )
    component_id = coalesce("component_id", "doc_id")
    return lookup_join(
        shingle_counts, _find_connected_components(links), "doc_id"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the rows with the smallest id in each :func:`find_near_duplicate_groups` group, preserving the schema."""
    dropped_ids = stage(
        find_near_duplicate_groups(documents, shingle_words, min_percent)
        .where(~col("kept"))
        .select("doc_id")
    )
    rows = documents.select(as_struct(documents).alias("document"), doc_id())
    return rows.join(dropped_ids, "doc_id", "left_anti").select("document.*")


def _find_links(
    texts: DataFrame,
    shingle_words: int,
    min_percent: int,
    recall: float,
    leaf_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_shingles`` per text and the links from ``doc_id`` to ``label``. Ids must be unique or null."""
    sketches = stage(
        texts.mapInArrow(partial(sketch, size=shingle_words), SKETCH_SCHEMA)
    )
    valid_sketches = sketches.where((col("n_shingles") > 0) & col("doc_id").isNotNull())
    unique_sketches = stage(first_copies(valid_sketches, "set_digest", "doc_id"))
    verify = partial(
        _verify_candidates,
        texts=texts,
        shingle_words=shingle_words,
        min_percent=min_percent,
    )

    num_passes = chosen_path.passes_needed(unique_sketches.count())
    num_trees = chosen_path.trees_needed(min_percent, recall, num_passes)
    members = stage(_find_shared_nodes(unique_sketches, num_trees, min_percent))
    clusters = _cluster_by_leader(members, _CLOSE_MATCH_FRACTION * num_trees, leaf_size)
    candidate_id = explode(array_append("leaders", col("doc_id")))
    leader_links = verify(
        clusters.where(size("leaders") > 0)
        .select("home", candidate_id)
        .toDF("panel", "doc_id")
    )
    labels = shuffled(leader_links.groupBy("doc_id").agg(F.min("label").alias("label")))
    labelled = (
        clusters.drop("leaders")
        .join(labels, "doc_id", "left")
        .withColumn("label", coalesce("label", "doc_id"))
    )
    profiles = stage(
        labelled.join(shuffled(unique_sketches.drop("set_digest")), "doc_id")
    )

    leaves = _assign_leaves(members, profiles, min_percent, num_passes, leaf_size)
    tiles = shuffled(_assign_tiles(leaves, leaf_size)).join(profiles, "doc_id")
    screen = partial(
        _screen_candidates,
        agreement=chosen_path.min_signature_matches(min_percent, recall),
        min_percent=min_percent,
    )
    leaf_links = verify(
        map_groups(tiles.drop("hub", "weight"), "tile", screen, "panel", "doc_id")
    )

    canonical_ids = shuffled(
        unique_sketches.select("set_digest", col("doc_id").alias("label"))
    )
    exact_match_links = lookup_join(
        valid_sketches.select("doc_id", "set_digest"), canonical_ids, "set_digest"
    ).drop("set_digest")
    return sketches.select("doc_id", "n_shingles"), union_all(
        [leader_links, leaf_links, exact_match_links]
    )


def _link_with_surrogate_ids(
    texts: DataFrame, find_links: Callable
) -> tuple[DataFrame, DataFrame]:
    """Link the texts using surrogate ids to avoid skew from duplicate ids, then restore the original ids."""
    surrogate_id = when(col("doc_id").isNotNull(), monotonically_increasing_id())
    keyed_texts = stage(texts.withColumn("number", surrogate_id))
    id_mapping = keyed_texts.select("number", "doc_id").dropna()

    def restore_ids(df: DataFrame, column: str) -> DataFrame:
        return lookup_join(
            df.withColumnRenamed(column, "number"),
            id_mapping.toDF("number", column),
            "number",
        ).drop("number")

    shingle_counts, links = find_links(
        keyed_texts.select(col("number").alias("doc_id"), "bytes")
    )
    return restore_ids(shingle_counts, "doc_id"), restore_ids(
        restore_ids(links, "doc_id"), "label"
    )


def _find_shared_nodes(
    unique_sketches: DataFrame, num_trees: int, min_percent: int
) -> DataFrame:
    """Return the members of first-pass nodes with multiple documents. ``leader`` is the node's smallest id."""
    roots = explode(sequence(lit(1).cast("bigint"), lit(num_trees))).alias("node")
    members = chosen_path.expand_to_child_nodes(
        unique_sketches.select("doc_id", "n_shingles", "signature", roots), min_percent
    )
    id_ranges = members.groupBy("node").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    return lookup_join(
        shuffled(members),
        id_ranges.where(col("leader") < col("last")).drop("last"),
        "node",
        how="inner",
    )


def _cluster_by_leader(
    members: DataFrame, min_collisions: float, leaf_size: int
) -> DataFrame:
    """Return each document's closely matching ``leaders``, cluster id (``hub``), bucket (``home``) and ``weight``."""
    collision_counts = members.groupBy("doc_id", "leader").agg(
        count("*").alias("meetings"), F.max("n_shingles").alias("size")
    )
    is_close_match = (col("meetings") >= min_collisions) & (
        col("leader") != col("doc_id")
    )
    doc_leaders = collision_counts.groupBy("doc_id").agg(
        collect_list(when(is_close_match, col("leader"))).alias("leaders"),
        ceil(F.max("size") / _TYPICAL_SHINGLE_COUNT).alias("weight"),
    )
    clusters = stage(
        doc_leaders.withColumn("hub", coalesce(array_min("leaders"), "doc_id"))
    )
    bucket_counts = (
        clusters.groupBy("hub")
        .agg(ceil(F.sum("weight") / leaf_size).alias("parts"))
        .where(col("parts") > 1)
    )
    return (
        lookup_join(clusters, bucket_counts, "hub")
        .withColumn("home", xxhash64("hub", _doc_id_salt(col("parts"))))
        .drop("parts")
    )


def _doc_id_salt(num_buckets: Column) -> Column:
    return pmod(xxhash64("doc_id"), num_buckets)


def _assign_leaves(
    members: DataFrame,
    profiles: DataFrame,
    min_percent: int,
    num_passes: int,
    leaf_size: int,
) -> DataFrame:
    """Return all leaf members with their ``group`` and the leaf's ``main_group``, ``main`` weight and ``other`` weight."""
    member_columns = ("doc_id", "weight", "is_circle", "group")
    by_cluster = profiles.withColumns({"group": col("hub"), "is_circle": lit(False)})
    by_label = profiles.withColumns(
        {"group": col("label"), "is_circle": lit(True), "node": xxhash64("hub")}
    )
    tree_members = shuffled(members.select("node", "doc_id")).join(by_cluster, "doc_id")
    members = union_all(
        df.select("node", *member_columns) for df in (tree_members, by_label)
    )
    leaves = []
    for remaining_passes in reversed(range(num_passes)):
        group_weights = members.groupBy("node", "group").agg(
            F.sum("weight").alias("weight")
        )
        node_stats = group_weights.groupBy("node").agg(
            max_by("group", struct("weight", "group")).alias("main_group"),
            F.max("weight").alias("main"),
            (F.sum("weight") - F.max("weight")).alias("other"),
        )
        multi_group_members = stage(
            lookup_join(
                shuffled(members),
                node_stats.where(col("other") > 0),
                "node",
                how="inner",
            )
        )
        is_leaf = col("is_circle") | (col("other") <= leaf_size)
        if not remaining_passes or multi_group_members.where(~is_leaf).isEmpty():
            return union_all([*leaves, multi_group_members])
        leaves.append(multi_group_members.where(is_leaf))
        non_leaf_members = shuffled(
            multi_group_members.where(~is_leaf).select("node", "doc_id")
        )
        with_signatures = non_leaf_members.join(
            by_cluster.select(*member_columns, "signature"), "doc_id"
        )
        members = stage(chosen_path.expand_to_child_nodes(with_signatures, min_percent))


def _assign_tiles(leaves: DataFrame, leaf_size: int) -> DataFrame:
    """Return one row per member and ``tile``: a pair of blocks in a leaf, at most one of them from the main group."""
    num_other_blocks = ceil(col("other") / leaf_size)
    num_main_blocks = ceil(col("main") / leaf_size)
    is_main = col("group") == col("main_group")
    block = when(is_main, num_other_blocks + _doc_id_salt(num_main_blocks)).otherwise(
        _doc_id_salt(num_other_blocks)
    )
    partner_blocks = sequence(
        lit(0),
        when(is_main, num_other_blocks).otherwise(num_other_blocks + num_main_blocks)
        - 1,
    )
    block_pairs = leaves.select(
        "*", block.alias("block"), explode(partner_blocks).alias("partner")
    )
    tile = xxhash64("node", least("block", "partner"), greatest("block", "partner"))
    return block_pairs.where(col("block") != col("partner")).select(
        tile.alias("tile"), "doc_id", "is_circle", "group"
    )


def _screen_candidates(
    tile: pa.RecordBatch, agreement: int, min_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(panel, doc_id)`` for both documents of each candidate pair in a tile.

    A pair is a candidate if it differs in both group and label, and passes the size and signature filters.
    """
    columns = ("doc_id", "home", "group", "label", "n_shingles")
    ids, buckets, groups, labels, sizes = (tile[name].to_numpy() for name in columns)
    signatures = tile["signature"].flatten().to_numpy().reshape(-1, SIGNATURE_SIZE)
    has_similar_size = 100 * np.minimum.outer(
        sizes, sizes
    ) >= min_percent * np.maximum.outer(sizes, sizes)
    left, right = np.nonzero(
        np.less.outer(groups, groups)
        & np.not_equal.outer(labels, labels)
        & has_similar_size
    )
    is_candidate = (
        np.count_nonzero(signatures[left] == signatures[right], axis=1) >= agreement
    )
    left = left[is_candidate]
    right = right[is_candidate]
    batch_keys = (
        tile["tile"].to_numpy()[left]
        if tile["is_circle"].true_count
        else buckets[left] + buckets[right]
    ).tolist()
    yield from {
        *zip(batch_keys, ids[left].tolist()),
        *zip(batch_keys, ids[right].tolist()),
    }


def _verify_candidates(
    seats: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Verify the ``(panel, doc_id)`` candidates in ``seats`` on their full shingle sets.

    Return ``doc_id`` and ``label``, a smaller id connected to it by verified links within one batch.
    """

    def verify_batch(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        ids, contents = zip(
            *sorted(zip(batch["doc_id"].to_pylist(), batch["bytes"].to_pylist()))
        )
        for first, *duplicates in find_connected_groups(
            contents, shingle_words, min_percent
        ):
            yield from ((ids[duplicate], ids[first]) for duplicate in duplicates)

    seats = stage(seats.distinct())
    should_broadcast = seats.count() <= _MAX_BROADCAST_CANDIDATES
    candidate_texts = KeyFilter(seats, "doc_id")(texts).join(
        broadcast(seats) if should_broadcast else shuffled(seats), "doc_id"
    )
    return stage(map_groups(candidate_texts, "panel", verify_batch, "doc_id", "label"))


def _find_connected_components(links: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for each document linked to another."""
    endpoints = explode(array("doc_id", "label")).alias("node")
    non_self_links = links.where(col("doc_id") != col("label"))
    components = stage(
        connected_components(
            stage(
                non_self_links.select(endpoints, col("label").alias("link")).distinct()
            )
        )
    )
    component_ids = components.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    return lookup_join(components, component_ids, "component").select(
        col("node").alias("doc_id"), "component_id"
    )
