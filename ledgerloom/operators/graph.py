"""Connected components and shortest distances among nodes that are linked by shared values.

A graph is given as ``memberships``: rows of a bigint ``node`` and one of its few ``link`` values.
All nodes that share a link are neighbours, but the pairs are never materialised, so any number of
nodes may share a link.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from ledgerloom.operators.joins import lookup_join, union_all
from ledgerloom.sources.storage import stage, stage_with_metrics

# Maximum number of memberships in a block, which is searched within a single task.
BLOCK_SIZE = 100_000
# Number of Arrow batches of edges that a task holds in memory at a time.
_BATCHES_PER_CHUNK = 100


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (a representative node) for every node that has a neighbour.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each iteration merges every
    node into its neighbour of lowest random priority, which shrinks the graph by a constant factor.
    The number of iterations is logarithmic in the size of a component, regardless of its diameter.
    """
    representatives = memberships.groupBy("link").agg(F.min("node").alias("other"))
    edges = lookup_join(
        memberships.select("node", "link"), representatives, "link"
    ).where(col("node") != col("other"))
    mappings = []
    for seed in count():
        star_edges = stage(_contract_within_partitions(edges, seed))
        endpoints = array("node", "other")
        min_endpoint = when(
            _priority("node", seed) < _priority("other", seed), col("node")
        ).otherwise(col("other"))
        merged = stage(
            star_edges.select(
                explode(endpoints).alias("node"), min_endpoint.alias("component")
            )
            .groupBy("node")
            .agg(min_by("component", _priority("component", seed)).alias("component"))
        )
        mappings.append(merged)
        contracted = _relabel_nodes(
            _relabel_nodes(star_edges, "node", merged), "other", merged
        )
        edges = stage(contracted.where(col("node") != col("other")).distinct())
        if edges.isEmpty():
            break

    components = mappings.pop()
    while mappings:
        components = _relabel_nodes(mappings.pop(), "component", components)
    return components


def with_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    joined = nodes.join(connected_components(memberships), "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _priority(node: str, seed: int) -> Column:
    return xxhash64(lit(seed), node)


def _relabel_nodes(rows: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``merged``, leaving unmapped nodes unchanged."""
    mapping = merged.select(
        col("node").alias(column), col("component").alias("_merged_into")
    )
    return (
        lookup_join(rows, mapping, column)
        .withColumn(column, coalesce("_merged_into", column))
        .drop("_merged_into")
    )


def _contract_within_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Rewrite each partition's edges as star graphs with the same connectivity, saving iterations without a shuffle."""

    def build_star_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            pdf = pd.concat(chunk)
            priority_order = np.argsort(
                np.concatenate([pdf["node_priority"], pdf["other_priority"]])
            )
            nodes = pd.Index(
                pd.unique(np.concatenate([pdf["node"], pdf["other"]])[priority_order])
            )
            left = nodes.get_indexer(pdf["node"])
            right = nodes.get_indexer(pdf["other"])
            root = np.arange(len(nodes))
            while (root[left] != root[right]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[left], root[right]),
                    np.minimum(root[left], root[right]),
                )
                while (root != root[root]).any():
                    root = root[root]
            is_leaf = root != np.arange(len(nodes))
            yield pd.DataFrame({"node": nodes[is_leaf], "other": nodes[root[is_leaf]]})

    priorities = (
        _priority(endpoint, seed).alias(f"{endpoint}_priority")
        for endpoint in ("node", "other")
    )
    return edges.select("node", "other", *priorities).mapInPandas(
        build_star_edges, "node bigint, other bigint"
    )


def nearest_sources(memberships: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return ``node``, ``hops`` and the nearest ``source`` for every node that can reach a source.

    ``memberships`` must also have a string column ``source``, holding a name for source nodes and
    null otherwise. Ties in distance are broken by the smallest name.

    Each iteration searches blocks of nodes within tasks, to any depth, and then propagates the
    distances across the links between blocks. A small component is one block and takes one iteration.
    In a large one each node starts as its own block, and neighbouring blocks merge after every
    iteration, so the number of iterations is logarithmic in path length until the blocks are full.
    """
    labelled = stage(with_components(memberships, memberships))
    component_sizes = labelled.groupBy("component").agg(
        F.count("*").alias("size"), F.count("source").alias("sources")
    )
    fits_in_block = col("size") <= block_size
    rows, metrics = stage_with_metrics(
        lookup_join(
            labelled,
            component_sizes.where(col("sources") > 0),
            "component",
            how="inner",
        ).select(
            "node",
            "link",
            when(fits_in_block, col("component")).otherwise(col("node")).alias("block"),
            fits_in_block.alias("is_whole"),
            when(col("source").isNotNull(), 0).alias("hops"),
            "source",
        ),
        size=F.count("*"),
    )
    finalised = []
    for seed in count():
        rows, metrics = stage_with_metrics(
            _cross_links(
                stage(_search_within_blocks(rows, metrics["size"] // block_size))
            ),
            size=F.count("*"),
            front=F.min(when(col("is_improved"), col("hops"))),
        )
        if metrics["front"] is None:
            return (
                union_all([*finalised, rows])
                .select("node", "hops", "source")
                .distinct()
            )
        # Nodes closer than the frontier (the smallest updated distance) can't change, so later iterations skip them.
        is_final = col("is_whole") | coalesce(
            col("hops") < metrics["front"], lit(False)
        )
        finalised.append(rows.where(is_final))
        rows = _merge_blocks(
            rows.where(~is_final).drop("is_improved"), block_size, seed
        )


def _cross_links(rows: DataFrame) -> DataFrame:
    """Relax each membership against its link's shortest path plus one hop, flagging updates as ``is_improved``."""
    current_path = when(col("hops").isNotNull(), struct("hops", "source"))
    candidate_path = F.min(current_path.withField("hops", col("hops") + 1)).alias(
        "offer"
    )
    best_path = least(current_path, col("offer"))
    joined = lookup_join(
        rows, rows.groupBy("link").agg(candidate_path).dropna(subset=["offer"]), "link"
    )
    updates = {
        "hops": best_path["hops"],
        "source": best_path["source"],
        "is_improved": ~best_path.eqNullSafe(current_path),
    }
    return joined.withColumns(updates).drop("offer")


def _merge_blocks(rows: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Merge blocks that share a neighbour of lowest random priority, unless together they exceed ``block_size``."""
    min_priorities = rows.groupBy("link").agg(
        F.min(_priority("block", seed)).alias("union")
    )
    by_block = lookup_join(rows, min_priorities, "link").groupBy("block")
    blocks = by_block.agg(F.min("union").alias("union"), F.count("*").alias("size"))
    mergeable = (
        blocks.groupBy("union")
        .agg(F.sum("size").alias("size"))
        .where(col("size") <= block_size)
    )
    merged = lookup_join(
        rows,
        lookup_join(blocks, mergeable, "union", how="left_semi").drop("size"),
        "block",
    )
    return merged.withColumn("block", coalesce("union", "block")).drop("union")


def _search_within_blocks(rows: DataFrame, buckets: int) -> DataFrame:
    """Update ``hops`` and ``source`` by running multi-source Dijkstra within each bucket of blocks."""

    def find_shortest_paths(pdf: pd.DataFrame) -> pd.DataFrame:
        links_by_node = defaultdict(list)
        nodes_by_link = defaultdict(list)
        best_paths = {}
        for node, link in zip(pdf["node"], pdf["link"]):
            links_by_node[node].append(link)
            nodes_by_link[link].append(node)
        reached = pdf.dropna(subset="hops")
        queue = sorted(zip(reached["hops"], reached["source"], reached["node"]))
        while queue:
            hops, source, node = heapq.heappop(queue)
            if node not in best_paths:
                best_paths[node] = hops, source
                for neighbour in (
                    neighbour
                    for link in links_by_node[node]
                    for neighbour in nodes_by_link.pop(link, ())
                ):
                    heapq.heappush(queue, (hops + 1, source, neighbour))
        hops, sources = zip(
            *(best_paths.get(node, (None, None)) for node in pdf["node"])
        )
        return pdf.drop(columns="bucket").assign(
            hops=pd.array(hops, "Int32"), source=sources
        )

    bucket = pmod(
        xxhash64("block"),
        max(buckets, rows.sparkSession.sparkContext.defaultParallelism),
    )
    return (
        rows.withColumn("bucket", bucket)
        .groupBy("bucket")
        .applyInPandas(find_shortest_paths, rows.schema)
    )
