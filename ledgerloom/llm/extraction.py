"""Main text extraction from web pages using site style trees (Yi, Liu and Li, KDD 2003).

The DOM trees of a host's pages are merged: elements with the same path form one *node*, keyed by
a hash of host and path. The merged tree is therefore a table and scales to hosts of any size.
A node is important if it varies across pages, according to two entropy-based scores:

- *presentation*: the entropy of its pages' distribution over *styles* (sequences of child tags);
- *content*: one minus the mean entropy of each text's distribution over its pages.

For each page, the scores are aggregated bottom-up and low-importance subtrees are pruned.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    lit,
    log,
    lower,
    make_valid_utf8,
    nullif,
    posexplode,
    regexp_extract,
    struct,
    try_divide,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from ledgerloom.llm.batches import split_batches
from ledgerloom.llm.corpus import text_or_empty
from ledgerloom.llm.dom import FLOW_TAGS, TextBlock, Element, parse_html
from ledgerloom.llm.page_roles import (
    CONTENT,
    FURNITURE,
    UNDECLARED,
    find_article_span,
    get_declared_roles,
    is_set_apart,
)
from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.storage import stage

IMPORTANCE_THRESHOLD = 0.75
# Trees with up to this many shared nodes (four numbers each) are shipped to every task. Larger trees are joined.
MAX_BROADCAST_NODES = 200_000

# A node's children are weighted by this factor once per style, so more styles shift weight to its presentation score.
_ATTENUATION = 0.9
# Smoothing prior: assume each node appears on this many extra, all-distinct pages, so small samples carry less weight.
_PRIOR_PAGES = 2
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


class _NodeScore(NamedTuple):
    """Importance scores for a node. The defaults apply to nodes that appear on only one page."""

    styles: int = 1
    presentation: float = 1.0
    content: float = 1.0


def extract_main_text(
    pages: DataFrame,
    threshold: float = IMPORTANCE_THRESHOLD,
    use_markup: bool = True,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``: its important blocks, space-joined in document order.

    A subtree is pruned if its importance is below ``threshold`` times that of the page's main node (the
    one with the most importance-weighted text). With ``use_markup``, text marked up as boilerplate is
    dropped, subtrees marked up as content use half the threshold, and small subtrees before the title
    or after the article are also pruned.

    Null HTML yields empty text. A page without a host is treated as its own site. Duplicate rows
    count once in the tree, but each gets an output row. Invalid UTF-8 is replaced with U+FFFD.
    Pages are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    keyed_df = _with_page_and_site_keys(pages)
    nodes_df = _extract_page_nodes(keyed_df)
    scores_df = stage(
        _compute_node_importance(nodes_df)
        .where(col("pages") > 1)
        .select("node", *_NodeScore._fields)
    )
    if scores_df.count() <= max_broadcast_nodes:
        broadcast_scores = _index_scores_by_node(scores_df.collect())
    else:
        joined_df = lookup_join(
            nodes_df.select("page_key", "node"), scores_df, "node", how="inner"
        )
        page_scores_df = joined_df.groupBy("page_key").agg(
            collect_list(struct(scores_df.columns)).alias("nodes")
        )
        broadcast_scores, keyed_df = {}, keyed_df.join(
            page_scores_df, "page_key", "left"
        )

    def extract_text(page: dict) -> str:
        node_scores = broadcast_scores or _index_scores_by_node(
            node.values() for node in page.get("nodes") or ()
        )
        return _extract_page_text(
            page["site"], page["html"], node_scores, threshold, use_markup
        )

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            texts = pa.array(
                map(extract_text, batch.drop_columns("url").to_pylist()), pa.string()
            )
            yield batch.select(["page_id", "url"]).append_column("text", texts)

    return keyed_df.mapInArrow(
        extract_batches, "page_id bigint, url string, text string"
    )


def build_site_style_tree(pages: DataFrame) -> DataFrame:
    """Return one row per merged ``node``, with ``pages`` and ``styles`` counts and both importance scores (max 1)."""
    return _compute_node_importance(
        _extract_page_nodes(_with_page_and_site_keys(pages))
    )


def _index_scores_by_node(rows: Iterable[Sequence]) -> dict[int, _NodeScore]:
    return {node: _NodeScore(*score) for node, *score in rows}


def _with_page_and_site_keys(pages: DataFrame) -> DataFrame:
    page_key = xxhash64("page_id", "url", "html")
    host = nullif(
        lower(regexp_extract(make_valid_utf8("url"), _HOST_PATTERN, 1)), lit("")
    )
    return pages.select(
        col("page_id").cast("bigint"),
        "url",
        page_key.alias("page_key"),
        coalesce(host, page_key.cast("string")).alias("site"),
        make_valid_utf8(text_or_empty("html")).alias("html"),
    )


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1


def _read(site: str, html: str) -> tuple[list[Element], list[TextBlock], list[int]]:
    """Parse a page and return its elements, its text blocks and each element's node hash.

    Containers are distinguished by their position among same-named siblings. Paragraphs, headings
    and list items are not, because their count varies with the text.
    """
    elements, blocks = parse_html(
        html.removeprefix("\N{BYTE ORDER MARK}"), is_set_apart
    )
    nodes, sibling_counts = [_hash(site)], Counter()
    for element in elements[1:]:
        name = element.name
        sibling_counts[element.parent, name] += element.tag not in FLOW_TAGS
        nodes.append(
            _hash(
                f"{nodes[element.parent]}/{name}/{sibling_counts[element.parent, name]}"
            )
        )
    return elements, blocks, nodes


def _extract_page_nodes(keyed_df: DataFrame) -> DataFrame:
    """Return one row per distinct page and ``node``, with hashes of its ``style`` and its distinct ``texts``."""

    def extract_nodes(site: str, html: str) -> list[tuple[int, int, list[int]]]:
        elements, blocks, nodes = _read(site, html)
        styles = {node: [] for node in nodes}
        texts = {node: set() for node in nodes}
        for node, element in zip(nodes, elements):
            styles[node].append(" ".join(element.inside))
        for block in blocks:
            texts[nodes[block.element]].add(_hash(block.text))
        return [
            (node, _hash("/".join(styles[node])), list(texts[node])) for node in styles
        ]

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node_type = pa.struct(
            {"node": pa.int64(), "style": pa.int64(), "texts": pa.list_(pa.int64())}
        )
        for batch in split_batches(batches, "html"):
            page_nodes = list(
                map(extract_nodes, batch["site"].to_pylist(), batch["html"].to_pylist())
            )
            yield batch.select(["page_key"]).append_column(
                "visits", pa.array(page_nodes, pa.list_(node_type))
            )

    schema = "page_key bigint, visits array<struct<node: bigint, style: bigint, texts: array<bigint>>>"
    parsed_df = (
        keyed_df.select("page_key", "site", "html")
        .mapInArrow(extract_batches, schema)
        .dropDuplicates(["page_key"])
    )
    return stage(parsed_df.select("page_key", inline("visits")))


def _compute_node_importance(nodes_df: DataFrame) -> DataFrame:
    features_df = nodes_df.select(
        "node", posexplode(concat(array("style"), "texts")).alias("place", "feature")
    )
    counts_df = features_df.groupBy(
        "node", (col("place") == 0).alias("is_style"), "feature"
    ).count()
    count = col("count")
    is_style = col("is_style")
    page_count = col("pages")
    stats_df = counts_df.groupBy("node").agg(
        F.sum(when(is_style, count)).alias("pages"),
        count_if(is_style).alias("styles"),
        F.sum(when(is_style, count * log(count))).alias("style_spread"),
        avg(when(~is_style, log(count))).alias("text_spread"),
    )

    def importance(mean_log_count: Column) -> Column:
        """Return the smoothed score with the page count as log base, rounded so summation order has no effect."""
        raw_score = 1 - coalesce(try_divide(mean_log_count, log(page_count)), lit(0))
        return F.round(
            (page_count * raw_score + _PRIOR_PAGES) / (page_count + _PRIOR_PAGES), 9
        )

    presentation = importance(col("style_spread") / page_count)
    content = importance(col("text_spread"))
    return stats_df.select(
        "node",
        "pages",
        "styles",
        presentation.alias("presentation"),
        content.alias("content"),
    )


def _extract_page_text(
    site: str,
    html: str,
    node_scores: Mapping[int, _NodeScore],
    threshold: float,
    use_markup: bool,
) -> str:
    elements, blocks, nodes = _read(site, html)
    scores = [node_scores.get(node, _NodeScore()) for node in nodes]
    roles = (
        get_declared_roles(elements, blocks)
        if use_markup
        else [UNDECLARED] * len(elements)
    )
    blocks = [block for block in blocks if roles[block.element] != FURNITURE]
    if not blocks:
        return ""

    # Weight importance by character count. Link text outside declared content is navigation, so it scores zero.
    char_counts = [0] * len(elements)
    weighted_sums = [0.0] * len(elements)
    node_totals = Counter()
    for block in blocks:
        idx = block.element
        weighted_score = scores[idx].content * (
            len(block.text) - (0 if roles[idx] == CONTENT else block.link_chars)
        )
        char_counts[idx] += len(block.text)
        weighted_sums[idx] += weighted_score
        node_totals[nodes[idx]] += weighted_score
    main_node = max(node_totals, key=node_totals.get)
    cutoff = threshold * scores[nodes.index(main_node)].content

    contains_main = [node == main_node for node in nodes]
    is_kept = [True] * len(elements)
    for idx in range(len(elements) - 1, 0, -1):
        if char_counts[idx]:
            decay = _ATTENUATION ** scores[idx].styles
            parent = elements[idx].parent
            composite = (1 - decay) * scores[idx].presentation + decay * weighted_sums[
                idx
            ] / char_counts[idx]
            is_kept[idx] = contains_main[idx] or composite >= (
                cutoff / 2 if roles[idx] == CONTENT else cutoff
            )
            char_counts[parent] += char_counts[idx]
            weighted_sums[parent] += composite * char_counts[idx]
            contains_main[parent] |= contains_main[idx]
    for idx in range(1, len(elements)):
        is_kept[idx] &= is_kept[elements[idx].parent]
    content_blocks = [block for block in blocks if is_kept[block.element]]
    return " ".join(
        block.text
        for block in (
            find_article_span(elements, content_blocks)
            if use_markup
            else content_blocks
        )
    )
