"""Check connected components and shortest paths against a pure Python breadth-first search."""

import random
from collections import defaultdict
from unittest.mock import Mock

import pytest

from ledgerloom.operators import graph
from ledgerloom.operators.graph import connected_components, nearest_sources


def make_skewed_graph(chain: int) -> list[tuple[int, str]]:
    """Build a hub linking a third of the nodes, a randomly ordered chain attached to it, and small components."""
    rng = random.Random(chain)
    nodes = rng.sample(range(-(10**15), 10**15), 600 + chain)
    hub_edges = [(node, "agent") for node in nodes[400:601]]
    chain_edges = [
        (node, f"step{index + offset}")
        for index, node in enumerate(nodes[600:])
        for offset in (0, 1)
    ]
    random_edges = {
        (node, f"phone{rng.randrange(900)}") for node in nodes[:400] for _ in range(2)
    }
    return hub_edges + chain_edges + sorted(random_edges)


def distances_from(start, edges):
    nodes_by_link = defaultdict(set)
    links = defaultdict(set)
    for node, link in edges:
        nodes_by_link[link].add(node)
        links[node].add(link)
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier = {
            n for node in frontier for link in links[node] for n in nodes_by_link[link]
        } - distances.keys()
        hops += 1
    return distances


@pytest.mark.usefixtures("spread_out")
def test_connected_components_handles_long_chains(spark):
    edges = make_skewed_graph(chain=400)
    components = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(edges, ["node", "link"])
    ).collect():
        components[component].add(node)

    assert all(
        members == distances_from(component, edges).keys()
        for component, members in components.items()
    )
    isolated_nodes = {node for node, _ in edges}.difference(*components.values())
    assert all(len(distances_from(node, edges)) == 1 for node in isolated_nodes)


@pytest.mark.parametrize(("chain", "block_size"), [(400, 100_000), (400, 300), (6, 50)])
def test_nearest_sources_matches_bfs_within_and_across_tasks(spark, chain, block_size):
    edges = make_skewed_graph(chain)
    nodes = sorted({node for node, _ in edges})
    sources = {
        node: f"S{node % 1000:03}/{node}" for node in random.Random(0).sample(nodes, 40)
    }
    expected = {}
    for source, name in sources.items():
        for node, hops in distances_from(source, edges).items():
            expected[node] = min(expected.get(node, (hops, name)), (hops, name))

    rows = [(node, link, sources.get(node)) for node, link in edges]
    df = nearest_sources(
        spark.createDataFrame(rows, "node bigint, link string, source string"),
        block_size,
    )
    assert sorted(df.select("node", "hops", "source").collect()) == sorted(
        (n, *best) for n, best in expected.items()
    )


def test_chain_longer_than_block_converges_in_few_iterations(spark, monkeypatch):
    nodes = random.Random(0).sample(range(10**15), 1000)
    rows = [
        (node, index + offset, None if index else "S")
        for index, node in enumerate(nodes)
        for offset in (0, 1)
    ]
    monkeypatch.setattr(
        graph, "_cross_links", cross_links_spy := Mock(wraps=graph._cross_links)
    )
    df = nearest_sources(
        spark.createDataFrame(rows, "node bigint, link bigint, source string"),
        block_size=1000,
    )
    assert sorted(df.collect()) == sorted(
        (node, hops, "S") for hops, node in enumerate(nodes)
    )
    assert cross_links_spy.call_count <= 25
