"""Check connected components and distances against a pure-Python breadth-first search."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from payops.operators import graph
from tests.compare import values


def _make_chain(name, length):
    return [(f"{name}{n}", f"{name}{n + 1}") for n in range(length)]


HUB_EDGES = [("hub", f"spoke{n}") for n in range(80)] + [("spoke7", "c0")]
RING_EDGES = [*_make_chain("r", 7), ("r7", "r0")]
IRREGULAR_EDGES = [("self", "self"), ("a", "A"), ("a", "A"), ("A", "a"), ("a ", "")]
RANDOM_EDGES = [(f"x{n}", f"x{random.Random(n).randrange(90)}") for n in range(45)]
EDGES = _make_chain("c", 20) + HUB_EDGES + RING_EDGES + IRREGULAR_EDGES + RANDOM_EDGES

# Ladder graph: two long chains with cross edges from the 100th node onwards.
LADDER_EDGES = (
    _make_chain("l", 3000)
    + _make_chain("m", 3000)
    + [(f"l{n}", f"m{n + 1}") for n in range(99, 3000)]
)


def _distances(edges, source):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def _make_edges_df(spark, edges):
    nodes, neighbours = zip(*edges, strict=True)
    return spark.createDataFrame(pa.table({"node": nodes, "neighbour": neighbours}))


def _assert_finds_nearest(spark, edges, sources):
    nearest_by_node = {}
    for source in sources:
        for node, distance in _distances(edges, source).items():
            nearest_by_node[node] = min(
                nearest_by_node.get(node, (distance, source)), (distance, source)
            )
    sources_df = spark.createDataFrame(pa.table({"node": sources}))
    result_df = graph.find_nearest_sources(_make_edges_df(spark, edges), sources_df)
    assert values(result_df, *result_df.columns) == sorted(
        (node, *nearest) for node, nearest in nearest_by_node.items()
    )


@pytest.fixture
def as_if_large(small_slices, monkeypatch):
    """Lower thresholds so a small graph takes many jobs and exceeds broadcast and task limits."""
    monkeypatch.setattr(graph, "STEPS_PER_JOB", 3)
    monkeypatch.setattr(graph, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(graph, "BLOCK_EDGES", 10)


def test_connected_components(spark, as_if_large):
    nodes_by_component = defaultdict(set)
    for node, component in graph.connected_components(
        _make_edges_df(spark, EDGES)
    ).collect():
        nodes_by_component[component].add(node)
    expected = {frozenset(_distances(EDGES, src)) for src, dst in EDGES if src != dst}
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_nearest_sources_breaks_ties_by_smallest_source_id(spark, as_if_large):
    sources = ["spoke9", "spoke1", "c20", "d0", "r4", "r0", "unlinked"]
    _assert_finds_nearest(spark, EDGES + _make_chain("d", 10), sources)


def test_nearest_sources_converges_on_deep_graph(spark):
    _assert_finds_nearest(spark, LADDER_EDGES, ["m0", "l0"])
