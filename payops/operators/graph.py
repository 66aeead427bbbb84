"""Connected components and shortest distances in undirected graphs of any size.

A graph is a DataFrame of ``node`` and ``neighbour`` pairs. Both algorithms propagate labels along
the edges, many steps per Spark job, and checkpoint their state to shared storage between jobs. The
edges of high-degree nodes are spread across tasks, and their incoming labels are partially
aggregated before the shuffle.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payops.operators.skew import MAX_BROADCAST_ROWS, HotKeys, salted_lookup_join
from payops.sources.scratch import materialize, materialize_and_count

STEPS_PER_JOB = 8

# Approximate number of edges searched by one task.
BLOCK_EDGES = 200_000


def _build_edge_struct(node: str, neighbour: str) -> Column:
    return F.struct(F.col(node).alias("node"), F.col(neighbour).alias("neighbour"))


@dataclass(frozen=True)
class _Adjacency:
    """A materialised graph with each edge in both directions and a self-loop at each endpoint."""

    pairs: DataFrame
    size: int
    hubs: HotKeys

    @classmethod
    def of(cls, edges: DataFrame) -> "_Adjacency":
        endpoints = ("node", "neighbour")
        endpoint_pairs = F.array(
            *(
                _build_edge_struct(node, neighbour)
                for node in endpoints
                for neighbour in endpoints
            )
        )
        non_loop_edges = edges.where(F.col("node") != F.col("neighbour"))
        return cls.stored(non_loop_edges.select(F.inline(endpoint_pairs)).distinct())

    @classmethod
    def stored(cls, pairs: DataFrame) -> "_Adjacency":
        pairs, size = materialize_and_count(pairs)
        return cls(pairs, size, HotKeys.of(pairs, ["node"], size))

    @property
    def is_small(self) -> bool:
        return self.size <= MAX_BROADCAST_ROWS

    def spread(self, labels: DataFrame) -> DataFrame:
        """Assign each node the minimum label in its neighbourhood, ``STEPS_PER_JOB`` times."""
        pairs = F.broadcast(self.pairs) if self.is_small else self.pairs
        for _ in range(STEPS_PER_JOB):
            candidates = self.hubs.join(pairs, labels)
            labels = (
                candidates.groupBy("neighbour")
                .agg(F.min("label"))
                .toDF("node", "label")
            )
        return labels


def _iter_contractions(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield a mapping from each remaining ``node`` to its ``component`` per contraction round.

    This is randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): nodes merge into the nearby node with the lowest hash until no edges remain.
    The graph shrinks by a constant factor each round, regardless of its diameter.
    """
    for seed in count():
        graph = _Adjacency.of(edges)
        if not graph.size:
            return
        nodes = graph.pairs.where(F.col("node") == F.col("neighbour"))
        initial_labels = nodes.select(
            "node", F.struct(F.xxhash64(F.lit(seed), "node"), "node").alias("label")
        )
        labels = graph.spread(initial_labels)
        contraction = materialize(
            labels.select("node", F.col("label.node").alias("component"))
        )
        yield contraction
        edges = graph.pairs.where(F.col("node") < F.col("neighbour"))
        for _ in ("node", "neighbour"):
            relabelled = graph.hubs.join(edges, contraction).select(
                "neighbour", "component"
            )
            edges = relabelled.toDF("node", "neighbour")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, identified by one of its nodes."""
    contractions = list(_iter_contractions(edges)) or [
        edges.selectExpr("node", "node AS component").limit(0)
    ]
    return reduce(_compose_contractions, reversed(contractions))


def _compose_contractions(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = salted_lookup_join(
        earlier, later.toDF("component", "final"), ["component"], "left"
    )
    return joined.select("node", F.coalesce("final", "component").alias("component"))


def _partition_edges(edges: DataFrame) -> DataFrame:
    """Assign each edge to a ``block``, co-locating as many neighbouring edges as will fit.

    Each edge joins the largest of its contraction groups that still fits in a block. Those groups
    are then hash-partitioned across the blocks.
    """
    edges, num_edges = materialize_and_count(
        edges.where(F.col("node") != F.col("neighbour"))
    )
    assigned = edges.withColumns(
        {"group": F.col("node"), "part": F.xxhash64("node", "neighbour")}
    )
    for contraction in _iter_contractions(edges):
        group_mapping = contraction.toDF("group", "to")
        merged = HotKeys.of(assigned, ["group"], num_edges).join(
            assigned, group_mapping, "left"
        )
        merged = materialize(
            merged.withColumn("group", F.coalesce("to", "group")).drop("to")
        )
        with_counts = HotKeys.of(merged, ["group"], num_edges).join(
            merged, merged.groupBy("group").count()
        )
        partition_key = F.when(
            F.col("count") <= BLOCK_EDGES, F.xxhash64("group")
        ).otherwise(F.col("part"))
        assigned = with_counts.withColumn("part", partition_key).drop("count")
    num_blocks = max(
        num_edges // BLOCK_EDGES, edges.sparkSession.sparkContext.defaultParallelism
    )
    block = F.pmod("part", F.lit(num_blocks)).alias("block")
    return materialize(assigned.select(block, "node", "neighbour").repartition("block"))


def _propagate_labels(
    blocks: DataFrame, members: DataFrame, labels: DataFrame
) -> DataFrame:
    """Propagate ``labels`` within their blocks and return the best per block and reached node."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def search_block(edges: pd.DataFrame, frontier: pd.DataFrame) -> pd.DataFrame:
        neighbours = defaultdict(list)
        for node, neighbour in zip(edges.node, edges.neighbour, strict=True):
            neighbours[node].append(neighbour)
            neighbours[neighbour].append(node)
        queue = sorted(
            zip(frontier.distance, frontier.source, frontier.start, strict=True)
        )
        visited = []
        while queue:
            distance, source, node = heapq.heappop(queue)
            if node in neighbours:
                visited.append((node, distance, source))
                for neighbour in neighbours.pop(node):
                    heapq.heappush(queue, (distance + 1, source, neighbour))
        return pd.DataFrame(visited, columns=["node", "distance", "source"])

    frontier = members.join(labels, "node").selectExpr(
        "home", "node AS start", "distance", "source"
    )
    active_blocks = blocks.join(
        frontier.selectExpr("home AS block").distinct(), "block", "left_semi"
    )
    return (
        active_blocks.groupBy("block")
        .cogroup(frontier.groupBy("home"))
        .applyInPandas(search_block, "node string, distance int, source string")
    )


def _select_best_labels(labels: DataFrame) -> DataFrame:
    min_label = F.min(F.struct(*labels.columns[1:])).alias("least")
    return labels.groupBy("node").agg(min_label).select("node", "least.*")


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the ``distance`` to it.

    Node ids must be strings and ``sources`` must be distinct. Ties go to the lowest source id. The
    graph is materialised once, in blocks of neighbouring edges. Each job propagates the newly
    improved labels through their blocks to the boundary nodes (Yan et al., "Blogel", 2014), so the
    number of jobs depends on how many blocks a path crosses rather than on its length.
    """
    blocks = _partition_edges(edges)
    endpoints = blocks.selectExpr(
        "block AS home", "explode(array(node, neighbour)) AS node"
    )
    members = materialize(endpoints.distinct())
    boundary_nodes, num_pending = materialize_and_count(
        members.groupBy("node").count().where("count > 1")
    )
    labels = materialize(sources.selectExpr("node", "0 AS distance", "node AS source"))
    frontier = labels
    while num_pending:
        candidates = _propagate_labels(blocks, members, frontier).join(
            boundary_nodes, "node", "left_semi"
        )
        combined = labels.withColumn("is_new", F.lit(False)).union(
            candidates.select("*", F.lit(True))
        )
        best, num_pending = materialize_and_count(
            _select_best_labels(combined), counted=F.col("is_new")
        )
        labels = best.drop("is_new")
        frontier = best.where("is_new").drop("is_new")
    return _select_best_labels(labels.union(_propagate_labels(blocks, members, labels)))
