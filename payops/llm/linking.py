"""Clustering of similar items within groups, without materialising all matching pairs.

Exact duplicates are first collapsed into one *representative* with a ``copies`` count. A group of
representatives too large for one task is partitioned into blocks, and each pair of blocks forms a
*tile*. A tile emits one row per linked member, with its link count and the smallest id reachable
within that tile. These rows are sufficient to compute link counts and connected components.

By the triangle inequality, items within half the distance threshold of a point are all linked to
each other. They form a *clique*, whose links are counted without pairwise comparisons.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payops.llm.blocks import cogroup_by_block, is_sampled, assign_block
from payops.llm.steps import CheckpointStore
from payops.operators.graph import connected_components
from payops.operators.skew import salted_lookup_join, summary_join

# Returns a boolean matrix of links between the rows of the first and second tables. A pair that
# shares several groups must be reported in only one of them.
CompareFn = Callable[[pa.Table, pa.Table], np.ndarray]

# Returns an id for the second table's centroid and a mask of the first table's rows in its clique.
CliqueFinder = Callable[[pa.Table, pa.Table], tuple[int, np.ndarray]]

# Approximate number of rows sampled from a bucket to estimate its centroid.
_CENTROID_SAMPLE_ROWS = 24
_CLIQUES_SCHEMA = pa.schema({"id": pa.int64(), "clique": pa.int64()})


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges ``(src, dst)``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def _link_tile(tile: pa.Table, compare: CompareFn) -> pa.Table:
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    if tile["low_block"][0] == tile["high_block"][0]:
        src, dst = np.nonzero(np.triu(compare(tile, tile), 1))
    else:
        is_low = pc.equal(tile["block"], tile["low_block"]).to_numpy()
        low_indices = np.flatnonzero(is_low)
        high_indices = np.flatnonzero(~is_low)
        rows = columns = np.zeros(0, np.int64)
        if len(low_indices) and len(high_indices):
            rows, columns = np.nonzero(
                compare(tile.take(low_indices), tile.take(high_indices))
            )
        src = low_indices[rows]
        dst = high_indices[columns]
    cliques = tile["clique"].fill_null(0).to_numpy()
    has_no_clique = tile["clique"].is_null().to_numpy()
    is_outside_clique = (
        has_no_clique[src] | has_no_clique[dst] | (cliques[src] != cliques[dst])
    )
    src = src[is_outside_clique]
    dst = dst[is_outside_clique]
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    roots = ids[find_component_roots(len(ids), src, dst)]
    is_linked = link_counts > 0
    return pa.table(
        {
            "id": ids[is_linked],
            "links": link_counts[is_linked],
            "root": roots[is_linked],
        }
    )


def _compute_block_count(load: Column, member_count: Column) -> Column:
    return F.least(F.greatest(F.ceil(load), F.lit(1)), member_count)


def with_cliques(
    items: DataFrame,
    bucket_key: Column,
    load: Column,
    find_clique: CliqueFinder,
    checkpoints: CheckpointStore,
    with_content: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add a ``clique`` column, null for most rows, to the checkpointed items.

    Searches for one clique in each ``bucket_key`` bucket larger than a block. ``load`` is the
    fraction of a block an item fills. ``with_content`` adds missing columns ``find_clique`` needs.
    """
    keyed_items = items.withColumn("crowd", bucket_key)
    row_count = F.count("*")
    block_count = _compute_block_count(F.sum(load), row_count).alias("blocks")
    buckets = keyed_items.groupBy("crowd").agg(block_count, row_count.alias("members"))
    buckets = checkpoints.store(
        buckets.filter(f"blocks > 1 AND members > {_CENTROID_SAMPLE_ROWS}")
    )
    if buckets.isEmpty():
        return items.withColumn("clique", F.lit(None).cast("long"))

    def assign_clique(block: pa.Table, sample: pa.Table) -> dict:
        clique_id, in_clique = find_clique(block, sample.sort_by("id"))
        return {
            "id": block["id"].filter(in_clique),
            "clique": np.full(in_clique.sum(), clique_id),
        }

    members = checkpoints.store(
        with_content(salted_lookup_join(keyed_items, buckets, ["crowd"]))
    )
    sample = checkpoints.store(
        members.filter(is_sampled("crowd", _CENTROID_SAMPLE_ROWS))
    )
    cliques = cogroup_by_block(members, sample, "crowd", assign_clique, _CLIQUES_SCHEMA)
    return checkpoints.store(items.join(cliques, "id", "left"))


def assign_comparison_blocks(
    members: DataFrame, group_cols: Sequence[str], load: Column
) -> DataFrame:
    """Assign blocks to the checkpointed members that need comparing within their group.

    Adds ``block`` and ``meets``; a row is compared against blocks 0 to ``meets - 1``. The group's
    largest clique fills the last blocks, which are not compared with each other. ``load`` is the
    fraction of a block that a member fills.
    """
    clique = F.col("clique")
    member_count = F.count("*").alias("members")
    clique_stats = members.groupBy(*group_cols, clique).agg(
        F.sum(load).alias("load"), member_count
    )
    largest_clique = F.max(
        F.when(clique.isNotNull(), F.struct("load", "members", clique))
    )
    largest_stats = {
        name: F.coalesce(largest_clique[name], F.lit(0)) for name in ("load", "members")
    }
    layouts = clique_stats.groupBy(*group_cols).agg(
        largest_clique["clique"].alias("core"),
        _compute_block_count(*largest_stats.values()).alias("inner_blocks"),
        _compute_block_count(
            *(F.sum(name) - value for name, value in largest_stats.items())
        ).alias("outer_blocks"),
        F.sum("members").alias("members"),
    )
    layouts = layouts.filter("members > 1 AND outer_blocks > 0").drop("members")
    in_largest = clique == F.col("core")
    inner = F.col("inner_blocks")
    outer = F.col("outer_blocks")
    return summary_join(members, layouts, group_cols).select(
        *members.columns,
        F.when(in_largest, outer + assign_block(inner))
        .otherwise(assign_block(outer))
        .alias("block"),
        F.when(in_largest, outer).otherwise(outer + inner).alias("meets"),
    )


def link_groups(
    members: DataFrame, group_cols: Sequence[str], compare: CompareFn
) -> DataFrame:
    """Find non-clique links in ``assign_comparison_blocks`` output; needs ``id`` and ``copies``."""
    replicated = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("meets") - 1))
    )
    tiles = replicated.withColumns(
        {
            "low_block": F.least("block", "other"),
            "high_block": F.greatest("block", "other"),
        }
    )
    return (
        tiles.drop("meets", "other")
        .groupBy(*group_cols, "low_block", "high_block")
        .applyInArrow(
            lambda tile: _link_tile(tile, compare), "id long, links long, root long"
        )
    )


def link_cliques(items: DataFrame) -> DataFrame:
    """Return the intra-clique links of checkpointed items, in the ``link_groups`` output schema."""
    members = items.filter(F.col("clique").isNotNull()).select("id", "copies", "clique")
    totals = members.groupBy("clique").agg(
        F.sum("copies").alias("all"), F.min("id").alias("root")
    )
    link_count = (F.col("all") - F.col("copies")).alias("links")
    return salted_lookup_join(members, totals, ["clique"]).select(
        "id", link_count, "root"
    )


def label_classes(
    representatives: DataFrame, links: DataFrame, checkpoints: CheckpointStore
) -> DataFrame:
    """Add ``n_links`` and ``class_id`` to each representative; both also apply to its duplicates.

    ``links`` is the union of ``link_groups`` and ``link_cliques``. ``class_id`` is the minimum id.
    """
    links = checkpoints.store(links)
    components = checkpoints.store(
        connected_components(links.selectExpr("id AS node", "root AS neighbour"))
    )
    class_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    classes = salted_lookup_join(components, class_ids, ["component"]).selectExpr(
        "node AS id", "class_id"
    )
    totals = links.groupBy("id").agg(F.sum("links").alias("links")).join(classes, "id")
    return (
        representatives.join(totals, "id", "left")
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .withColumn("class_id", F.coalesce("class_id", "id"))
        .drop("id", "copies", "links")
    )
