"""Partition vectors into overlapping cells with hierarchical spherical k-means.

All vectors of the same dimension start in one cell. A task fits centroids on a bounded sample of a
cell, and each vector in the cell is then assigned to its few nearest centroids. Oversized cells are
split recursively, so the cell count scales with the table while no task holds more than one sample
or block.

A group of near-duplicates is kept in one cell, because scattering it over several would lose most
of its links. Duplicates that are linked to each other get a single centroid. Looser duplicates,
linked only to their original, may get many centroids, which are then merged into one cell.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from payops.llm.arrays import build_list_array, lengths_to_offsets
from payops.llm.blocks import cogroup_by_block, is_sampled
from payops.llm.linking import find_component_roots
from payops.llm.steps import CheckpointStore
from payops.llm.vectors import to_matrix, normalise_rows
from payops.operators.skew import summary_join

# Sampled vectors per centroid: the target, if the sample size limit allows, and the minimum.
_DRAWN_PER_CENTRE, _FEWEST_PER_CENTRE = 32, 8

# Samples are compared pairwise, so low-dimensional vectors use the row limit of this dimension.
_MIN_DIMENSION = 64
_MAX_PRODUCT_VALUES = 1 << 21

_CENTROIDS_SCHEMA = pa.schema(
    {
        "cell": pa.int64(),
        "blocks": pa.int64(),
        "centres": pa.binary(),
        "part_of": pa.binary(),
    }
)
_ASSIGNMENTS_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "cell": pa.int64(),
        "members": pa.int64(),
        "parts": pa.list_(pa.int64()),
    }
)


def _normalise_embeddings(table: pa.Table) -> np.ndarray:
    return normalise_rows(to_matrix(table["embedding"])).astype(np.float32)


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` nearest centroids for each vector, nearest first."""
    indices = np.empty((len(unit_vectors), k), np.int64)
    batch_size = max(_MAX_PRODUCT_VALUES // len(centroids), 1)
    for start in range(0, len(unit_vectors), batch_size):
        cosines = unit_vectors[start : start + batch_size] @ centroids.T
        for rank in range(k):
            nearest = indices[start : start + batch_size, rank] = cosines.argmax(axis=1)
            cosines[np.arange(len(cosines)), nearest] = -np.inf
    return indices


def _deduplicate_vectors(
    unit_vectors: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors with no earlier near-duplicate and their group sizes, largest first."""
    parents = np.arange(len(unit_vectors))
    batch_size = max(_MAX_PRODUCT_VALUES // len(unit_vectors), 1)
    for start in range(0, len(unit_vectors), batch_size):
        is_similar = (
            unit_vectors[start : start + batch_size]
            @ unit_vectors[: start + batch_size].T
            >= threshold
        )
        np.fill_diagonal(is_similar[:, start:], True)
        parents[start : start + batch_size] = is_similar.argmax(axis=1)
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    roots, weights = np.unique(parents, return_counts=True)
    order = np.argsort(-weights, kind="stable")
    return unit_vectors[roots[order]], weights[order]


def _merge_close_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Map each centroid to the lowest index in its connected component.

    Centroids are connected if they are within twice the threshold angle. Two near-duplicates of the
    same vector are never further apart than that, and neither are means of such duplicates.
    """
    roots = np.arange(len(centroids))
    batch_size = max(_MAX_PRODUCT_VALUES // len(centroids), 1)
    for start in range(0, len(centroids), batch_size):
        cosines = centroids[start : start + batch_size] @ centroids.T
        src, dst = np.nonzero(cosines >= 2 * max(threshold, 0) ** 2 - 1)
        roots = find_component_roots(len(centroids), roots[start + src], roots[dst])[
            roots
        ]
    return roots


def spherical_kmeans(
    unit_vectors: np.ndarray, weights: np.ndarray, k: int, tolerance: float = 1e-3
) -> np.ndarray:
    """Fit unit centroids, starting from the first ``k`` vectors, until the mean cosine converges."""
    centroids = unit_vectors[:k].copy()
    mean_cosine = -1.0
    weighted = unit_vectors * weights[:, None].astype(unit_vectors.dtype)
    while True:
        sums = np.zeros_like(centroids)
        np.add.at(
            sums, _find_nearest_centroids(unit_vectors, centroids, 1)[:, 0], weighted
        )
        norms = np.linalg.norm(sums, axis=1)
        centroids[norms > 0] = normalise_rows(sums[norms > 0])
        prev_mean_cosine = mean_cosine
        mean_cosine = norms.sum() / weights.sum()
        if mean_cosine - prev_mean_cosine < tolerance:
            return centroids


@dataclass(frozen=True)
class CellTree:
    """Hierarchical partitioner that builds cells of about ``cell_rows`` vectors.

    Each vector is assigned to its ``probes`` nearest cells at every level. Vectors with a cosine
    similarity of at least ``threshold`` are near-duplicates. Each sample, and each block of vectors
    assigned in one task, is limited to about ``sample_values`` vector components.
    """

    threshold: float
    cell_rows: int
    probes: int
    sample_values: int

    def _fit(self, sample: pa.Table, min_children: int) -> pa.Table:
        """Fit a cell's centroids and map each to a child cell.

        Returns an empty table if there would be fewer than ``min_children`` child cells.
        """
        unit_vectors, weights = _deduplicate_vectors(
            _normalise_embeddings(sample.sort_by("draw")), self.threshold
        )
        target_centroids = sample["members"][0].as_py() * self.probes / self.cell_rows
        samples_per_centroid = max(len(sample) / target_centroids, _FEWEST_PER_CENTRE)
        num_centroids = math.ceil(np.minimum(weights / samples_per_centroid, 1).sum())
        if num_centroids < min_children:
            return _CENTROIDS_SCHEMA.empty_table()
        centroids = spherical_kmeans(unit_vectors, weights, num_centroids)
        centroid_to_child = _merge_close_centroids(centroids, self.threshold)
        if len(np.unique(centroid_to_child)) < min_children:
            return _CENTROIDS_SCHEMA.empty_table()
        model_columns = [centroids.tobytes()], [centroid_to_child.tobytes()]
        return pa.table(
            [sample["cell"][:1], sample["blocks"][:1], *model_columns],
            schema=_CENTROIDS_SCHEMA,
        )

    def _move(self, block: pa.Table, model: pa.Table) -> dict:
        unit_vectors = _normalise_embeddings(block)
        centroids = np.frombuffer(model["centres"][0].as_py(), np.float32)
        centroids = centroids.reshape(-1, unit_vectors.shape[1])
        nearest = _find_nearest_centroids(
            unit_vectors, centroids, min(self.probes, len(centroids))
        )
        centroid_to_child = np.frombuffer(model["part_of"][0].as_py(), np.int64)
        child_ids = block["first_part"].to_numpy()[:, None] + centroid_to_child[nearest]
        is_first_occurrence = ~np.tril(
            child_ids[:, :, None] == child_ids[:, None, :], -1
        ).any(axis=2)
        child_lists = build_list_array(
            child_ids[is_first_occurrence],
            lengths_to_offsets(is_first_occurrence.sum(axis=1)),
        )
        return {name: block[name] for name in ("id", "cell", "members")} | {
            "parts": child_lists
        }

    def _divide(
        self,
        vectors: DataFrame,
        cells_to_split: DataFrame,
        min_children: int,
        checkpoints: CheckpointStore,
    ) -> DataFrame:
        """Split cells and return the child cells (``parts``) of each vector in each split ``cell``."""
        rows_per_task = F.ceil(
            self.sample_values / F.greatest("dimension", F.lit(_MIN_DIMENSION))
        )
        target_centroids = F.col("members") * self.probes / self.cell_rows
        exploded = vectors.select("*", F.explode("cells").alias("cell"))
        members = summary_join(exploded, cells_to_split, ["cell"]).select(
            *("id", "embedding", "dimension", "cell", "members"),
            F.ceil(F.col("members") / rows_per_task).alias("blocks"),
            F.xxhash64("scope", "cell").alias("first_part"),
        )
        centroids = checkpoints.store(
            members.where(
                is_sampled(
                    "cell",
                    F.least(
                        F.ceil(target_centroids) * _DRAWN_PER_CENTRE, rows_per_task
                    ),
                )
            )
            .withColumn("draw", F.xxhash64("id"))
            .groupBy("cell")
            .applyInArrow(
                lambda sample: self._fit(sample, min_children),
                from_arrow_schema(_CENTROIDS_SCHEMA),
            )
        )
        return checkpoints.store(
            cogroup_by_block(
                members, centroids, "cell", self._move, _ASSIGNMENTS_SCHEMA
            )
        )

    def assign(self, vectors: DataFrame, checkpoints: CheckpointStore) -> DataFrame:
        """Add a ``cells`` column, nearest first, to rows of id, scope, embedding and dimension.

        Vectors in different scopes share the first-level centroids but never a cell.
        """
        root_cell = F.col("dimension").cast("long")
        cell_size = F.count("*").alias("members")
        cells_to_split = vectors.groupBy(root_cell.alias("cell")).agg(cell_size)
        min_children = 1
        vectors = vectors.withColumn("cells", F.array(root_cell))
        while not cells_to_split.isEmpty():
            assignments = self._divide(
                vectors, cells_to_split, min_children, checkpoints
            )
            children_by_cell = F.map_from_entries(
                F.collect_list(F.struct("cell", "parts"))
            ).alias("parts")
            updated_cells = F.transform(
                "cells", lambda cell: F.coalesce(F.col("parts")[cell], F.array(cell))
            )
            vectors = checkpoints.store(
                vectors.join(
                    assignments.groupBy("id").agg(children_by_cell), "id", "left"
                )
                .withColumn("cells", F.flatten(updated_cells))
                .drop("parts")
            )
            # A split only reduces the pair count if it has more than probes squared children. A
            # child with over half of its parent's vectors is not split, which bounds the depth.
            min_children = self.probes**2 + 1
            max_cell_size = self.probes * self.cell_rows
            cells_to_split = (
                assignments.select(
                    F.explode("parts").alias("cell"), F.col("members").alias("before")
                )
                .groupBy("cell", "before")
                .agg(cell_size)
                .where(
                    (F.col("members") > max_cell_size)
                    & (2 * F.col("members") <= F.col("before"))
                )
                .drop("before")
            )
        return vectors
