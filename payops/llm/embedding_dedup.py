"""Find near-duplicate embeddings by comparing vectors within spherical k-means cells.

Follows Abbas et al., "SemDeDup" (2023), except that each vector is assigned to several of its
nearest cells, so pairs that straddle a cell boundary are still compared.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payops.llm.arrays import get_values_and_offsets
from payops.llm.cells import CellTree
from payops.llm.linking import (
    label_classes,
    link_cliques,
    link_groups,
    assign_comparison_blocks,
    with_cliques,
)
from payops.llm.steps import materialise_until_exit, working_steps
from payops.llm.vectors import is_valid_vector, to_matrix, normalise_rows
from payops.operators.skew import salted_lookup_join


def _build_cell_matrix(table: pa.Table) -> np.ndarray:
    """Return each row's cell ids as a matrix, padding shorter rows with their last id."""
    cells, offsets = get_values_and_offsets(table["cells"])
    indices = offsets[:-1, None] + np.arange(np.diff(offsets).max())
    return cells[np.minimum(indices, offsets[1:, None] - 1)]


def _find_similar_pairs(
    left: pa.Table, right: pa.Table, threshold: float
) -> np.ndarray:
    """Return a mask of the pairs that meet the threshold and share no lower-numbered cell."""
    left_vectors, right_vectors = (
        normalise_rows(to_matrix(side["embedding"])) for side in (left, right)
    )
    is_linked = left_vectors @ right_vectors.T >= threshold
    rows, columns = np.nonzero(is_linked)
    right_cell_matrix = _build_cell_matrix(right).T
    for left_cells in _build_cell_matrix(left).T:
        is_lower = left_cells[rows] < left["cell"][0].as_py()
        candidate_rows = rows[is_lower]
        candidate_columns = columns[is_lower]
        for right_cells in right_cell_matrix:
            shares_cell = left_cells[candidate_rows] == right_cells[candidate_columns]
            is_linked[candidate_rows[shares_cell], candidate_columns[shares_cell]] = (
                False
            )
    return is_linked


def _find_clique(
    block: pa.Table, drawn: pa.Table, threshold: float
) -> tuple[int, np.ndarray]:
    """Return a clique id and a mask of the vectors within half the threshold angle of its centroid.

    The centroid is the mean of the most-linked vector in the sample ``drawn`` and its neighbours.
    """
    block_vectors, sample_vectors = (
        normalise_rows(to_matrix(side["embedding"])) for side in (block, drawn)
    )
    is_linked = sample_vectors @ sample_vectors.T >= threshold
    best_index = int(is_linked.sum(axis=1).argmax())
    centroid = normalise_rows(
        sample_vectors[is_linked[best_index]].sum(axis=0, keepdims=True)
    )[0]
    return (
        drawn["id"][best_index].as_py(),
        block_vectors @ centroid > np.sqrt((1 + threshold) / 2) + 1e-9,
    )


def find_duplicate_embeddings(
    df: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    cell_rows: int = 1024,
    probes: int = 4,
    block_rows: int = 1024,
    sample_values: int = 1 << 21,
) -> DataFrame:
    """Group near-duplicate vectors into connected components and mark one per group to keep.

    Vectors are linked if their double-precision cosine similarity is at least ``threshold``.
    Returns one row per ``vec_id`` with ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the minimum id in its component) and ``kept`` (true for that minimum id).

    If ``within`` names a column, only rows with the same non-null value in it are compared. Cells
    have a target size of ``cell_rows``, and each vector is assigned to its ``probes`` nearest.
    Centroids are fitted on samples of at most about ``sample_values`` vector components, and
    oversized cells are split again. Every row is assigned, and each cell is compared exhaustively
    in tiles of ``block_rows``, whatever its size. Only pairs that share no cell can be missed.

    Null vectors, zero vectors and vectors with a null or non-finite component are never linked, nor
    are vectors of different dimensions. Rows with a null id are dropped, and duplicate ids are
    resolved by keeping the vector that sorts last.
    """
    scope = F.col("scope")
    embedding = F.col("embedding")
    content = F.struct(
        embedding, (F.col(within) if within else F.lit(0)).alias("scope")
    )
    digest = F.unhex(F.md5(F.to_json(F.struct(scope, embedding))))
    with working_steps(df.sparkSession) as checkpoints:
        vectors = checkpoints.store(
            df.filter(F.col("vec_id").isNotNull())
            .select(F.col("vec_id").cast("long").alias("id"), content.alias("content"))
            .groupBy("id")
            .agg(F.max("content").alias("content"))
            .select("id", "content.*")
            .withColumn(
                "digest", F.when(is_valid_vector(embedding) & scope.isNotNull(), digest)
            )
        )
        distinct_vectors = checkpoints.store(
            vectors.filter(F.col("digest").isNotNull())
            .groupBy("digest")
            .agg(
                F.min("id").alias("id"),
                F.count("*").alias("copies"),
                F.first(scope).alias("scope"),
                F.first(embedding).alias("embedding"),
            )
            .withColumn("dimension", F.size(embedding))
        )
        tree = CellTree(threshold, cell_rows, probes, sample_values)
        cell_keys = ["scope", "dimension", "cell"]
        row_weight = F.lit(1 / block_rows)
        assigned = with_cliques(
            tree.assign(distinct_vectors.drop("digest"), checkpoints),
            F.xxhash64(scope, F.col("cells")[0]),
            row_weight,
            partial(_find_clique, threshold=threshold),
            checkpoints,
        )
        members = assign_comparison_blocks(
            assigned.withColumn("cell", F.explode("cells")), cell_keys, row_weight
        )
        links = link_groups(
            members, cell_keys, partial(_find_similar_pairs, threshold=threshold)
        )
        links = links.union(link_cliques(assigned))
        components = label_classes(
            distinct_vectors.select("digest", "id", "copies"), links, checkpoints
        )
        linked_vectors = components.filter("n_links > 0")
        component_id = F.coalesce("class_id", "id")
        return materialise_until_exit(
            salted_lookup_join(
                vectors.select("id", "digest"), linked_vectors, ["digest"], "left"
            ).select(
                F.col("id").alias("vec_id"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                (component_id == F.col("id")).alias("kept"),
            )
        )
