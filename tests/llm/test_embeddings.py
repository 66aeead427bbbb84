"""Test nearest-neighbour search and embedding deduplication against brute-force results."""

import numpy as np
import pytest

from payops.llm.cells import CellTree, spherical_kmeans
from payops.llm.embedding_dedup import find_duplicate_embeddings
from payops.llm.linking import find_component_roots
from payops.llm.neighbours import (
    Quantised,
    find_nearest_neighbours,
    compute_score_bounds,
)
from payops.llm.steps import working_steps
from payops.llm.vectors import normalise_rows
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def table(spark, vectors, labels=None):
    labels = labels if labels is not None else [0] * len(vectors)
    rows = list(zip(range(len(vectors)), vectors, labels, strict=True))
    return with_conflicting_columns(spark.createDataFrame(rows, SCHEMA).coalesce(2))


@pytest.mark.parametrize("dimension", [1, 7, 64, 1500])
def test_score_bounds_are_valid_and_tight(dimension):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(60, dimension)) * 10.0 ** rng.integers(-20, 20, (60, 1))
    quantised = Quantised.of(np.arange(60), vectors)
    (lower, upper), scores = (
        compute_score_bounds(quantised, quantised),
        vectors @ vectors.T,
    )
    assert quantised.codes.dtype == np.int8
    assert (lower <= scores).all() and (scores <= upper).all()
    assert (upper - lower < 0.05 * np.outer(quantised.lengths, quantised.lengths)).all()


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(900, 16)) * rng.uniform(0.5, 2, (900, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    df = table(spark, vectors.tolist())
    actual = find_nearest_neighbours(
        df.filter("vec_id % 20 = 0"), df, k=20, block_values=600
    )

    expected = []
    for query_id in range(0, 900, 20):
        scores = (vectors.astype(float) * vectors[query_id].astype(float)).sum(axis=1)
        nearest = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:20]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest, 1)
        ]
    assert sorted(map(tuple, actual.collect())) == expected


def test_neighbour_search_ignores_invalid_rows(spark):
    df = table(spark, [[1.0, 0.0], [-2.0, 1.0], [1.0, 1.0, 1.0], *INVALID_VECTORS])
    df = df.union(df).unionByName(
        spark.createDataFrame([(None, [9.0, 9.0], 0)], SCHEMA), allowMissingColumns=True
    )
    actual = find_nearest_neighbours(df, df).collect()
    assert sorted(map(tuple, actual)) == [(0, 1, 1, -2.0), (1, 1, 0, -2.0)]
    assert find_nearest_neighbours(df, table(spark, [])).isEmpty()


def test_kmeans_recovers_orthogonal_centroids():
    noise = np.random.default_rng(0).normal(0, 0.05, (300, 3))
    centroids = spherical_kmeans(
        normalise_rows(np.tile(np.eye(3), (100, 1)) + noise), np.ones(300), 3
    )
    assert centroids == pytest.approx(np.eye(3), abs=0.02)


def brute_force_groups(vectors, labels):
    unit_vectors = normalise_rows(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    return adjacency.sum(axis=1) - 1, find_component_roots(
        len(unit_vectors), *np.nonzero(adjacency)
    )


def test_groups_chains_and_skewed_cell_match_brute_force(spark, small_slices):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 24))
    vectors[100:300] = vectors[100] + rng.normal(0, 0.1, (200, 24))
    vectors[300:400] = vectors[150]
    angles = np.arange(12)[:, None] * 0.3
    vectors[400:412] = np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1]
    vectors = vectors.astype(np.float32)
    labels = (np.arange(600) % 50 == 25).astype(int)
    df = table(spark, vectors.tolist(), labels.tolist())
    actual = find_duplicate_embeddings(df, within="label", cell_rows=200, block_rows=40)
    link_counts, roots = brute_force_groups(vectors, labels)
    expected = [(i, link_counts[i], roots[i], roots[i] == i) for i in range(600)]
    assert sorted(map(tuple, actual.collect())) == expected


def test_finds_all_links_in_large_near_duplicate_cluster(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 32))
    vectors[::3] = vectors[0] + rng.normal(0, 0.05, (1000, 32))
    actual = find_duplicate_embeddings(
        table(spark, vectors.tolist()), cell_rows=100, block_rows=100
    )
    expected = [(i, 0, i, True) if i % 3 else (i, 999, 0, not i) for i in range(3000)]
    assert sorted(map(tuple, actual.collect())) == expected


def test_near_threshold_duplicates_all_link_to_original(spark):
    rng = np.random.default_rng(0)
    vectors = normalise_rows(rng.normal(size=(3000, 256)))
    # The original is last in sampling order, so it cannot represent its duplicates in the sample.
    original_id = (
        spark.range(0, 3000, 3).selectExpr("max_by(id, xxhash64(id))").first()[0]
    )
    original = vectors[original_id]
    duplicate_ids = [i for i in range(0, 3000, 3) if i != original_id]
    orthogonal = normalise_rows(
        vectors[duplicate_ids] - np.outer(vectors[duplicate_ids] @ original, original)
    )
    cosines = rng.uniform(0.94, 0.96, (len(duplicate_ids), 1))
    vectors[duplicate_ids] = cosines * original + np.sqrt(1 - cosines**2) * orthogonal
    actual = find_duplicate_embeddings(
        table(spark, vectors.tolist()), cell_rows=100
    ).collect()
    link_counts, roots = brute_force_groups(vectors.astype(np.float32), np.zeros(3000))
    assert link_counts[original_id] == 999
    assert sum(row.n_links for row in actual) == link_counts.sum()
    expected = [(i, link_counts[i], roots[i], roots[i] == i) for i in range(3000)]
    assert sorted(map(tuple, actual)) == expected


def test_cell_size_is_bounded_when_table_exceeds_sample_size(spark):
    df = table(spark, np.random.default_rng(0).normal(size=(4000, 64)).tolist())
    df = df.selectExpr("vec_id AS id", "label AS scope", "embedding", "64 AS dimension")
    with working_steps(spark) as checkpoints:
        assigned_df = CellTree(0.93, 50, probes=2, sample_values=100 * 64).assign(
            df, checkpoints
        )
        cells = [row.cells for row in assigned_df.select("cells").collect()]
    assert len(cells) == 4000
    assert np.unique(np.concatenate(cells), return_counts=True)[1].max() <= 2 * 50


@pytest.mark.parametrize("sample_rows", [2000, 200], ids=["one level", "two levels"])
def test_recall_at_threshold_with_many_cells(spark, sample_rows):
    rng = np.random.default_rng(1)
    originals = normalise_rows(rng.normal(size=(1000, 64)))
    noise = rng.normal(size=(1000, 64))
    orthogonal = normalise_rows(
        noise - originals * (originals * noise).sum(axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(1000) % 4, 0.9301, 0.9299)[:, None]
    vectors = np.vstack(
        [originals, cosines * originals + np.sqrt(1 - cosines**2) * orthogonal]
    )
    df = table(spark, vectors.tolist())
    actual = find_duplicate_embeddings(df, cell_rows=40, sample_values=sample_rows * 64)
    actual = np.array([row.n_links for row in sorted(actual.collect())])
    expected, _ = brute_force_groups(vectors.astype(np.float32), np.zeros(2000))
    assert (
        expected.sum() == 1500
        and (actual <= expected).all()
        and actual.sum() >= 0.97 * expected.sum()
    )


def test_invalid_rows_are_kept_without_links(spark):
    vectors = [
        [1.0, 0.0],
        [3.0, 0.0],
        [1.0, 0.0],
        [1.0, 0.0],
        [1.0, 0.0, 0.0],
        *INVALID_VECTORS * 2,
    ]
    df = table(spark, vectors, [1, 1, None, None, *[1] * 13])
    actual = sorted(
        map(tuple, find_duplicate_embeddings(df.union(df), within="label").collect())
    )
    assert actual == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        *((i, 0, i, True) for i in range(2, 17)),
    ]
    assert find_duplicate_embeddings(table(spark, [])).isEmpty()
