"""Nearest-neighbour search by inner product, using a block matrix join on 8-bit quantised vectors.

Queries and candidates are partitioned into blocks, and each block pair is processed in one task.
Tiled products of the quantised codes give lower and upper bounds on each score. Only pairs whose
upper bound reaches a query's k-th best lower bound are rescored in double precision, so the top k
is exact. Heaps track the top k across the tiles of a task, then merge the results across tasks.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payops.llm.arrays import (
    build_list_array,
    get_values_and_offsets,
    lengths_to_offsets,
    iter_run_slices,
)
from payops.llm.steps import materialise_until_exit
from payops.llm.vectors import is_valid_vector, to_matrix

BLOCK_VALUES = 1 << 21

_TILE_QUERIES, _TILE_CANDIDATES = 128, 4096
_MAX_EXACT_VALUES = 1 << 20
_MAX_QUANTISED_VALUE = 127
_TOP_K_SCHEMA = "query_id long, scores array<double>, vec_ids array<long>"

# Min-heap of (score, ~vec_id). The root is the worst entry: lowest score, then largest id.
Heap = list[tuple[float, int]]


class Quantised(NamedTuple):
    """Vectors approximated as ``scales * codes``, with their norms and quantisation error norms."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Quantised":
        """Quantise each vector to int8, scaling by its largest absolute component."""
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * _MAX_QUANTISED_VALUE
        scales = max_abs / _MAX_QUANTISED_VALUE
        codes = np.rint(scaled).astype(np.int8)
        norms = np.linalg.norm(scaled, axis=1) * scales
        # The epsilon term covers floating-point rounding in the bounds themselves.
        errors = np.linalg.norm(scaled - codes, axis=1) * scales + 1e-9 * norms
        return cls(ids, vectors, codes, scales, norms, errors)

    def tiles(self, size: int) -> Iterator["Quantised"]:
        """Yield consecutive tiles of at most ``size`` vectors."""
        for start in range(0, len(self.ids), size):
            yield self._make(column[start : start + size] for column in self)


def compute_score_bounds(
    queries: Quantised, candidates: Quantised
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each pair's inner product, using Cauchy-Schwarz."""
    # BLAS has no integer matmul, but float sums of integers are exact while they fit the mantissa.
    dtype = (
        np.float32
        if queries.codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 1 << 24
        else np.float64
    )
    products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    estimates = products * queries.scales[:, None]
    estimates *= candidates.scales
    query_terms = np.column_stack([queries.errors, queries.lengths + queries.errors])
    error_bounds = query_terms @ np.vstack([candidates.lengths, candidates.errors])
    return estimates - error_bounds, estimates + error_bounds


def _push_top_k(heap: Heap, scores: np.ndarray, ids: np.ndarray, k: int) -> None:
    """Push neighbours onto a top-``k`` heap. The input must be sorted best first."""
    for entry in zip(scores.tolist(), (~ids).tolist(), strict=True):
        if len(heap) < k:
            heapq.heappush(heap, entry)
        elif heapq.heappushpop(heap, entry) is entry:
            return


def _search_tile(
    queries: Quantised,
    candidates: Quantised,
    heaps: list[Heap],
    k: int,
    exclude_self: bool,
) -> None:
    lower, upper = compute_score_bounds(queries, candidates)
    is_self_match = (queries.ids[:, None] == candidates.ids) & exclude_self
    lower[is_self_match] = -np.inf
    thresholds = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    if len(candidates.ids) > k:
        thresholds = np.maximum(thresholds, np.partition(lower, -k, axis=1)[:, -k])
    rows, columns = np.nonzero(~(upper < thresholds[:, None]) & ~is_self_match)

    scores = np.empty(len(rows))
    chunk_size = max(_MAX_EXACT_VALUES // queries.vectors.shape[1], 1)
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = (
            queries.vectors[rows[chunk]] * candidates.vectors[columns[chunk]]
        ).sum(axis=1)
    for query_slice in iter_run_slices(rows):
        query_scores = scores[query_slice]
        ids = candidates.ids[columns[query_slice]]
        top_k = np.lexsort((ids, -query_scores))[:k]
        _push_top_k(heaps[rows[query_slice.start]], query_scores[top_k], ids[top_k], k)


def _heaps_to_batch(heaps: Iterable[tuple[int, Heap]]) -> pa.RecordBatch:
    """Convert heaps to a record batch with one row per query, listing neighbours best first."""
    heaps = list(heaps)
    entries = [entry for _, heap in heaps for entry in sorted(heap, reverse=True)]
    offsets = lengths_to_offsets(np.array([len(heap) for _, heap in heaps], np.int64))
    return pa.record_batch(
        {
            "query_id": pa.array([query_id for query_id, _ in heaps], pa.int64()),
            "scores": build_list_array(
                np.array([score for score, _ in entries], np.float64), offsets
            ),
            "vec_ids": build_list_array(
                ~np.array([key for _, key in entries], np.int64), offsets
            ),
        }
    )


def _search_blocks(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    result_batches = []
    if queries.num_rows and candidates.num_rows:
        queries, candidates = (
            Quantised.of(table["vec_id"].to_numpy(), to_matrix(table["embedding"]))
            for table in (queries, candidates)
        )
        for query_tile in queries.tiles(_TILE_QUERIES):
            heaps = [[] for _ in query_tile.ids]
            for candidate_tile in candidates.tiles(_TILE_CANDIDATES):
                _search_tile(query_tile, candidate_tile, heaps, k, exclude_self)
            result_batches.append(
                _heaps_to_batch(zip(query_tile.ids.tolist(), heaps, strict=True))
            )
    return pa.Table.from_batches(result_batches or [_heaps_to_batch([])])


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's partial top-k lists. Rows for the same query must be contiguous."""

    def iter_partial_results() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for batch in batches:
            (scores, offsets), (ids, _) = get_values_and_offsets(
                batch["scores"]
            ), get_values_and_offsets(batch["vec_ids"])
            for row, query_id in enumerate(batch["query_id"].to_pylist()):
                row_slice = slice(offsets[row], offsets[row + 1])
                yield query_id, scores[row_slice], ids[row_slice]

    def iter_merged_heaps() -> Iterator[tuple[int, Heap]]:
        for query_id, partial_results in groupby(iter_partial_results(), itemgetter(0)):
            heap = []
            for _, scores, ids in partial_results:
                _push_top_k(heap, scores, ids, k)
            yield query_id, heap

    heaps = iter_merged_heaps()
    while (batch := _heaps_to_batch(islice(heaps, 4096))).num_rows:
        yield batch


def _prepare_vectors(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the valid vectors deduplicated by id, and their total component count."""
    valid_df = df.filter(
        F.col("vec_id").isNotNull() & is_valid_vector(F.col("embedding"))
    )
    by_id = valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    vectors = by_id.agg(F.max("embedding").alias("embedding"))
    vectors = materialise_until_exit(
        vectors.withColumn("dimension", F.size("embedding"))
    )
    return vectors, vectors.agg(F.sum("dimension")).first()[0] or 0


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    exclude_self: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Find each query's top ``k`` candidates by inner product, or all if there are fewer.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the double-precision ``score``. Ties go
    to the smaller id. ``exclude_self`` skips the candidate with the query's id. A task takes about
    ``block_values`` components per side; blocks are hashed by id, so duplicates cannot cause skew.

    Rows with a null id are dropped, as are null or zero vectors and those with a null or non-finite
    component. Duplicate ids keep the maximum vector. Only vectors of equal dimension are compared.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (queries, query_values), (candidates, candidate_values) = _prepare_vectors(
        queries
    ), _prepare_vectors(candidates)
    query_blocks = max(math.ceil(query_values / block_values), 1)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = math.ceil(
        max(candidate_values / block_values, parallelism / query_blocks)
    )

    def hash_to_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    cogroup_keys = ["query_block", "candidate_block", "dimension"]
    queries = queries.select(
        "*",
        hash_to_block(query_blocks).alias("query_block"),
        explode_blocks(candidate_blocks).alias("candidate_block"),
    )
    candidates = candidates.select(
        "*",
        explode_blocks(query_blocks).alias("query_block"),
        hash_to_block(candidate_blocks).alias("candidate_block"),
    )
    top_k = (
        queries.groupBy(*cogroup_keys)
        .cogroup(candidates.groupBy(*cogroup_keys))
        .applyInArrow(
            lambda left, right: _search_blocks(left, right, k, exclude_self),
            _TOP_K_SCHEMA,
        )
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(lambda batches: _merge_top_k(batches, k), _TOP_K_SCHEMA)
    )
    return top_k.select(
        "query_id", F.posexplode(F.arrays_zip("vec_ids", "scores"))
    ).select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        F.col("col.vec_ids").alias("vec_id"),
        F.col("col.scores").alias("score"),
    )
