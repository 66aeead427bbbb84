"""Self-join documents on the Jaccard similarity of their word n-grams.

MinHash LSH generates candidate pairs, which are verified against the full n-gram sets. Only band
hashes are shuffled for all documents. Each bucket (the documents sharing a band hash) is verified
under its *anchor*, its minimum document id. Near-duplicates share a few anchors across all bands,
so their sets are shuffled a few times rather than once per band or pair. Each pair is counted only
under the anchor of its first matching band.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payops.llm.arrays import (
    GOLDEN_GAMMA,
    build_binary_array,
    byte_parts,
    split_lists,
    build_list_array,
    get_values_and_offsets,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    mix64,
    is_run_start,
)
from payops.llm.documents import select_ids_for_join, deduplicate_by_doc_id
from payops.llm.linking import (
    label_classes,
    link_cliques,
    link_groups,
    assign_comparison_blocks,
    with_cliques,
)
from payops.llm.steps import CheckpointStore, materialise_until_exit, working_steps
from payops.llm.words import pad_lists, split_words, iter_text_batches, hash_windows
from payops.operators.skew import salted_lookup_join

_MAX_INCIDENCE_VALUES = 1 << 21


class Banding(NamedTuple):
    """LSH parameters that split a MinHash signature into ``bands`` bands of ``rows`` values."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity match in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Return the most selective banding that achieves ``recall`` for pairs at the threshold."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def _compute_ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes as a flat array with offsets."""
    words = split_words(texts)
    padded, starts = pad_lists(words.hashes(), words.offsets, n - 1)
    word_counts = np.diff(words.offsets)
    ngram_counts = np.maximum(word_counts - n + 1, np.minimum(word_counts, 1))
    ngrams = hash_windows(padded, n)[concat_ranges(starts, ngram_counts)]
    offsets = lengths_to_offsets(ngram_counts)
    for doc_ngrams in split_lists(ngrams, offsets):
        doc_ngrams.sort()
    distinct_indices = np.flatnonzero(is_run_start(get_parent_indices(offsets), ngrams))
    return ngrams[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _compute_band_hashes(
    ngrams: np.ndarray, offsets: np.ndarray, banding: Banding
) -> np.ndarray:
    """Return one row of LSH band hashes per set. Rows for empty sets are placeholders."""
    seeds = mix64(np.arange(1, math.prod(banding) + 1, dtype=np.uint64)).reshape(
        banding
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    permuted = np.empty_like(ngrams)
    hashes = np.zeros((len(offsets) - 1, banding.bands), np.uint64)
    for band, multipliers in enumerate(seeds | 1):
        combined = np.zeros(len(non_empty), np.uint64)
        for multiplier in multipliers:
            np.multiply(ngrams, multiplier, out=permuted)
            combined = combined * GOLDEN_GAMMA + np.minimum.reduceat(permuted, starts)
        hashes[non_empty, band] = combined
    return hashes.view(np.int64)


def _build_signature_column(n: int, banding: Banding) -> Column:
    @F.arrow_udf("digest binary, size long, buckets array<long>")
    def signature(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_batches(batches):
            ngrams, offsets = _compute_ngram_sets(texts, n)
            digests = [
                xxhash.xxh3_128_digest(doc_ngrams)
                for doc_ngrams in split_lists(ngrams, offsets)
            ]
            hashes = _compute_band_hashes(ngrams, offsets, banding).ravel()
            buckets = build_list_array(hashes, np.arange(len(offsets)) * banding.bands)
            yield pa.StructArray.from_arrays(
                [pa.array(digests), pa.array(np.diff(offsets)), buckets],
                ["digest", "size", "buckets"],
            )

    return signature(F.col("text").cast("string"))


def _build_ngram_set_column(n: int) -> Column:
    @F.arrow_udf("binary")
    def ngram_set(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_batches(batches):
            yield build_binary_array(*_compute_ngram_sets(texts, n))

    return ngram_set(F.col("text").cast("string"))


def _compute_intersection_sizes(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    """Count the n-grams shared by each left and right set by multiplying incidence matrices."""
    sides = []
    for ngram_sets in (left, right):
        data, offsets = byte_parts(ngram_sets)
        ngrams = data.view(np.uint64)
        order = np.argsort(ngrams)
        sides.append(
            (ngrams[order], get_parent_indices(offsets // 8)[order], len(ngram_sets))
        )
    common_ngrams = np.intersect1d(
        *(ngrams[is_run_start(ngrams)] for ngrams, _, _ in sides), assume_unique=True
    )
    if left is right:
        ngrams = sides[0][0]
        duplicates = ngrams[~is_run_start(ngrams)]
        common_ngrams = duplicates[is_run_start(duplicates)]

    def build_incidence_matrix(
        vocab: np.ndarray, ngrams: np.ndarray, rows: np.ndarray, num_sets: int
    ) -> np.ndarray:
        span = slice(
            np.searchsorted(ngrams, vocab[0]),
            np.searchsorted(ngrams, vocab[-1], "right"),
        )
        columns = np.searchsorted(vocab, ngrams[span])
        in_vocab = vocab[columns] == ngrams[span]
        matrix = np.zeros((num_sets, len(vocab)), np.float32)
        matrix[rows[span][in_vocab], columns[in_vocab]] = 1
        return matrix

    intersection_sizes = np.zeros((len(left), len(right)))
    batch_size = max(_MAX_INCIDENCE_VALUES // max(intersection_sizes.shape), 1)
    for start in range(0, len(common_ngrams), batch_size):
        left_matrix, right_matrix = (
            build_incidence_matrix(common_ngrams[start : start + batch_size], *side)
            for side in sides
        )
        intersection_sizes += left_matrix @ right_matrix.T
    return intersection_sizes


def _find_similar_pairs(
    left: pa.Table, right: pa.Table, threshold: float
) -> np.ndarray:
    """Return a mask of pairs that meet the threshold and whose first shared bucket has this anchor."""
    left_anchors, right_anchors = (
        get_values_and_offsets(side["anchors"])[0].reshape(len(side), -1)
        for side in (left, right)
    )
    band_matches = left_anchors[:, None, :] == right_anchors[None, :, :]
    first_anchor = np.take_along_axis(left_anchors, band_matches.argmax(axis=2), axis=1)
    is_linked = band_matches.any(axis=2) & (first_anchor == left["anchor"][0].as_py())
    if is_linked.any():
        left_sets = left["ngrams"]
        intersection_sizes = _compute_intersection_sizes(
            left_sets, left_sets if left is right else right["ngrams"]
        )
        union_sizes = (
            left["size"].to_numpy()[:, None]
            + right["size"].to_numpy()
            - intersection_sizes
        )
        is_linked &= intersection_sizes / union_sizes >= threshold
    return is_linked


def _find_clique(
    block: pa.Table, drawn: pa.Table, threshold: float
) -> tuple[int, np.ndarray]:
    """Return a clique id and a mask of sets within half the threshold distance of the consensus.

    The consensus is the set of n-grams that occur in more than half of the sample ``drawn``.
    """
    ngrams, doc_frequencies = np.unique(
        byte_parts(drawn["ngrams"])[0].view(np.uint64), return_counts=True
    )
    consensus = ngrams[2 * doc_frequencies > len(drawn)]
    data, offsets = byte_parts(block["ngrams"])
    intersection_sizes = np.diff(
        lengths_to_offsets(np.isin(data.view(np.uint64), consensus))[offsets // 8]
    )
    similarities = intersection_sizes / (
        block["size"].to_numpy() + len(consensus) - intersection_sizes
    )
    return (
        xxhash.xxh3_64_intdigest(consensus) >> 1,
        similarities > (1 + threshold) / 2 + 1e-9,
    )


def _select_ngram_sets(docs: DataFrame, candidates: DataFrame, n: int) -> DataFrame:
    """Return ``id`` and ``ngrams`` for the documents whose ``id`` appears in ``candidates``."""
    return docs.join(
        select_ids_for_join(candidates, "id"), "doc_id", "left_semi"
    ).select(F.col("doc_id").alias("id"), _build_ngram_set_column(n).alias("ngrams"))


def _find_lsh_candidates(
    distinct_sets: DataFrame, bands: int, checkpoints: CheckpointStore
) -> DataFrame:
    """Return the sets that share an LSH bucket with another, with their per-band ``anchors``."""
    entries = distinct_sets.select(
        "id", F.posexplode("buckets").alias("band", "bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("anchor"), F.max("id").alias("last")
    )
    shared_buckets = checkpoints.store(buckets.filter("anchor < last").drop("last"))
    anchor_by_band = F.map_from_entries(
        F.collect_list(F.struct("band", "anchor"))
    ).alias("found")
    anchors = F.array(
        *(F.coalesce(F.col("found")[band], "id") for band in range(bands))
    )
    return checkpoints.store(
        salted_lookup_join(entries, shared_buckets, ["bucket"])
        .groupBy("id")
        .agg(anchor_by_band)
        .join(distinct_sets, "id")
        .select("id", "copies", "size", anchors.alias("anchors"))
    )


def find_similar_documents(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 128,
    block_rows: int = 1024,
    block_ngrams: int = 1 << 19,
) -> DataFrame:
    """Link documents whose word ``n``-gram sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per ``doc_id`` with ``class_id`` (the minimum id in its connected component),
    ``n_links`` (the number of directly linked documents) and ``kept`` (true for that minimum id).

    Pairs below the threshold are never linked. A pair exactly at it is found with probability
    ``recall``, and more similar pairs with higher probability. Buckets of any size are verified
    exhaustively, in tiles of at most about ``block_rows`` documents or ``block_ngrams`` n-grams per
    side. Very close duplicates of one text are each verified against that text instead, which
    proves their pairwise links in linear time.

    Text is split on whitespace and A to Z are lower-cased. A text with fewer than ``n`` words forms
    a single n-gram. Null and blank texts are never linked. Rows with a null id are dropped, and
    duplicate ids are resolved by keeping the text that sorts last.
    """
    banding = choose_banding(threshold, recall, max_hashes)
    docs = deduplicate_by_doc_id(docs.select(F.col("doc_id").cast("long"), "text"))
    with working_steps(docs.sparkSession) as checkpoints:
        hashed_docs = docs.select(
            "doc_id", _build_signature_column(n, banding).alias("signature")
        )
        signatures = checkpoints.store(hashed_docs.select("doc_id", "signature.*"))
        distinct_sets = checkpoints.store(
            signatures.filter("size > 0")
            .groupBy("digest", "size", "buckets")
            .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
        )
        row_weight = F.greatest(F.lit(1 / block_rows), F.col("size") / block_ngrams)
        # Close duplicates share one anchor in most bands, so group them by their median anchor.
        candidates = with_cliques(
            _find_lsh_candidates(distinct_sets, banding.bands, checkpoints),
            F.sort_array("anchors")[banding.bands // 2],
            row_weight,
            partial(_find_clique, threshold=threshold),
            checkpoints,
            lambda large_groups: large_groups.join(
                _select_ngram_sets(docs, large_groups, n), "id"
            ),
        )
        members = candidates.withColumn(
            "anchor", F.explode(F.array_distinct("anchors"))
        )
        members = assign_comparison_blocks(members, ["anchor"], row_weight).join(
            _select_ngram_sets(docs, candidates, n), "id"
        )
        links = link_groups(
            members, ["anchor"], partial(_find_similar_pairs, threshold=threshold)
        )
        links = links.union(link_cliques(candidates))
        components = label_classes(
            distinct_sets.select("digest", "id", "copies"), links, checkpoints
        )
        linked_sets = components.filter("n_links > 0")
        class_id = F.coalesce("class_id", "doc_id")
        return materialise_until_exit(
            salted_lookup_join(
                signatures.select("doc_id", "digest"), linked_sets, ["digest"], "left"
            ).select(
                "doc_id",
                class_id.alias("class_id"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                (class_id == F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, **settings: float) -> DataFrame:
    """Return the rows that ``find_similar_documents`` keeps under ``settings``, with all columns."""
    duplicates = find_similar_documents(docs, **settings).filter(~F.col("kept"))
    deduplicated = deduplicate_by_doc_id(docs).join(
        select_ids_for_join(duplicates), "doc_id", "left_anti"
    )
    return docs.limit(0).unionByName(deduplicated)
