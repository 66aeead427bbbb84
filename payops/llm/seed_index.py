"""Match each seed (a short word n-gram) to its first occurrence in a corpus, and count seed links.

There is one seed per word, so seeds are shuffled in batched messages: first by seed hash, then by
document for seeds that occur in multiple documents. The seeds are twice the size of the words, so
the shards are processed in several passes, with only one pass on disk at a time.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from payops.llm.arrays import (
    build_binary_array,
    iter_bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    iter_run_slices,
    mix64,
    argsort_rows,
    is_run_start,
    struct_lists_to_matrices,
)
from payops.llm.batches import release_memory
from payops.llm.parcels import (
    MESSAGE_SCHEMA,
    gather_typed_columns,
    serialise_arrays,
    build_messages,
)
from payops.llm.passage_search import (
    CHAIN_TYPE,
    PAGE_WORDS,
    PassageSearch,
    flatten_pages,
)
from payops.llm.steps import CheckpointStore, working_steps
from payops.llm.words import hash_windows

_SHARD_WORDS, _HASHED_WORDS = 1 << 20, 1 << 16
_NUM_PASSES = 3
_MATCHES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "shared": pa.binary(), "chains": pa.list_(CHAIN_TYPE)}
)


def _assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return (hashes % np.uint64(num_shards)).astype(np.min_scalar_type(num_shards))


def _send(shard_ids: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """Group rows by destination shard and serialise each group into a message."""
    order = np.argsort(shard_ids, kind="stable")
    rows_by_shard = (order[run] for run in iter_run_slices(shard_ids[order]))
    return build_messages(
        0,
        (
            (
                int(shard_ids[rows[0]]),
                serialise_arrays(*(column[rows] for column in columns)),
            )
            for rows in rows_by_shard
        ),
    )


def _receive(
    sent: DataFrame, function: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply ``function`` to each shard's messages, releasing memory after each call."""

    def process_shard(received: pa.Table) -> pa.Table:
        result = function(received)
        release_memory()
        return result

    return sent.groupBy("address").applyInArrow(process_shard, schema)


def _build_seed_messages(
    docs: pa.RecordBatch,
    seed_words: int,
    num_shards: int,
    pass_index: int = 0,
    num_passes: int = 1,
) -> pa.Table:
    """Build messages of seed hashes, document ids and positions for the shards in one pass."""
    (words, offsets), doc_ids = flatten_pages(docs["words"]), docs["doc_id"].to_numpy()
    counts = np.maximum(np.diff(offsets) - seed_words + 1, 0)
    dtypes = (np.min_scalar_type(num_shards), np.uint32, np.int64, np.int32)
    columns, size = [np.empty(counts.sum(), dtype) for dtype in dtypes], 0
    for rows in iter_bounded_slices(offsets, _HASHED_WORDS):
        start = offsets[rows.start]
        hashes = hash_windows(words[start : offsets[rows.stop]], seed_words)
        hashes = hashes[concat_ranges(offsets[rows] - start, counts[rows])]
        # The shard id plus 32 hash bits makes collisions rare, and alignment compares the words.
        shard_ids = _assign_shards(hashes, num_shards)
        seeds = hashes >> 32
        ids = doc_ids[rows].repeat(counts[rows])
        positions = concat_ranges(0, counts[rows])
        selected = np.flatnonzero(shard_ids % num_passes == pass_index)
        for column, values in zip(
            columns, (shard_ids, seeds, ids, positions), strict=True
        ):
            column[size : size + len(selected)] = values[selected]
        size += len(selected)
    return _send(*(column[:size] for column in columns))


def _find_repeated_seeds(
    received: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group repeated seeds by hash and return their doc ids, positions and a group-start mask."""
    seeds, ids, positions = gather_typed_columns(
        received, np.uint32, np.int64, np.int32
    )
    order, is_group_start = argsort_rows(seeds)
    is_repeated = ~(is_group_start & np.roll(is_group_start, -1))
    order = order[is_repeated]
    return ids[order], positions[order], is_group_start[is_repeated]


def _match_first_occurrences(received: pa.Table, num_shards: int) -> pa.Table:
    """Pair each occurrence of a seed found in multiple documents with its first occurrence."""
    ids, positions, is_group_start = _find_repeated_seeds(received)
    starts = np.flatnonzero(is_group_start)
    seed_indices = np.cumsum(is_group_start) - 1
    source_ids = np.minimum.reduceat(ids, starts)
    source_positions = np.where(
        ids == source_ids[seed_indices], positions, positions.max(initial=0)
    )
    first_positions = np.minimum.reduceat(source_positions, starts)
    is_shared = (source_ids < np.maximum.reduceat(ids, starts))[seed_indices]
    ids = ids[is_shared]
    positions = positions[is_shared]
    seed_indices = seed_indices[is_shared]
    shard_ids = _assign_shards(mix64(ids.view(np.uint64)), num_shards)
    return _send(
        shard_ids,
        ids,
        source_ids[seed_indices],
        positions,
        first_positions[seed_indices],
    )


def _build_document_chains(received: pa.Table, search: PassageSearch) -> pa.Table:
    columns = gather_typed_columns(received, np.int64, np.int64, np.int32, np.int32)
    order = argsort_rows(np.unique(columns[0], return_inverse=True)[1], columns[2])[0]
    for column in columns:
        column[:] = column[order]
    ids, source_ids, x, y = columns
    offsets = np.append(np.flatnonzero(is_run_start(ids)), len(ids))
    is_span_start = is_run_start(ids, x - np.arange(len(x)))
    spans = np.column_stack([x[is_span_start], x[np.roll(is_span_start, -1)] + 1])
    shared = build_binary_array(
        spans.ravel(), 2 * lengths_to_offsets(is_span_start)[offsets]
    )
    is_after_source = source_ids < ids
    matches = [column[is_after_source] for column in (source_ids, x, y)]
    chains = search.chain_lists(
        matches, lengths_to_offsets(is_after_source)[offsets], search.seed_words
    )
    return pa.table([ids[offsets[:-1]], shared, chains], schema=_MATCHES_SCHEMA)


def match_seeds(
    words: DataFrame, search: PassageSearch, checkpoints: CheckpointStore
) -> DataFrame:
    """Build each document's ``chains`` of seed matches against their first occurrences.

    Expects checkpointed rows of ``doc_id`` and ``words``. ``shared`` holds the start and stop, as
    32-bit integers, of each run of seeds that also occur in other documents. Documents with no
    shared seeds are omitted.
    """
    num_pages = words.agg(F.sum(F.size("words"))).first()[0] or 0
    num_shards = num_pages * PAGE_WORDS // _SHARD_WORDS + 1
    num_passes = min(num_shards, _NUM_PASSES)
    schema = from_arrow_schema(_MATCHES_SCHEMA)

    def match_pass(pass_index: int) -> DataFrame:
        def emit_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for docs in batches:
                release_memory()
                yield from _build_seed_messages(
                    docs, search.seed_words, num_shards, pass_index, num_passes
                ).to_batches()

        return _receive(
            words.mapInArrow(emit_seeds, MESSAGE_SCHEMA),
            lambda received: _match_first_occurrences(received, num_shards),
            MESSAGE_SCHEMA,
        )

    with working_steps(words.sparkSession) as temp_checkpoints:
        matches = reduce(
            DataFrame.union,
            (temp_checkpoints.store(match_pass(i)) for i in range(num_passes)),
        )
        return checkpoints.store(
            _receive(
                matches,
                lambda received: _build_document_chains(received, search),
                schema,
            )
        )


def _iter_link_batches(
    docs: pa.RecordBatch, search: PassageSearch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each document's distinct links with its id, in batches of roughly one shard."""
    ids = docs["doc_id"].to_numpy()
    buffer = []
    size = 0
    for stop, seeds in enumerate(struct_lists_to_matrices(docs["seeds"]), 1):
        links = np.sort(search.links(seeds)[0])
        buffer.append(links[is_run_start(links)])
        size += len(buffer[-1])
        if size >= _SHARD_WORDS or stop == len(ids):
            yield np.concatenate(buffer), ids[stop - len(buffer) : stop].repeat(
                list(map(len, buffer))
            )
            buffer, size = [], 0


def _count_documents_per_link(received: pa.Table) -> pa.Table:
    links, ids = gather_typed_columns(received, np.int64, np.int64)
    _, link_indices, counts = np.unique(links, return_inverse=True, return_counts=True)
    doc_counts = counts[link_indices]
    return pa.table({"doc_id": ids, "link": links, "holders": doc_counts}).filter(
        doc_counts > 1
    )


def find_shared_links(doc_seeds: DataFrame, search: PassageSearch) -> DataFrame:
    """Find each ``link`` that occurs in multiple documents, with its document count (``holders``).

    Expects checkpointed rows of ``doc_id`` and ``seeds``.
    """
    # Each seed has roughly one link per seed within ``max_gap`` of it.
    size = F.size("seeds").cast("long")
    span = F.element_at("seeds", -1)["position"] + 1
    estimated_links = (
        doc_seeds.agg(F.sum(size + size * size * search.max_gap / span)).first()[0] or 0
    )
    num_shards = int(estimated_links) // _SHARD_WORDS + 1

    def emit_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in batches:
            for links, ids in _iter_link_batches(docs, search):
                yield from _send(
                    _assign_shards(links.view(np.uint64), num_shards), links, ids
                ).to_batches()

    messages = doc_seeds.mapInArrow(emit_links, MESSAGE_SCHEMA)
    return _receive(
        messages, _count_documents_per_link, "doc_id long, link long, holders long"
    )
