"""Pack documents into training sequences with a fixed mixture of sources.

Each source is a queue of shuffled documents. Queues are scheduled by deficit round-robin
(Shreedhar and Varghese, 1996): in every cycle a queue is credited with its share of a window, emits
as many whole tokens as its credits allow, and carries the remainder over as its deficit. Emitted
tokens form a single stream that is split into windows, so only the last window needs padding.

Documents can be split at any token, so the state after any number of cycles has a closed form. Each
task therefore starts with exactly the deficits that all earlier windows would have produced, and
the output matches a sequential packer regardless of partitioning.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payops.llm.arrays import (
    build_binary_array,
    iter_bounded_slices,
    byte_parts,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    is_run_start,
)
from payops.llm.byte_bpe import ByteBpe
from payops.llm.steps import materialise_until_exit

# Fixed-point scale for quanta and deficits.
CREDITS_PER_TOKEN = 1 << 16

# Queues are split into similar-sized partitions that tasks index independently. Past the maximum
# count, partitions grow with the corpus, which bounds the totals collected to the driver.
_MIN_PART_TOKENS, _MAX_PARTS = 1 << 13, 1 << 18
_BATCH_BYTES = 1 << 21
_PIECES_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class Schedule:
    """Deficit round-robin schedule: each queue's token ``totals`` and per-cycle ``quanta``."""

    totals: np.ndarray
    quanta: np.ndarray

    @classmethod
    def of(
        cls, totals: np.ndarray, weights: np.ndarray, cycle_tokens: int
    ) -> "Schedule":
        """Build a schedule that divides each cycle among the non-empty queues by weight."""
        weights = np.where(totals > 0, weights, 0.0)
        credits = cycle_tokens * CREDITS_PER_TOKEN
        quanta = np.maximum(weights / (weights.sum() or 1) * credits, 1).astype(
            np.int64
        )
        quanta[quanta.argmax()] += credits - quanta.sum()
        return cls(totals, quanta)

    def cycle_of(self, queue: np.ndarray | int, token_idx: np.ndarray) -> np.ndarray:
        """Return the cycle in which a queue emits the token at ``token_idx``."""
        return ((token_idx + 1) * CREDITS_PER_TOKEN - 1) // self.quanta[queue]

    def served(self, queue: np.ndarray | int, cycles: np.ndarray) -> np.ndarray:
        """Count the tokens emitted in ``cycles`` cycles; the division remainder is the deficit."""
        cycles = np.minimum(cycles, self.cycle_of(queue, self.totals[queue]) + 1)
        return np.minimum(
            cycles * self.quanta[queue] // CREDITS_PER_TOKEN, self.totals[queue]
        )

    def position(self, queue: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
        """Return the position of a queue's token in the interleaved output stream."""
        cycle = self.cycle_of(queue, token_idx)
        position = token_idx.copy()
        for other in range(len(self.totals)):
            position += self.served(other, cycle + (other < queue)) * (other != queue)
        return position


def compute_partition_counts(totals: np.ndarray) -> np.ndarray:
    """Return the number of partitions per queue, scaled by token count to avoid skew."""
    partition_tokens = max(_MIN_PART_TOKENS, -(-totals.sum() // _MAX_PARTS))
    return np.maximum(-(-totals // partition_tokens), 1)


def _compute_partition_starts(queued_df: DataFrame, offsets: np.ndarray) -> np.ndarray:
    """Return each partition's first token index in its queue. ``offsets`` delimit the queues."""
    size_table = (
        queued_df.groupBy("part").agg(F.sum("doc_tokens").alias("size")).toArrow()
    )
    sizes = np.zeros(offsets[-1], np.int64)
    sizes[size_table["part"].to_numpy()] = size_table["size"].to_numpy()
    starts = lengths_to_offsets(sizes)
    return starts[:-1] - starts[offsets[get_parent_indices(offsets)]]


def _split_documents(
    docs: pa.RecordBatch,
    schedule: Schedule,
    partition_starts: np.ndarray,
    window: int,
    id_type: np.dtype,
) -> pa.RecordBatch:
    queues = docs["queue"].to_numpy()
    sizes = docs["doc_tokens"].to_numpy()
    doc_starts = partition_starts[docs["part"].to_numpy()] + docs["before"].to_numpy()
    first_cycles = schedule.cycle_of(queues, doc_starts)
    chunk_counts = np.minimum(
        schedule.cycle_of(queues, doc_starts + sizes - 1) - first_cycles + 1, sizes
    )
    doc_idx = get_parent_indices(lengths_to_offsets(chunk_counts))
    chunk_idx = concat_ranges(0, chunk_counts)
    start = np.maximum(
        schedule.served(queues[doc_idx], first_cycles[doc_idx] + chunk_idx)
        - doc_starts[doc_idx],
        chunk_idx,
    )
    position = schedule.position(queues[doc_idx], doc_starts[doc_idx] + start)

    # Merge contiguous per-cycle chunks into pieces, then split the pieces at window boundaries.
    is_piece_start = is_run_start(doc_idx, position - start)
    doc_idx = doc_idx[is_piece_start]
    start = start[is_piece_start]
    position = position[is_piece_start]
    doc_offsets = lengths_to_offsets(sizes)
    length = np.diff(doc_offsets[doc_idx] + start, append=doc_offsets[-1])
    window_counts = (position + length - 1) // window - position // window + 1
    piece_idx = get_parent_indices(lengths_to_offsets(window_counts))
    sequence_id = concat_ranges(position // window, window_counts)
    stream_start = np.maximum(position[piece_idx], sequence_id * window)
    doc_idx = doc_idx[piece_idx]
    start = start[piece_idx] + stream_start - position[piece_idx]

    offsets = np.append(doc_offsets[doc_idx] + start, doc_offsets[-1])
    ids = byte_parts(docs["ids"])[0].view(id_type).astype("<u4")
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "source": docs["source"].take(doc_idx),
            "start": start,
            "length": np.diff(offsets),
            "doc_tokens": sizes[doc_idx],
            "sequence_id": sequence_id,
            "offset": stream_start % window,
            "ids": build_binary_array(ids, offsets),
        }
    )


def _plan_queues(
    tokens: DataFrame, weights: Mapping[str, float], max_queues: int, cycle_tokens: int
) -> tuple[Column, Schedule]:
    """Return the queue index column and the schedule. Unassigned sources share the last queue."""
    source = F.col("source")
    size = F.sum("doc_tokens").alias("size")
    top_sources = (
        tokens.filter(source.isNotNull())
        .groupBy(source)
        .agg(size)
        .orderBy(~source.isin(list(weights)), F.desc("size"), source)
        .take(max(max_queues - 1, len(weights)))
    )
    names = [row.source for row in top_sources]
    sizes = [row.size for row in top_sources]
    totals = np.array([*sizes, (tokens.agg(size).first().size or 0) - sum(sizes)])
    shares = np.array([weights.get(name, 0.0) for name in [*names, None]])
    unweighted_totals = np.where(shares > 0, 0, totals)
    shares += (
        (1 - sum(weights.values())) * unweighted_totals / (unweighted_totals.sum() or 1)
    )
    source_rank = F.array_position(F.lit(names).cast("array<string>"), source)
    queue = F.when(source_rank > 0, source_rank - 1).otherwise(len(names))
    return queue, Schedule.of(totals, shares, cycle_tokens)


def pack_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    window: int = 1024,
    end_id: int = 0,
    weights: Mapping[str, float] | None = None,
    windows_per_cycle: int = 1,
    max_queues: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Tokenise rows of ``doc_id``, ``text`` and ``source`` and assign every token to a sequence.

    Returns one row per piece: ``doc_id``, ``source``, ``start`` and ``length`` within the
    document's ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and ``ids`` as
    little-endian 32-bit integers. ``end_id`` is appended to each document's token ids.

    ``weights`` sets each listed source's share of a window. Unlisted sources split the remainder by
    size, so without weights every window follows the corpus distribution. An exhausted source's
    share goes to the others. ``windows_per_cycle`` enforces shares only across that many windows,
    which gives longer pieces. Small sources beyond ``max_queues`` and null sources share one queue.

    Null text is treated as empty. Duplicate rows and rows with a null id are packed normally.
    """
    weights = dict(weights or {})
    if min(weights.values(), default=1) <= 0 or sum(weights.values()) > 1 + 1e-9:
        raise ValueError("weights must be positive and add up to 1 at most")
    id_type = tokenizer.id_type
    tokens = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        tokenizer.encode("text", end_id).alias("ids"),
    )
    token_count = (F.length("ids") / id_type.itemsize).cast("long")
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "source", "ids")
    tokens = materialise_until_exit(
        tokens.withColumns({"doc_tokens": token_count, "draw": shuffle_key})
    )
    queue, schedule = _plan_queues(
        tokens, weights, max_queues, window * windows_per_cycle
    )

    counts = compute_partition_counts(schedule.totals)
    offsets = lengths_to_offsets(counts)
    first_partition, num_partitions = (
        F.lit(values.tolist())[F.col("queue")] for values in (offsets, counts)
    )
    partition_id = first_partition + F.pmod("draw", num_partitions)
    queued_df = tokens.withColumn("queue", queue).withColumn("part", partition_id)
    partition_starts = _compute_partition_starts(queued_df, offsets)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_bounded_slices(byte_parts(batch["ids"])[1], _BATCH_BYTES):
                yield _split_documents(
                    batch[rows], schedule, partition_starts, window, id_type
                )

    cumulative_window = (
        Window.partitionBy("part")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_tokens = F.sum("doc_tokens").over(cumulative_window) - F.col("doc_tokens")
    return (
        queued_df.withColumn("before", preceding_tokens)
        .drop("draw")
        .mapInArrow(split_batches, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Group pieces by ``sequence_id`` into padded ``ids``, ``length`` and ``pieces`` metadata."""
    padding = pad_id.to_bytes(4, "little")
    piece_metadata = F.struct("offset", "doc_id", "start", "length")
    ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    return pieces.groupBy("sequence_id").agg(
        F.rpad(ids, 4 * window, F.lit(padding)).alias("ids"),
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(piece_metadata)).alias("pieces"),
    )
