"""Document scoring with a hierarchical Pitman-Yor n-gram language model (Teh, 2006).

The model is fully distributed. It is sharded by the word preceding the predicted one, so each
shard holds complete subtrees of restaurants; frequent words are split across several shards.

1. Documents are read in *blocks*. Each block routes its distinct n-grams to their shards.
2. Gibbs sweeps resample all shards in parallel. Shared counts are aggregated after each sweep.
3. Shards average their predictive probabilities over the last sweeps and send them to the blocks.

Shards are stored bucketed, so a sweep shuffles only the shared counts and the seating state.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payops.llm.arrays import (
    GOLDEN_GAMMA,
    iter_bounded_slices,
    byte_parts,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    mix64,
    argsort_rows,
)
from payops.llm.batches import release_memory
from payops.llm.parcels import (
    MESSAGE_SCHEMA,
    gather_messages,
    serialise_arrays,
    build_messages,
    split_by_address,
    deserialise_arrays,
)
from payops.llm.restaurants import SeatingCounts, ShardReport, Shard
from payops.llm.seating import build_log_stirling_table
from payops.llm.steps import CheckpointStore, materialise_until_exit, working_steps
from payops.llm.words import pad_lists, split_words, iter_text_batches

# Maximum number of frequent words encoded by frequency rank instead of by hash.
MAX_FREQUENT_WORDS = 1 << 18

_BYTES_PER_TOKEN = 6
_SHARDS_PER_REDUCER = 4
_MAX_BUCKETS = 100_000
_END, _RARE = 1, 1 << 62
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, weight double, score double"


def _release_memory_after(result: pa.Table) -> pa.Table:
    """Release the worker memory used to process a block or shard, then return its result."""
    release_memory()
    return result


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text offsets, appending an end token to each text."""
    hashes, token_counts = [], []
    for words in map(split_words, iter_text_batches([texts])):
        hashes.append(np.insert(words.hashes().view(np.int64), words.offsets[1:], _END))
        token_counts.append(np.diff(words.offsets) + 1)
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(token_counts))


def _rebatch_by_tokens(
    batches: Iterator[pa.RecordBatch], tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield documents in blocks of about ``tokens`` tokens, regardless of input batch size."""
    pending, pending_tokens = [], 0
    for batch in batches:
        token_offsets = byte_parts(batch["text"])[1] // _BYTES_PER_TOKEN + np.arange(
            len(batch) + 1
        )
        for rows in iter_bounded_slices(token_offsets, tokens // 16):
            pending.append(batch[rows])
            pending_tokens += token_offsets[rows.stop] - token_offsets[rows.start]
            if pending_tokens >= tokens:
                yield pa.concat_batches(pending)
                pending, pending_tokens = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _count_words(
    batches: Iterator[pa.RecordBatch], tokens: int
) -> Iterator[pa.RecordBatch]:
    for block in _rebatch_by_tokens(batches, 2 * tokens):
        hashes, offsets = _hash_tokens(block["text"])
        token_codes, words = pd.factorize(hashes, size_hint=1 << 16)
        is_train = (
            block["trains"].to_numpy(zero_copy_only=False).repeat(np.diff(offsets))
        )
        train_counts = np.bincount(token_codes[is_train], minlength=len(words))
        yield pa.record_batch(
            {"word": words, "seen": np.bincount(token_codes), "trained": train_counts}
        )


@dataclass(frozen=True)
class _ModelSpec:
    """Frequent words, corpus statistics and model settings shared by all tasks.

    ``context_starts`` holds cumulative context counts: text starts first, then the frequent words.
    Shard addresses start at 0. A negative address routes a message back to its sender.
    """

    order: int
    seed: int
    shard_tokens: int
    shards: int
    train_tokens: int
    vocabulary: int
    frequent: pd.Index
    frequent_counts: np.ndarray
    context_starts: np.ndarray

    @property
    def base(self) -> float:
        """Uniform base probability of a word, treating all unknown words as one."""
        return 1 / (self.vocabulary + 1)

    @property
    def split_below(self) -> int:
        """Rank threshold below which words are frequent enough to be split across shards."""
        return 1 + np.count_nonzero(
            4 * np.diff(self.context_starts[1:]) > self.shard_tokens
        )

    def _shard_of(self, words: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
        """Assign shards by range-partitioning frequent contexts and hash-partitioning rare ones."""
        starts = self.context_starts
        is_rare = words >= _RARE
        range_size = -(-starts[-1] // self.shards)
        shard_by_word = np.where(
            is_rare, words % self.shards, starts[words * ~is_rare] // range_size
        )
        skewed_rows = np.flatnonzero(
            columns[1] < np.searchsorted(words, self.split_below)
        )
        ngrams = [words[column[skewed_rows]] for column in columns]
        shard_ids = shard_by_word[columns[1]]
        ngram_hashes = reduce(
            lambda acc, word: acc * GOLDEN_GAMMA + word.view(np.uint64),
            ngrams,
            np.uint64(0),
        )
        lower = starts[ngrams[1]]
        upper = starts[ngrams[1] + 1]
        shard_ids[skewed_rows] = (
            lower + mix64(ngram_hashes).view(np.int64) % (upper - lower)
        ) // range_size
        return shard_ids

    def _ngrams(
        self, keys: np.ndarray, token_codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return indices that sort tokens by n-gram, and each n-gram's offset, shard and words."""
        words, word_codes = np.unique(np.append(keys, 0), return_inverse=True)
        padded, starts = pad_lists(
            word_codes.astype(np.int32)[token_codes], offsets, self.order - 1
        )
        columns = [
            padded[concat_ranges(starts - lag, np.diff(offsets))]
            for lag in range(self.order)
        ]
        shard_ids = self._shard_of(words, columns).astype(np.int32)
        sort_order, is_first = argsort_rows(shard_ids, *columns[1:], columns[0])
        distinct_rows = sort_order[is_first]
        ngrams = [words[column[distinct_rows]] for column in columns]
        return sort_order, np.flatnonzero(is_first), shard_ids[distinct_rows], ngrams

    def _send_block(self, block_address: int, block: pa.RecordBatch) -> pa.Table:
        hashes, offsets = _hash_tokens(block["text"])
        token_codes, hashes = pd.factorize(hashes, size_hint=1 << 16)
        rank = self.frequent.get_indexer(hashes) + 1
        train_counts = np.append(0, self.frequent_counts)[rank]
        is_train = block["trains"].to_numpy(zero_copy_only=False)
        block_state = serialise_arrays(
            block["doc_id"].fill_null(0).to_numpy(),
            block["doc_id"].is_null().to_numpy(zero_copy_only=False),
            is_train,
            np.add.reduceat(
                (train_counts > 0)[token_codes], offsets[:-1], dtype=np.int64
            ),
            np.add.reduceat(np.log10(2 * train_counts + 1)[token_codes], offsets[:-1]),
        )

        keys = np.where(rank > 0, rank, hashes & _RARE - 1 | _RARE)
        sort_order, ngram_starts, shard_ids, ngrams = self._ngrams(
            keys, token_codes, offsets
        )
        doc_indices = get_parent_indices(offsets).astype(np.int32)[sort_order]
        block_state += serialise_arrays(
            np.diff(ngram_starts, append=len(doc_indices)), doc_indices
        )
        counts = np.add.reduceat(is_train[doc_indices], ngram_starts, dtype=np.int32)
        return build_messages(
            block_address,
            [
                (block_address, block_state),
                *split_by_address(shard_ids, counts, *ngrams),
            ],
        )

    def send_ngrams(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Route each block's n-grams to their shards, retaining the n-gram-to-document mapping."""
        for block_index, block in enumerate(
            _rebatch_by_tokens(batches, self.shard_tokens)
        ):
            block_address = -1 - (TaskContext.get().partitionId() << 32 | block_index)
            yield from _release_memory_after(
                self._send_block(block_address, block)
            ).to_batches()

    def build(self, received: pa.Table) -> pa.Table:
        """Build a shard from the received n-grams, recording which blocks requested each one."""
        if (address := received["address"][0].as_py()) < 0:
            return received
        blocks, (counts, *ngrams) = gather_messages(received)
        shard, ngram_indices = Shard.of(ngrams, counts, self.split_below)
        num_frequent = np.array(
            [np.count_nonzero(np.bincount(ngrams[0][ngrams[0] < _RARE]))]
        )
        requests = (*np.unique(blocks, return_counts=True), ngram_indices, num_frequent)
        return build_messages(
            address, [(address, serialise_arrays(*shard.arrays(), *requests))]
        )

    def _adders(self, shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        """Return indices that sort the shard's keys by reducer, and the sorted reducer addresses."""
        num_reducers = -(-self.shards // _SHARDS_PER_REDUCER)
        reducers = (shard.keys % num_reducers).astype(np.min_scalar_type(num_reducers))
        sort_order = np.argsort(reducers, kind="stable")
        return sort_order, reducers[sort_order]

    def _send(self, address: int, shard: Shard, report: ShardReport) -> pa.Table:
        sort_order, reducers = self._adders(shard)
        outgoing = split_by_address(
            reducers, shard.keys[sort_order], *report.columns.take(sort_order, axis=1)
        )
        return build_messages(
            address, [(-1 - address, serialise_arrays(*report.keeps)), *outgoing]
        )

    def _totals(self, shard: Shard, received: pa.Table) -> np.ndarray:
        totals = np.empty((4, len(shard.keys)), np.int64)
        sort_order = self._adders(shard)[0]
        reducer_messages = received.filter(pc.greater_equal(received["sender"], 0))
        for i, column in enumerate(gather_messages(reducer_messages)[1]):
            totals[i][sort_order] = column
        return totals

    def _receive(
        self, shard: Shard, received: pa.Table, sweep: int
    ) -> list[SeatingCounts]:
        received = received.filter(pc.equal(received["sweep"], sweep))
        local_state = deserialise_arrays(
            received.filter(pc.less(received["sender"], 0))["payload"][0].as_py()
        )
        rng = np.random.default_rng([self.seed, sweep])
        return shard.counts(local_state, self._totals(shard, received), rng)

    def _open(self, stored: pa.Table) -> tuple[int, Shard, Iterator[np.ndarray]]:
        arrays = deserialise_arrays(stored["payload"][0].as_buffer())
        return (
            stored["address"][0].as_py(),
            Shard.from_arrays(arrays, self.order),
            arrays,
        )

    def seat(self, stored: pa.Table) -> pa.Table:
        """Initialise a shard's seating and return it as messages."""
        address, shard, _ = self._open(stored)
        return self._send(address, shard, shard.first_seating())

    def reseat(self, stored: pa.Table, received: pa.Table, sweep: int) -> pa.Table:
        """Run one Gibbs sweep and emit the shard's seating. Deterministic across task retries."""
        address, shard, _ = self._open(stored)
        previous_counts = self._receive(shard, received, sweep - 1)
        rng = np.random.default_rng([self.seed, sweep, address + 1])
        report = shard.sweep(
            previous_counts, self.base, sweep > 1, build_log_stirling_table(), rng
        )
        del previous_counts
        return self._send(address, shard, report)

    def answer(self, stored: pa.Table, received: pa.Table) -> pa.Table:
        """Send n-gram log probabilities and rare-word counts back to the requesting blocks."""
        address, shard, (blocks, lengths, ngram_indices, num_frequent) = self._open(
            stored
        )
        counts = self._totals(shard, received.filter(pc.equal(received["sweep"], 0)))[0]
        counts[: num_frequent[0]] = 0
        for level in shard.levels[1:]:
            counts = counts[level.parent]
        sweeps = sorted(received["sweep"].unique().to_pylist())[1:]
        prob_sum = sum(
            shard.predictive(self._receive(shard, received, sweep), self.base)[-1]
            for sweep in sweeps
        )
        log_probs = np.log10(prob_sum / len(sweeps)).astype(np.float32)[ngram_indices]
        return build_messages(
            address,
            split_by_address(blocks.repeat(lengths), log_probs, counts[ngram_indices]),
        )


def _build_model_spec(
    docs: DataFrame, order: int, seed: int, shard_tokens: int
) -> _ModelSpec:
    """Count words across the corpus to determine the frequent words and the number of shards."""
    count_fn = partial(_count_words, tokens=shard_tokens)
    partial_counts = docs.mapInArrow(count_fn, "word long, seen long, trained long")
    with working_steps(docs.sparkSession) as checkpoints:
        sum_exprs = [F.sum(name).alias(name) for name in ("seen", "trained")]
        word_counts = checkpoints.store(partial_counts.groupBy("word").agg(*sum_exprs))
        end_token_count = F.sum(F.when(F.col("word") == _END, F.col("seen")))
        totals = word_counts.agg(
            *sum_exprs, F.count_if(F.col("trained") > 0), end_token_count
        ).first()
        frequent_words = (
            word_counts.where("seen > 2")
            .orderBy(F.desc("seen"), "word")
            .limit(MAX_FREQUENT_WORDS)
        )
        hashes, corpus_counts, train_counts = (
            column.to_numpy() for column in frequent_words.toArrow().columns
        )
    num_tokens, train_tokens, vocab_size, num_docs = (total or 0 for total in totals)
    context_starts = lengths_to_offsets(np.append(num_docs, corpus_counts))
    sizes = (math.ceil(num_tokens / shard_tokens), train_tokens, vocab_size)
    return _ModelSpec(
        order,
        seed,
        shard_tokens,
        *sizes,
        pd.Index(hashes),
        train_counts,
        context_starts,
    )


def _sum_by_key(received: pa.Table) -> pa.Table:
    """Sum counts by key and return the totals to the senders, flagging each key's first sender."""
    if (address := received["address"][0].as_py()) < 0:
        return build_messages(address, [(-1 - address, received["payload"][0].as_py())])
    senders, (keys, *columns) = gather_messages(received)
    key_codes, keys = pd.factorize(keys)
    sums = np.zeros((len(columns), len(keys)), np.int64)
    for total, column in zip(sums, columns, strict=True):
        np.add.at(total, key_codes, column)
    is_first = np.diff(np.maximum.accumulate(key_codes), prepend=-1) > 0
    return build_messages(
        address,
        split_by_address(senders, *(total[key_codes] for total in sums), is_first),
    )


def _score_block(stored: pa.Table, received: pa.Table) -> pa.Table:
    arrays = deserialise_arrays(stored["payload"][0].as_py())
    doc_ids, is_null_id, is_train, known_counts, weight, repeats, doc_indices = islice(
        arrays, 7
    )
    log_probs, rare_counts = (
        column.repeat(repeats) for column in gather_messages(received)[1]
    )
    return pa.table(
        {
            "doc_id": pa.array(doc_ids, mask=is_null_id),
            "held_out": ~is_train,
            "n_tokens": np.bincount(doc_indices),
            "n_known": (
                known_counts + np.bincount(doc_indices, rare_counts > 0)
            ).astype(np.int64),
            "weight": weight + np.bincount(doc_indices, np.log10(2 * rare_counts + 1)),
            "score": np.bincount(doc_indices, log_probs),
        }
    )


def _cogroup_messages(
    stored: DataFrame,
    messages: DataFrame,
    handler: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    cogrouped = stored.groupBy("address").cogroup(messages.groupBy("address"))
    return cogrouped.applyInArrow(
        lambda state, received: _release_memory_after(handler(state, received)), schema
    )


def _apply_per_address(
    df: DataFrame, handler: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    return df.groupBy("address").applyInArrow(
        lambda group: _release_memory_after(handler(group)), MESSAGE_SCHEMA
    )


def _sample_seatings(
    model: _ModelSpec,
    shards: DataFrame,
    num_buckets: int,
    burn_in: int,
    samples: int,
    checkpoints: CheckpointStore,
) -> DataFrame:
    """Run Gibbs sampling and return the initial and sampled seating messages, tagged by ``sweep``."""

    def aggregate_reports(
        reports: DataFrame, sweep: int, store: CheckpointStore
    ) -> DataFrame:
        sums = _apply_per_address(reports, _sum_by_key).withColumn(
            "sweep", F.lit(sweep)
        )
        sums = sums.repartition(num_buckets, "address")
        return store.append_bucketed("seatings", sums, "address", num_buckets)

    def run_sweep(seatings: DataFrame, sweep: int, store: CheckpointStore) -> DataFrame:
        latest = seatings.where(F.col("sweep") == sweep - 1)
        return aggregate_reports(
            _cogroup_messages(shards, latest, partial(model.reseat, sweep=sweep)),
            sweep,
            store,
        )

    seatings = aggregate_reports(_apply_per_address(shards, model.seat), 0, checkpoints)
    with working_steps(shards.sparkSession) as burn_in_checkpoints:
        for sweep in range(1, burn_in + 2):
            seatings = run_sweep(
                seatings, sweep, checkpoints if sweep > burn_in else burn_in_checkpoints
            )
    for sweep in range(burn_in + 2, burn_in + samples + 1):
        seatings = run_sweep(seatings, sweep, checkpoints)
    return seatings


def score_documents(
    docs: DataFrame,
    trains: Column,
    order: int = 3,
    burn_in: int = 2,
    samples: int = 3,
    seed: int = 0,
    shard_tokens: int = 1 << 20,
) -> DataFrame:
    """Train on the rows where ``trains`` is true, then score every row.

    Text is split on whitespace, A to Z are lower-cased, and one end token is appended. Returns:

    - ``doc_id``, ``held_out`` (true if excluded from training) and ``n_tokens``;
    - ``n_known``, the number of its tokens that occur among the ``train_tokens`` training tokens;
    - ``base_score``, its unigram log10 probability with add-0.5 smoothing;
    - ``score``, its log10 probability under the model, and its per-token ``perplexity``.

    Token probabilities are averaged over ``samples`` Gibbs samples taken after ``burn_in`` sweeps.
    Each level's discount and strength are sampled along with the seatings. A task holds about
    ``shard_tokens`` n-grams at a time. Words are identified by 62 bits of their hash.

    Null text is treated as empty and a null ``trains`` as false. Duplicate rows and rows with a
    null id are processed normally. With no training data, all words are unknown and score 0.
    """
    if order < 2 or samples < 1:
        raise ValueError("the order must be at least 2, and there must be a sample")
    docs = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.coalesce(trains, F.lit(False)).alias("trains"),
    )
    model = _build_model_spec(docs, order, seed, shard_tokens)
    num_buckets = min(max(model.shards, 2), _MAX_BUCKETS)
    with working_steps(docs.sparkSession) as checkpoints:
        # Sort so that a retried task produces the same blocks.
        ngrams = docs.sortWithinPartitions(*docs.columns).mapInArrow(
            model.send_ngrams, MESSAGE_SCHEMA
        )
        model_state = _apply_per_address(
            ngrams.repartition(num_buckets, "address"), model.build
        )
        model_state = checkpoints.append_bucketed(
            "model", model_state, "address", num_buckets
        )
        shards = model_state.where("address >= 0")
        blocks = model_state.where("address < 0")
        seatings = _sample_seatings(
            model, shards, num_buckets, burn_in, samples, checkpoints
        )
        responses = _cogroup_messages(shards, seatings, model.answer)
        scores = materialise_until_exit(
            _cogroup_messages(blocks, responses, _score_block, _SCORES_SCHEMA)
        )
    unknown_log_prob = math.log10(
        0.5 / (model.train_tokens + 0.5 * (model.vocabulary + 1))
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (F.col("weight") + F.col("n_tokens") * unknown_log_prob).alias("base_score"),
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
