"""A convolutional classifier for toxic text, with a decision threshold for each language.

The network follows Kim, "Convolutional neural networks for sentence classification" (2014):
convolution filters of several widths over word embeddings, global max pooling, and a logistic
output layer. Because of max pooling, one insult counts as much in a long text as in a short one.

Embeddings use feature hashing. Each word vector concatenates two embedding rows for the word and
two for its stem (a fixed-length prefix), so that inflections share features and a single hash
collision does not make a word toxic.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payops.llm.arrays import split_lists, get_parent_indices
from payops.llm.batches import small_batch_udf
from payops.llm.documents import select_ids_for_join, sanitise_text
from payops.llm.examples import to_binary_labels, sigmoid, sample_examples
from payops.llm.steps import materialise_until_exit
from payops.llm.words import (
    PUNCTUATION,
    WHITE_SPACE,
    pad_lists,
    split_words,
    iter_text_batches,
    hash_windows,
)
from payops.operators.skew import summary_join

DEFAULT_THRESHOLD = 0.7

_STEM_BYTES, _RUN_WORDS = 5, 5
_BUCKET_BITS, _ROWS_PER_WORD, _ROW_SIZE = 18, 4, 4
_WORD_SIZE = _ROWS_PER_WORD * _ROW_SIZE
_DETECTOR_GAIN = 4
_DETECTOR_WEIGHT = 1.5
_UNMARKED_LOG_ODDS = -5
_WINDOW_BATCH_SIZE = 4096
_MIN_STEPS = 2000
_THRESHOLD_STEPS = 100


def _hash_words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a (word hash, stem hash) row for each word, and the word offsets of each text."""
    words = split_words(
        pc.utf8_lower(texts), WHITE_SPACE + PUNCTUATION, fold_case=False
    )
    return np.column_stack([words.hashes(), words.hashes(_STEM_BYTES)]), words.offsets


def _get_embedding_indices(hashes: np.ndarray) -> np.ndarray:
    """Map each 32-bit half of each hash to an index in its own range. Index 0 is for padding."""
    range_starts = 1 + (np.arange(_ROWS_PER_WORD, dtype=np.uint32) << _BUCKET_BITS)
    return (hashes.view(np.uint32) >> 32 - _BUCKET_BITS) + range_starts


@dataclass
class ToxicityModel:
    """A text CNN. Narrower filters are right-padded with zeros to the maximum filter width."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: float

    @property
    def width(self) -> int:
        """The maximum filter width, in words."""
        return self.filters.shape[1] // _WORD_SIZE

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the embedding indices of each text's words, padded at both ends."""
        (hashes, offsets), padding = _hash_words_and_stems(texts), self.width
        indices, starts = pad_lists(_get_embedding_indices(hashes), offsets, padding)
        stops = starts + np.diff(offsets)
        return [
            indices[start - padding : stop + padding]
            for start, stop in zip(starts, stops, strict=True)
        ]

    def pool(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation and its position in an encoded text."""
        filter_ids = np.arange(len(self.filters))
        maxima = np.full(len(filter_ids), -np.inf, np.float32)
        positions = np.zeros_like(filter_ids)
        for start in range(0, len(indices) - self.width + 1, _WINDOW_BATCH_SIZE):
            batch = indices[start : start + _WINDOW_BATCH_SIZE + self.width - 1]
            vectors = self.embeddings.take(batch, axis=0).ravel()
            windows = sliding_window_view(vectors, self.filters.shape[1])[::_WORD_SIZE]
            responses = self.filters @ np.ascontiguousarray(windows).T
            argmax = responses.argmax(axis=1)
            positions = np.where(
                responses[filter_ids, argmax] > maxima, start + argmax, positions
            )
            maxima = np.maximum(maxima, responses[filter_ids, argmax])
        return np.maximum(maxima + self.filter_biases, 0), positions

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is toxic."""
        logits = [
            self.pool(indices)[0] @ self.weights + self.bias
            for indices in self.encode(texts)
        ]
        return sigmoid(np.array(logits))

    def score(self, text: Column | str = "text") -> Column:
        """Return a column with the toxicity probability of each full text. Nulls score as empty."""

        @small_batch_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(self.probabilities(texts))
                for texts in iter_text_batches(batches)
            )

        return toxicity(sanitise_text(text))

    def learn(
        self,
        indices: np.ndarray,
        label: int,
        learning_rate: float,
        filter_mask: np.ndarray,
    ) -> None:
        """Take one SGD step on a text. Gradients flow only through each filter's argmax window."""
        pooled, positions = self.pool(indices)
        scaled_error = learning_rate * (
            float(sigmoid(pooled @ self.weights + self.bias)) - label
        )
        response_grads = (scaled_error * self.weights * (pooled > 0))[:, None]
        window_indices = indices[positions[:, None] + np.arange(self.width)].ravel()
        windows = self.embeddings[window_indices].reshape(self.filters.shape)
        np.subtract.at(
            self.embeddings,
            window_indices,
            (response_grads * self.filters).reshape(-1, _ROW_SIZE),
        )
        self.filters -= response_grads * windows * filter_mask
        self.filter_biases -= response_grads[:, 0]
        self.weights -= scaled_error * pooled
        self.bias -= scaled_error


def _select_representative_texts(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return the index of the first text in each group of near-duplicates with the same label.

    Texts without words are skipped. Near-duplicates are detected by a MinHash over word shingles
    rather than single words, because unrelated texts often share their minimum word hash.
    """
    first_index_by_key = {}
    hashes_by_text = (
        text_hashes
        for hashes, offsets in map(_hash_words_and_stems, iter_text_batches([texts]))
        for text_hashes in split_lists(hashes[:, 0], offsets)
    )
    for index, (text_hashes, label) in enumerate(
        zip(hashes_by_text, labels, strict=True)
    ):
        if len(text_hashes):
            first_index_by_key.setdefault(
                (
                    hash_windows(text_hashes, min(len(text_hashes), _RUN_WORDS)).min(),
                    label,
                ),
                index,
            )
    return np.fromiter(first_index_by_key.values(), np.int64)


def _find_toxic_markers(
    hashes_by_text: list[np.ndarray], is_toxic: np.ndarray, purity: float = 0.9
) -> tuple[np.ndarray, np.ndarray]:
    """Find the hashes that are more likely to indicate toxicity than to occur at random.

    Takes the distinct hashes of each text and returns the markers with their strengths: the log
    ratio of their smoothed document frequencies in toxic and clean texts. Toxic texts containing
    a marker are excluded from later iterations so that rarer markers can be detected.
    """
    if not hashes_by_text:
        return np.zeros(0, np.uint64), np.zeros(0)
    token_ids, vocabulary = pd.factorize(
        np.concatenate(hashes_by_text), size_hint=1 << 16
    )
    text_ids = get_parent_indices(np.cumsum([0, *map(len, hashes_by_text)]))
    is_marker, is_remaining = np.zeros(len(vocabulary), bool), np.ones(
        len(is_toxic), bool
    )
    while 0 < (toxic_rate := is_toxic[is_remaining].mean()) < purity:
        log_ratios = (
            np.log(
                np.where(is_toxic, purity / toxic_rate, (1 - purity) / (1 - toxic_rate))
            )
            * is_remaining
        )
        is_significant = np.bincount(token_ids, log_ratios[text_ids]) > np.log(
            len(vocabulary)
        )
        if not is_significant.any():
            break
        is_marker |= is_significant
        is_remaining[text_ids[is_significant[token_ids] & is_toxic[text_ids]]] = False
    toxic_freqs, clean_freqs = (
        (
            np.bincount(token_ids[class_mask[text_ids]], minlength=len(vocabulary))[
                is_marker
            ]
            + 1
        )
        / (class_mask.sum() + 2)
        for class_mask in (is_toxic, ~is_toxic)
    )
    return vocabulary[is_marker], np.log(toxic_freqs / clean_freqs)


def _init_marker_filters(
    model: ToxicityModel, texts: pa.Array, labels: np.ndarray
) -> None:
    """Initialise some filters to detect toxic marker words, and others to detect marker stems.

    Max pooling propagates gradients to only a few words per text, so a randomly initialised network
    tends to memorise long texts instead of finding the rare words that make them toxic. Markers are
    distributed across the detectors so that several individually weak ones can add up.
    """
    representative_indices = _select_representative_texts(texts, labels)
    axes = np.eye(_ROW_SIZE, dtype=np.float32)
    directions = np.vstack([axes, -axes])[: len(model.filters) // 2]
    for hash_col in range(2):
        hashes_by_text = [
            np.unique(text_hashes)
            for hashes, offsets in map(
                _hash_words_and_stems, iter_text_batches([texts])
            )
            for text_hashes in split_lists(hashes[:, hash_col], offsets)
        ]
        markers, strengths = _find_toxic_markers(
            [hashes_by_text[i] for i in representative_indices],
            labels[representative_indices] == 1,
        )
        if not len(markers) or not len(directions):
            continue
        # A detector adds a marker's strength to the log odds only if both embedding rows match.
        norms = (1 + strengths / (_DETECTOR_GAIN * _DETECTOR_WEIGHT)) / 2
        vectors = directions[markers % len(directions)] * norms[:, None]
        indices = _get_embedding_indices(np.column_stack([markers, markers]))[
            :, 2 * hash_col : 2 * hash_col + 2
        ]
        model.embeddings[indices] = vectors[:, None]
        filter_slice = slice(
            hash_col * len(directions), (hash_col + 1) * len(directions)
        )
        input_slice = slice(2 * hash_col * _ROW_SIZE, 2 * (hash_col + 1) * _ROW_SIZE)
        model.filters[filter_slice, input_slice] = _DETECTOR_GAIN * np.tile(
            directions, 2
        )
        model.filter_biases[filter_slice], model.weights[filter_slice] = (
            -_DETECTOR_GAIN,
            _DETECTOR_WEIGHT,
        )
        model.bias = _UNMARKED_LOG_ODDS


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 1 << 24,
    widths: Sequence[int] = (1, 2, 3),
    filters_per_width: int = 16,
    epochs: int = 3,
    learning_rate: float = 0.05,
    seed: int = 0,
) -> ToxicityModel:
    """Train the model with stochastic gradient descent on documents with a ``label`` of 0 or 1.

    The training sample is capped at ``max_rows`` documents and ``max_bytes`` of text in total. With
    no examples, every score is 0.5. Duplicate texts count once, and a document with both labels is
    given label 1.
    """
    examples = sample_examples(docs, labels, max_rows, max_bytes)
    rng = np.random.default_rng(seed)
    filter_sizes = np.repeat(widths, filters_per_width) * _WORD_SIZE
    filter_mask = np.arange(filter_sizes.max()) < filter_sizes[:, None]
    model = ToxicityModel(
        0.02
        * rng.standard_normal(
            (1 + (_ROWS_PER_WORD << _BUCKET_BITS), _ROW_SIZE), np.float32
        ),
        0.2 * rng.standard_normal(filter_mask.shape, np.float32) * filter_mask,
        np.zeros(len(filter_sizes), np.float32),
        np.full(len(filter_sizes), 0.1 * bool(len(examples.labels)), np.float32),
        0.0,
    )
    _init_marker_filters(model, examples.texts, examples.labels)
    encoded = [
        indices
        for texts in iter_text_batches([examples.texts])
        for indices in model.encode(texts)
    ]
    schedule = examples.schedule(epochs, _MIN_STEPS, rng)
    for step, index in enumerate(schedule):
        decayed_rate = learning_rate * (1 - step / len(schedule))
        model.learn(
            encoded[index], int(examples.labels[index]), decayed_rate, filter_mask
        )
    model.bias += examples.prior_shift()
    return model


def tune_language_thresholds(scored: DataFrame, min_examples: int = 10) -> DataFrame:
    """Return the ``threshold`` that maximises F1 per ``lang``, given rows of lang, score and label.

    Thresholds are searched in steps of 0.01, with ties broken by distance to the default. Null
    languages and those with fewer than ``min_examples`` of either label are omitted.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    )
    counts = (
        scored.where(F.col("lang").isNotNull())
        .groupBy("lang", score_bin.alias("step"))
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    grid = counts.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    )
    is_flagged = (F.col("step") >= F.col("cut")).cast("int")
    toxic = grid.toxic
    clean = grid.clean
    f1 = F.try_divide(
        2 * F.sum(is_flagged * toxic), F.sum(is_flagged * (toxic + clean) + toxic)
    )
    candidates = (
        grid.groupBy("lang", (F.col("cut") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(f1.alias("f1"), F.least(F.sum(toxic), F.sum(clean)).alias("examples"))
        .where(F.col("examples") >= min_examples)
    )
    sort_keys = [
        F.desc("f1"),
        F.abs(F.col("threshold") - DEFAULT_THRESHOLD),
        "threshold",
    ]
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*sort_keys))
    return (
        candidates.withColumn("rank", rank)
        .where("rank = 1")
        .select("lang", "threshold")
    )


@dataclass(frozen=True)
class ToxicityFilter:
    """A toxicity model with per-language thresholds from ``tune_language_thresholds``."""

    model: ToxicityModel
    thresholds: DataFrame

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, **fit_kwargs: object
    ) -> "ToxicityFilter":
        """Run ``fit_toxicity`` on 80% of the labels and tune thresholds on the 20% holdout."""
        is_holdout = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0
        model = fit_toxicity(docs, labels.where(~is_holdout), **fit_kwargs)
        holdout = materialise_until_exit(to_binary_labels(labels).where(is_holdout))
        scored = docs.join(select_ids_for_join(holdout), "doc_id", "left_semi").select(
            "doc_id", "lang", model.score().alias("score")
        )
        return cls(
            model,
            materialise_until_exit(
                tune_language_thresholds(scored.join(holdout, "doc_id"))
            ),
        )

    def _judged(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        scored = docs.select(passthrough_col, "lang", self.model.score().alias("score"))
        threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
        return summary_join(scored, self.thresholds, ["lang"], "left").withColumns(
            {"threshold": threshold, "rejected": F.col("score") >= threshold}
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score``, the language's ``threshold`` and ``rejected`` for each row.

        Languages without a tuned threshold, including null, use the default.
        """
        return self._judged(docs, F.col("doc_id")).drop("lang")

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected documents, preserving all input columns."""
        return (
            self._judged(docs, F.struct("*").alias("row"))
            .where("NOT rejected")
            .select("row.*")
        )
