"""A quality classifier on averaged subword embeddings.

Implements fastText (Joulin et al., "Bag of tricks for efficient text classification", 2017): each
word, word bigram and character n-gram is hashed to a learned embedding, a document is the mean of
its embeddings, and a softmax layer predicts the label.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from payops.llm.arrays import split_lists, lengths_to_offsets, reduce_lists, mix64
from payops.llm.batches import small_batch_udf
from payops.llm.documents import sanitise_text
from payops.llm.examples import sigmoid, sample_examples
from payops.llm.words import split_words, iter_text_batches

SHORTEST_NGRAM, LONGEST_NGRAM = 3, 5

# Weight a word or bigram about as much as all of a word's character n-grams of a given length.
_WORD_WEIGHT = 6

_MIN_STEPS = 3000
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _extract_features(
    texts: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield the hash buckets, per-text offsets and weight of each feature type."""
    words = split_words(texts, fold_case=False)
    hashes = words.hashes()
    prev_hashes = np.append(np.uint64(0), hashes)
    prev_hashes[words.offsets] = 0
    # Bigrams use the difference of their word hashes, so all doubled words share one embedding.
    for feature_hashes in (hashes, mix64(hashes - prev_hashes[:-1])):
        yield (feature_hashes >> 64 - bucket_bits).astype(
            np.uint32
        ), words.offsets, _WORD_WEIGHT

    # Padding marks text boundaries and prevents n-grams from spanning two texts.
    padding = "\0" * (LONGEST_NGRAM - 1)
    padded = [padding + text for text in texts.to_pylist()]
    offsets = lengths_to_offsets(np.array([len(text) for text in padded]))
    code_points = np.frombuffer(
        "".join([*padded, padding]).encode("utf-32-le"), np.uint32
    )
    ngram_hashes = np.ones(offsets[-1], np.uint32)
    for shift in range(LONGEST_NGRAM):
        ngram_hashes ^= code_points[shift : shift + len(ngram_hashes)]
        ngram_hashes *= _HASH_MULTIPLIER
        if shift + 1 >= SHORTEST_NGRAM:
            yield ngram_hashes >> 32 - bucket_bits, offsets, 1


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Averaging is linear, so only each embedding's log odds are stored."""

    bucket_bits: int
    bucket_log_odds: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. Texts must not be null."""
        sums = np.zeros(len(texts))
        counts = np.zeros(len(texts))
        for buckets, offsets, weight in _extract_features(texts, self.bucket_bits):
            sums += weight * reduce_lists(
                np.add, self.bucket_log_odds.take(buckets), offsets
            )
            counts += weight * np.diff(offsets)
        return sigmoid(sums / counts + self.bias)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1 for each full text. Nulls are scored as empty text."""

        @small_batch_udf("double")
        def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(self.probabilities(texts))
                for texts in iter_text_batches(batches)
            )

        return quality(sanitise_text(text))


def _iter_bucket_counts(
    texts: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct hash buckets of each text and their weighted counts."""
    for batch in iter_text_batches([texts]):
        buckets_by_type = [
            split_lists(buckets.repeat(weight), offsets * weight)
            for buckets, offsets, weight in _extract_features(batch, bucket_bits)
        ]
        for text_buckets in zip(*buckets_by_type, strict=True):
            buckets, counts = np.unique(
                np.concatenate(text_buckets), return_counts=True
            )
            yield buckets, counts.astype(np.min_scalar_type(counts.max()))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 1 << 24,
    bucket_bits: int = 19,
    dimension: int = 8,
    epochs: int = 2,
    learning_rate: float = 0.2,
    seed: int = 0,
) -> QualityModel:
    """Train with stochastic gradient descent on the documents that have a ``label`` of 0 or 1.

    Samples at most ``max_rows`` documents and ``max_bytes`` of text in total. With no examples,
    every score is 0.5. Texts are deduplicated, and conflicting labels for a document resolve to 1.
    """
    examples = sample_examples(docs, labels, max_rows, max_bytes)
    rng = np.random.default_rng(seed)
    features = list(_iter_bucket_counts(examples.texts, bucket_bits))
    embeddings = np.zeros((1 << bucket_bits, dimension), np.float32)
    output_weights = rng.normal(0, dimension**-0.5, (dimension, 2)).astype(np.float32)
    biases = np.zeros(2, np.float32)

    schedule = examples.schedule(epochs, _MIN_STEPS, rng)
    for step, row in enumerate(schedule):
        buckets, counts = features[row]
        freqs = counts / counts.sum(dtype=np.float32)
        vectors = embeddings.take(buckets, axis=0)
        mean = freqs @ vectors
        logits = mean @ output_weights + biases
        grad = np.exp(logits - np.logaddexp.reduce(logits))
        grad[examples.labels[row]] -= 1
        grad *= learning_rate * (1 - step / len(schedule))
        # Normalise the update so that its effect on the mean is independent of text length.
        embeddings[buckets] = vectors - np.outer(
            freqs / (freqs @ freqs), output_weights @ grad
        )
        output_weights -= np.outer(mean, grad)
        biases -= grad
    return QualityModel(
        bucket_bits,
        embeddings @ (output_weights[:, 1] - output_weights[:, 0]),
        float(biases[1] - biases[0]) + examples.prior_shift(),
    )
