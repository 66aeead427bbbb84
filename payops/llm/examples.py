"""Sample a size-limited set of labelled documents for classifier training."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payops.llm.documents import sanitise_text
from payops.llm.steps import working_steps

_STEP_BYTES = 4096


class TrainingExamples(NamedTuple):
    """Sampled texts and labels, with the document counts for labels 0 and 1 before sampling."""

    texts: pa.Array
    labels: np.ndarray
    population: np.ndarray

    def prior_shift(self) -> float:
        """Return the offset that corrects the log odds of label 1 from sample to population."""
        sample_counts = np.bincount(self.labels, minlength=2)
        return float(np.diff(np.log((self.population + 1) / (sample_counts + 1)))[0])

    def schedule(
        self, epochs: int, min_steps: int, rng: np.random.Generator
    ) -> list[int]:
        """Return example indices in training order, as complete shuffled epochs.

        Small samples get extra epochs to provide at least ``min_steps`` steps' worth of text.
        """
        num_examples = len(self.labels)
        epochs = max(
            epochs,
            -(-min_steps // max(num_examples, self.texts.nbytes // _STEP_BYTES, 1)),
        )
        return [
            index
            for _ in range(epochs)
            for index in rng.permutation(num_examples).tolist()
        ]


def to_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, ignoring other values and preferring 1 on conflict."""
    label = F.col("label").cast("int")
    return (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )


def sample_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> TrainingExamples:
    """Sample distinct, untruncated texts per label in a deterministic pseudo-random order.

    Each label gets half of ``max_rows`` and half of ``max_bytes``. Duplicate ids are resolved by
    keeping the text that sorts last.
    """
    ids = docs.select("doc_id")
    labels = to_binary_labels(labels).join(ids, "doc_id", "left_semi")
    with working_steps(docs.sparkSession) as checkpoints:
        labels = checkpoints.store(labels.withColumn("draw", F.xxhash64("doc_id")))
        label_counts = dict(labels.groupBy("label").count().collect())
        negatives, positives = (
            labels.filter(F.col("label") == label).orderBy("draw").limit(max_rows // 2)
            for label in (0, 1)
        )
        candidates = checkpoints.store(
            docs.select("doc_id", "text")
            .join(F.broadcast(negatives.union(positives)), "doc_id")
            .groupBy("label", "draw")
            .agg(F.max(sanitise_text()).alias("text"))
            .groupBy("label", "text")
            .agg(F.min("draw").alias("draw"))
            .withColumn("bytes", F.octet_length("text"))
            .filter(F.col("bytes") <= max_bytes // 2)
        )
        cumulative_bytes = F.sum("bytes").over(
            Window.partitionBy("label").orderBy("draw")
        )
        within_budget = candidates.select(
            "draw", (cumulative_bytes <= max_bytes // 2).alias("fits")
        ).filter("fits")
        sample = candidates.join(
            F.broadcast(within_budget), "draw", "left_semi"
        ).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("text", "ascending")])
    texts = sample["text"].combine_chunks()
    sample_labels = sample["label"].to_numpy()
    del sample
    pa.default_memory_pool().release_unused()
    return TrainingExamples(
        texts, sample_labels, np.array([label_counts.get(label, 0) for label in (0, 1)])
    )


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * np.asarray(log_odds, np.float64))
