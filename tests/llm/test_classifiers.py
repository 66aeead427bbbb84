"""Test the quality and toxicity classifiers on held-out data and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payops.llm.examples import sample_examples
from payops.llm.quality import fit_quality
from payops.llm.queries import quality_scores, read_table, toxicity_scores
from payops.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityFilter,
    ToxicityModel,
    fit_toxicity,
    tune_language_thresholds,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)

# Synthetic placeholders for toxic words.
INSULTS = ["grumbleton", "zorkface", "Ünkwart"]


def make_labelled_documents(spark, texts, labels):
    labels_df = spark.createDataFrame(
        list(enumerate(labels)), "doc_id long, label int"
    ).coalesce(2)
    return with_conflicting_columns(documents(spark, enumerate(texts))), labels_df


def make_text_with_phrase(rng, phrase, length):
    words = generate_words(rng, length)
    words.insert(rng.randrange(length), phrase)
    return " ".join(words)


@pytest.mark.parametrize(
    ("query", "column", "least"),
    [(quality_scores, "quality", 0.97), (toxicity_scores, "toxic", 0.9)],
)
def test_held_out_accuracy_on_sample_data(spark, sample, query, column, least):
    scores = query(spark, str(sample)).toPandas()
    assert len(scores) == read_table(spark, str(sample), "documents").count()
    assert scores.score.between(0, 1).all()
    held_out = scores[scores.held_out].merge(
        read_table(spark, str(sample), "labels").toPandas()
    )
    assert (held_out.predicted == held_out[column]).mean() >= least


def test_sample_is_bounded_balanced_and_deterministic(spark):
    texts = [f"text {i:05}" for i in range(300)] + ["x" * 999, None, None]
    docs, labels = make_labelled_documents(
        spark, texts, [*[0] * 280, *[1] * 18, None, 7, 1, 1, 1]
    )
    sample = sample_examples(docs.union(docs), labels, max_rows=100, max_bytes=600)
    assert np.bincount(sample.labels).tolist() == [30, 19]
    assert sample.population.tolist() == [280, 21]
    assert sample.texts == sample_examples(docs.repartition(3), labels, 100, 600).texts


def test_skewed_doc_id_does_not_dominate_sample(spark):
    docs, labels = make_labelled_documents(
        spark, [f"text {i}" for i in range(10)], [1] * 10
    )
    skewed_docs = documents(spark, [(3, f"variant {i:04}") for i in range(2000)])
    sample = sample_examples(
        docs.union(with_conflicting_columns(skewed_docs)), labels, 100, 600
    )
    other_texts = {f"text {i}" for i in range(10) if i != 3}
    assert set(sample.texts.to_pylist()) == other_texts | {"variant 1999"}


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_score_depends_only_on_text(spark, fit):
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(random.Random(0), 200_000))]
    docs, labels = make_labelled_documents(
        spark, texts, [i % 2 for i in range(len(EDGE_CASE_TEXTS))]
    )
    model = fit(docs, labels)
    rows = docs.union(docs).select("text", model.score()).collect()
    assert len(rows) == 2 * len(texts)
    for text, score in rows:
        assert 0 <= score <= 1
        assert score == pytest.approx(
            model.probabilities(pa.array([text or ""]))[0], abs=1e-6
        )


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_scores_default_to_half_without_training_data(spark, fit):
    docs, labels = make_labelled_documents(spark, [], [])
    model = fit(docs, labels)
    assert docs.select(model.score()).isEmpty()
    assert model.probabilities(pa.array(["", "some words"])).tolist() == [0.5, 0.5]


def test_detects_single_insult_anywhere_in_long_text(spark):
    rng = random.Random(0)
    texts = [
        make_text_with_phrase(rng, rng.choice(INSULTS) * (i % 4 == 0), 150)
        for i in range(400)
    ]
    docs, labels = make_labelled_documents(
        spark, texts, [int(i % 4 == 0) for i in range(300)]
    )
    long_text = " ".join(generate_words(rng, 60_000))
    extra_docs = documents(
        spark,
        [(400, f"{long_text} üNKWARTS!"), (401, long_text), (402, None), (None, "ba")],
    )
    docs = docs.union(
        with_conflicting_columns(
            extra_docs.withColumn("lang", F.lit(None).cast("string"))
        )
    )
    filtered_df = ToxicityFilter.fit(docs, labels).keep(docs)
    assert filtered_df.columns == docs.columns
    assert set(filtered_df.collect()) == set(
        docs.where("coalesce(doc_id, 1) % 4 != 0").collect()
    )


def test_texts_with_same_vocabulary_count_as_separate_toxic_examples(spark):
    rng = random.Random(0)
    words = generate_words(rng, 1500)
    texts = [" ".join(rng.sample(words, len(words))) for _ in range(200)]
    texts = [f"{text} {INSULTS[0] * (i % 10 == 0)}" for i, text in enumerate(texts)]
    model = fit_toxicity(
        *make_labelled_documents(spark, texts, [int(i % 10 == 0) for i in range(150)])
    )
    predicted = model.probabilities(pa.array(texts[150:])) >= DEFAULT_THRESHOLD
    assert predicted.tolist() == [i % 10 == 0 for i in range(50)]


def test_mild_words_are_toxic_only_in_combination(spark):
    rng = random.Random(0)
    mild_words = [f"{i}grr" for i in range(30)]

    def make_text(count):
        words = generate_words(rng, 100) + rng.sample(mild_words, count)
        return " ".join(rng.sample(words, len(words)))

    counts = [5] * 120 + [1] * 90 + [0] * 600
    model = fit_toxicity(
        *make_labelled_documents(
            spark, list(map(make_text, counts)), [int(n > 1) for n in counts]
        )
    )
    for count, is_toxic in ((0, False), (1, False), (5, True)):
        scores = model.probabilities(pa.array([make_text(count) for _ in range(100)]))
        assert ((scores >= DEFAULT_THRESHOLD) == is_toxic).mean() >= 0.95


def test_wide_convolution_filters_learn_word_order(spark):
    rng = random.Random(0)
    texts = [
        make_text_with_phrase(rng, ["lost get", "get lost"][i % 2], 8)
        for i in range(900)
    ]
    model = fit_toxicity(
        *make_labelled_documents(spark, texts, [i % 2 for i in range(700)]), epochs=8
    )
    predicted = model.probabilities(pa.array(texts[700:])) > 0.5
    assert (predicted == np.arange(200) % 2).mean() >= 0.95


def test_training_step_matches_numerical_gradient():
    rng = np.random.default_rng(0)
    shapes = [(30, 4), (5, 32), (5,), (5,)]
    before, direction = (
        [rng.normal(0, 0.3, shape) for shape in shapes] for _ in range(2)
    )
    rows = rng.integers(0, 30, (9, 4))

    def compute_loss(step):
        model = ToxicityModel(
            *(a + step * b for a, b in zip(before, direction, strict=True)), 0.0
        )
        return np.logaddexp(0, -model.pool(rows)[0] @ model.weights)

    after = [param.copy() for param in before]
    ToxicityModel(*after, 0.0).learn(rows, 1, 1.0, np.ones(shapes[1], bool))
    slope = sum(
        np.vdot(a - b, d) for a, b, d in zip(before, after, direction, strict=True)
    )
    assert slope == pytest.approx(
        (compute_loss(1e-6) - compute_loss(-1e-6)) / 2e-6, rel=1e-4
    )


def test_per_language_thresholds_separate_labels(spark):
    scores = {
        "low": (0.1, 0.355),
        "high": (0.855, 1.0),
        "usual": (0.0, 0.9),
        None: (0.1, 0.2),
    }
    rows = [
        (lang, by_label[label], label)
        for lang, by_label in scores.items()
        for label in (0, 1)
    ] * 10
    rows += [("rare", 0.1, 0), ("rare", 0.2, 1)]
    scored_df = spark.createDataFrame(rows, "lang string, score double, label int")
    assert dict(tune_language_thresholds(scored_df).collect()) == {
        "low": 0.35,
        "high": 0.86,
        "usual": 0.7,
    }
