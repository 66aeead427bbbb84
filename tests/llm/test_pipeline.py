"""Test the corpus pipeline stages on sample documents plus synthetic and edge-case rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from payops.llm.queries import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    with_conflicting_columns,
)

COPY, NEAR_COPY, QUOTING, INSULTING, SHOUTING, ODD = range(10**6, 10**6 + 6)


@pytest.fixture(scope="module")
def run(spark, sample, tmp_path_factory):
    """Run the pipeline; return its directories and the two documents used to build synthetic rows."""
    source_dir, output_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("corpus", "stages")
    )
    docs_df, labels_df = (
        read_table(spark, str(sample), name) for name in ("documents", "labels")
    )
    clean_df = docs_df.join(labels_df, "doc_id").filter(
        "quality = 1 AND toxic = 0 AND lang = 'en'"
    )
    first_doc, second_doc = clean_df.filter("n_chars > 2000").orderBy("doc_id").take(2)
    words = first_doc.text.split()
    # Synthetic documents that exercise each filtering stage.
    synthetic_rows = [
        (COPY, first_doc.text),
        (NEAR_COPY, " ".join(edited(random.Random(0), words, [40, 200]))),
        (QUOTING, " ".join(second_doc.text.split()[::-1] + words[100:170])),
        (INSULTING, " ".join(words[::-1]) + " stupid idiot worthless loser"),
        (SHOUTING, "!! ".join(words).upper()),
        *enumerate(EDGE_CASE_TEXTS, ODD),
        (second_doc.doc_id, second_doc.text),
        (None, first_doc.text),
    ]
    docs_df = with_conflicting_columns(
        docs_df.unionByName(documents(spark, synthetic_rows))
    )
    docs_df.write.parquet(f"{source_dir}/documents.parquet")
    labels_df.write.parquet(f"{source_dir}/labels.parquet")
    corpus_pipeline.run(spark, source_dir, output_dir)
    return source_dir, output_dir, first_doc, second_doc


def test_each_stage_is_applied_and_filters_preserve_schema(spark, run):
    source_dir, output_dir, first_doc, second_doc = run
    docs_df = read_table(spark, source_dir, "documents")
    stages = dict(corpus_pipeline.STAGES)
    *filtered_dfs, packed_df = (
        spark.read.parquet(f"{output_dir}/{name}") for name in stages
    )
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    quality_docs, non_toxic_docs, unique_docs, trimmed_docs = (
        {row.doc_id: row for row in df.collect()} for df in filtered_dfs
    )

    assert (
        SHOUTING not in quality_docs
        and INSULTING in quality_docs.keys() - non_toxic_docs.keys()
    )
    assert {COPY, NEAR_COPY, None} <= non_toxic_docs.keys() - unique_docs.keys()
    assert (
        trimmed_docs.keys()
        <= unique_docs.keys()
        <= non_toxic_docs.keys()
        <= quality_docs.keys()
    )
    assert (
        filtered_dfs[2].count() == len(unique_docs)
        and len(trimmed_docs) > 0.6 * docs_df.count()
    )
    assert trimmed_docs[QUOTING].text.split() == second_doc.text.split()[::-1]
    assert trimmed_docs[QUOTING].n_chars == len(trimmed_docs[QUOTING].text)
    assert (
        trimmed_docs[first_doc.doc_id] == quality_docs[first_doc.doc_id]
        and trimmed_docs[first_doc.doc_id].score == "score"
    )

    token_totals = (
        packed_df.groupBy("doc_id", "doc_tokens").agg(F.sum("length")).collect()
    )
    assert {
        doc_id
        for doc_id, doc_tokens, packed_tokens in token_totals
        if doc_tokens == packed_tokens
    } == trimmed_docs.keys()


def test_pipeline_resumes_after_last_completed_stage(spark, run, monkeypatch):
    source_dir, output_dir, *_ = run

    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.select(F.raise_error("made-up failure").cast("int"))

    completed_stages = [(name, failing_stage) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*completed_stages, ("extra", failing_stage)]
    )
    with pytest.raises(Exception, match="made-up failure"):
        corpus_pipeline.run(spark, source_dir, output_dir)
    corpus_pipeline.STAGES[-1] = (
        "extra",
        lambda spark, docs_df, sf_dir: docs_df.limit(3),
    )
    assert corpus_pipeline.run(spark, source_dir, output_dir).count() == 3


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_produces_empty_output(spark, sample, stage):
    assert stage(
        spark, documents(spark, []), str(sample.with_name("sf0.001"))
    ).isEmpty()
