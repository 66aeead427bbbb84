"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the source table directory. The
classifiers are trained on the labelled documents in that directory. Every stage except the last
preserves its input columns, including any extra ones. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.llm.jaccard import drop_near_duplicates
from payops.llm.passages import remove_passages, find_passages
from payops.llm.quality import fit_quality
from payops.llm.queries import MIN_QUALITY, build_packed_pieces, read_labels, read_table
from payops.llm.toxicity import ToxicityFilter
from payops.session import build_session
from payops.sources import files
from payops.sources.scratch import resolve_output_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that score below the quality threshold. Null text is scored as an empty string."""
    training_docs = read_table(spark, sf_dir, "documents")
    model = fit_quality(training_docs, read_labels(spark, sf_dir, "quality"))
    return docs.filter(model.score() >= MIN_QUALITY)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows at or above their language's toxicity threshold, or the default if it has none."""
    training_docs = read_table(spark, sf_dir, "documents")
    return ToxicityFilter.fit(training_docs, read_labels(spark, sf_dir, "toxic")).keep(
        docs
    )


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Drop rows with a null id."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents this leaves blank.

    ``n_chars`` is recomputed for modified text. Rows are deduplicated by id; null ids are dropped.
    """
    is_modified = F.col("removed_words") > 0
    row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(is_modified, F.length("text")).otherwise(
            F.col("original.n_chars")
        )
        row = row.withField("n_chars", length)
    deduped_docs = remove_passages(docs, find_passages(docs))
    return (
        deduped_docs.filter(~is_modified | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1024-token sequences and return the pieces with their ids."""
    return build_packed_pieces(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_originals),
    ("repeated_passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage is checkpointed as Parquet under ``output`` and read back by the next. Rerunning
    with the same ``output`` resumes after the last completed stage.
    """
    output = resolve_output_folder(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint_path = files.join_path(output, name)
        if not files.exists(spark, checkpoint_path):
            with files.passing_folder(spark, output, "draft-") as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(
                    files.join_path(staging_dir, name)
                )
                files.move(spark, files.join_path(staging_dir, name), checkpoint_path)
        docs = spark.read.parquet(checkpoint_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that receives each stage's result")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.folder, options.output)
