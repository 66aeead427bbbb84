"""Queries that run each operator with its standard settings on a folder of Parquet tables."""

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.llm import warc
from payops.llm.byte_bpe import ByteBpe
from payops.llm.documents import sanitise_text
from payops.llm.embedding_dedup import find_duplicate_embeddings
from payops.llm.jaccard import find_similar_documents
from payops.llm.language_model import score_documents
from payops.llm.neighbours import find_nearest_neighbours
from payops.llm.packing import pack_documents
from payops.llm.passages import remove_passages, find_passages
from payops.llm.quality import fit_quality
from payops.llm.sentence_pieces import PieceModel
from payops.llm.toxicity import DEFAULT_THRESHOLD, ToxicityFilter
from payops.sources import files
from payops.sources.scratch import resolve_output_folder

MIN_QUALITY = 0.3

# The pages have no fetch timestamp, but every WARC record requires a date.
UNKNOWN_FETCH_TIME = datetime(1970, 1, 1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a folder."""
    return spark.read.parquet(files.join_path(folder, f"{name}.parquet"))


def read_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased to ``label``, from the ``labels`` table."""
    return read_table(spark, folder, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def get_tokenizer_path(name: str, tokenizers: str | None = None) -> str:
    """Return the path of a file in the ``tokenizers`` folder, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def _predict_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on 80% of the documents."""
    return score_documents(
        read_table(spark, folder, "documents"), trains=~_is_in_fold(1, 5)
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to the new folder ``output`` and read the records back."""
    archive_dir = resolve_output_folder(spark, output)
    chunks = warc.build_page_chunks(
        read_table(spark, folder, "pages"), UNKNOWN_FETCH_TIME
    )
    warc.write_archives(chunks, archive_dir)
    return warc.resolve_page_records(warc.read_chunks(spark, archive_dir)).drop("url")


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
), records AS (
    SELECT *, payload_bytes >= 1000 AND page_id < original AS is_revisit FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN original END AS refers_to
FROM records
"""


def document_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to its text."""
    model = PieceModel.load(get_tokenizer_path("piece_bpe_32k.model", tokenizers))
    encoded = read_table(spark, folder, "documents").select(
        "doc_id",
        F.xxhash64(sanitise_text()).alias("digest"),
        model.encode("text").alias("ids"),
    )
    round_trips = F.xxhash64(model.decode("ids")) == F.col("digest")
    return encoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_ids"),
        round_trips.alias("round_trips"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of every embedding whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 20 == 0), embeddings, k=20
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.93."""
    return find_duplicate_embeddings(
        read_table(spark, folder, "embeddings"), 0.93, within="label"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the documents from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _is_in_fold(0, 5)
    model = fit_quality(
        docs, read_labels(spark, folder, "quality").filter(~is_held_out)
    )
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.select("*", _predict_label(MIN_QUALITY))


def build_packed_pieces(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece with a checksum of its ids."""
    pieces = pack_documents(
        docs, ByteBpe.load(get_tokenizer_path("byte_bpe_50k.json", tokenizers))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    packing_cols = ["doc_tokens", "sequence_id", "offset", "source", "ids"]
    return pieces.select("doc_id", "start", "length", checksum, *packing_cols)


def packed_documents(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of each document piece in packed sequences stratified by source."""
    return build_packed_pieces(read_table(spark, folder, "documents"), tokenizers).drop(
        "ids"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out one third of the documents from training.

    ``predicted`` uses the default threshold, and ``rejected`` uses the per-language threshold.
    """
    docs = read_table(spark, folder, "documents")
    is_held_out = _is_in_fold(1, 3)
    labels = read_labels(spark, folder, "toxic").filter(~is_held_out)
    prediction_cols = [_predict_label(DEFAULT_THRESHOLD), "threshold", "rejected"]
    scored = ToxicityFilter.fit(docs, labels).judge(docs)
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", *prediction_cols
    )


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents (Jaccard similarity >= 0.8 on five-word shingles)."""
    return find_similar_documents(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    passage_count = F.size("passages").alias("n_passages")
    deduplicated = remove_passages(docs, find_passages(docs))
    return deduplicated.select(
        "original.doc_id", "text", "removed_words", passage_count, "passages"
    )
