"""Helpers for filtering and deduplicating document tables with ``doc_id`` and ``text`` columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_IDS = 1_000_000


def sanitise_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_ids_for_join(df: DataFrame, column: str = "doc_id") -> DataFrame:
    """Select a column of a materialised DataFrame as ``doc_id`` for a semi or anti join.

    Counts the ids and broadcasts them if there are few distinct ones, to avoid shuffling text.
    """
    ids = df.select(F.col(column).alias("doc_id"))
    if ids.count() <= MAX_BROADCAST_IDS:
        return F.broadcast(ids)
    ids = ids.distinct()
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, keeping a row whose text sorts last.

    Only rows with duplicate ids are shuffled.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_counts = (
        docs.select("doc_id").groupBy("doc_id").count().filter("count > 1")
    )
    if duplicate_counts.isEmpty():
        return docs
    duplicate_ids = select_ids_for_join(duplicate_counts)
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("text")))
    ranked = docs.join(duplicate_ids, "doc_id", "left_semi").select(
        F.struct("*").alias("row"), rank.alias("rank")
    )
    deduplicated = ranked.filter("rank = 1").select("row.*")
    return (
        docs.limit(0)
        .unionByName(docs.join(duplicate_ids, "doc_id", "left_anti"))
        .unionByName(deduplicated)
    )
