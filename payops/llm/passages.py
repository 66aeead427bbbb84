"""Detect exact and near-duplicate passages across documents by chaining shared seeds.

A seed is the hash of a word n-gram. Each occurrence is matched only to the seed's first occurrence,
so the match count is linear rather than quadratic in the number of copies. Matches between two
documents are chained, and each chain is aligned against an excerpt of the earlier document.

The first pass seeds every word position, with seeds short enough that some survive the edits in any
passage. It can miss a passage whose parts each first occur elsewhere. The second pass therefore
seeds every remaining full-length window whose short seeds are all shared. For near-duplicates, the
third pass matches first occurrences among only the remaining spans that are long enough and mostly
shared, which resolves frequent passages.

The final pass compares the remaining candidate spans. Unrelated texts often share a seed, so the
join key is a link: a pair of seeds within a maximum gap. Shared links cover a passage end to end,
so only the rarest need to be looked up. When many spans share a link, they are compared with the
first of them, and only those still unresolved are compared with all earlier spans.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payops.llm.arrays import byte_parts, split_lists, struct_lists_to_matrices
from payops.llm.batches import small_batch_udf
from payops.llm.documents import select_ids_for_join, deduplicate_by_doc_id
from payops.llm.passage_search import (
    CHAIN_TYPE,
    FEW_HOLDERS,
    PASSAGE_TYPE,
    PassageSearch,
)
from payops.llm.seed_index import match_seeds, find_shared_links
from payops.llm.steps import CheckpointStore, materialise_until_exit, working_steps
from payops.llm.words import split_words, iter_text_batches
from payops.operators.skew import HotKeys, salted_lookup_join


def _find_first_occurrences(
    seeds: DataFrame, checkpoints: CheckpointStore
) -> DataFrame:
    """Return occurrences of seeds shared across documents, each with the seed's first location.

    ``kind`` is a hash of the set of documents containing the seed. Seeds are shuffled once; hot
    keys too large for one task are aggregated separately and broadcast-joined.
    """
    is_first = F.col("is_first")
    aggregations = {
        "source_id": F.min("doc_id"),
        "source_position": F.min_by("position", F.when(is_first, F.col("doc_id"))),
        "kind": F.bit_xor(F.when(is_first, F.xxhash64("doc_id"))),
    }
    regular_seeds, hot_seeds = HotKeys.of(seeds, ["seed"]).split(seeds)
    seed_window = Window.partitionBy("seed")
    matches = regular_seeds.withColumns(
        {name: expr.over(seed_window) for name, expr in aggregations.items()}
    )
    if hot_seeds is not None:
        first_occurrences = hot_seeds.groupBy("seed").agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )
        matches = matches.unionByName(
            hot_seeds.join(F.broadcast(first_occurrences), "seed")
        )
    return checkpoints.store(
        matches.filter(F.col("kind") != F.xxhash64("source_id")).drop("is_first")
    )


def _materialise_words(
    search: PassageSearch, docs: DataFrame, checkpoints: CheckpointStore
) -> DataFrame:
    """Materialise hashed ``words``, bucketed by ``doc_id`` so later joins do not shuffle them."""
    num_buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = docs.select("doc_id", search.hashed().alias("words")).repartition(
        num_buckets, "doc_id"
    )
    return checkpoints.append_bucketed("words", words, "doc_id", num_buckets)


def _collect_by_document(df: DataFrame, output_col: str, *fields: str) -> DataFrame:
    return df.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(output_col)
    )


def _collect_passages(passages: DataFrame) -> DataFrame:
    return _collect_by_document(passages, "passages", *PASSAGE_TYPE.names)


def _filter_uncovered_seeds(
    search: PassageSearch, seeds: DataFrame, passages: DataFrame
) -> DataFrame:
    """Return the short seeds that are not contained in any passage."""
    is_covered = F.expr(
        f"doc_id = cut_id AND position BETWEEN start AND stop - {search.seed_words}"
    )
    return seeds.join(
        passages.selectExpr("doc_id AS cut_id", "start", "stop"),
        is_covered,
        "left_anti",
    )


def _chain_and_align(
    search: PassageSearch,
    matches: DataFrame,
    seed_words: int,
    words: DataFrame,
    checkpoints: CheckpointStore,
) -> DataFrame:
    match = F.struct("source_id", "position", "source_position")
    chains = checkpoints.store(
        matches.filter("source_id < doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(match).alias("matches"))
        .select("doc_id", F.inline(search.chained(seed_words)))
    )
    return _align(search, chains, words, checkpoints)


def _align(
    search: PassageSearch,
    chains: DataFrame,
    words: DataFrame,
    checkpoints: CheckpointStore,
) -> DataFrame:
    source_words = words.join(
        select_ids_for_join(chains, "source_id"), "doc_id", "left_semi"
    )
    excerpt_pages = F.slice("words", F.col("first_page") + 1, "pages").alias("words")
    # Repartition first so excerpts are sliced in the join stage and do not carry the full source.
    excerpts = (
        salted_lookup_join(
            chains, source_words.toDF("source_id", "words"), ["source_id"]
        )
        .select("doc_id", F.struct(*CHAIN_TYPE.names, excerpt_pages).alias("excerpt"))
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("excerpt").alias("excerpts"))
    )
    doc_words = words.join(select_ids_for_join(chains), "doc_id", "left_semi")
    return checkpoints.store(
        excerpts.join(doc_words, "doc_id").select("doc_id", F.inline(search.aligned()))
    )


def _compare_probes(
    search: PassageSearch,
    probes: DataFrame,
    sources: DataFrame,
    seeds: DataFrame,
    words: DataFrame,
    checkpoints: CheckpointStore,
) -> DataFrame:
    """Find passages by comparing each probe's span with earlier sources that share its link."""
    pairs = salted_lookup_join(probes, sources, ["link"]).filter("source_id < doc_id")
    pairs = checkpoints.store(pairs.drop("link").distinct())
    first_occurrences = (
        seeds.join(select_ids_for_join(pairs, "source_id"), "doc_id", "left_semi")
        .groupBy(F.col("doc_id").alias("source_id"), "seed")
        .agg(F.min("position").alias("source_position"))
    )
    doc_seeds = seeds.join(select_ids_for_join(pairs), "doc_id", "left_semi")
    doc_seeds = salted_lookup_join(pairs, doc_seeds, ["doc_id"]).filter(
        "position BETWEEN first AND last"
    )
    matches = doc_seeds.join(first_occurrences, ["source_id", "seed"])
    return _chain_and_align(search, matches, search.seed_words, words, checkpoints)


def _find_linked_passages(
    search: PassageSearch,
    seeds: DataFrame,
    words: DataFrame,
    checkpoints: CheckpointStore,
) -> DataFrame:
    """Find duplicate passages between documents whose short seeds form the same links."""
    seed_lists = checkpoints.store(
        _collect_by_document(seeds, "seeds", "position", "kind", "seed")
    )
    seeds = seed_lists.select("doc_id", F.inline("seeds"))
    links = checkpoints.store(
        _collect_by_document(
            find_shared_links(seed_lists, search), "links", "link", "holders"
        )
    )

    def build_probes(seed_lists: DataFrame) -> DataFrame:
        return checkpoints.store(
            seed_lists.join(links, "doc_id").select("doc_id", F.inline(search.probes()))
        )

    probes = build_probes(seed_lists)
    sources = probes.selectExpr("link", "doc_id AS source_id")
    frequent_links = sources.groupBy("link").agg(
        F.min("source_id").alias("least"), F.count("*").alias("n")
    )
    frequent_links = checkpoints.store(
        frequent_links.filter(F.col("n") > FEW_HOLDERS).drop("n")
    )
    sources = checkpoints.store(
        salted_lookup_join(sources, frequent_links, ["link"], "left").distinct()
    )
    initial_sources = sources.filter("least IS NULL OR source_id = least").drop("least")
    passages = _compare_probes(
        search, probes, initial_sources, seeds, words, checkpoints
    )
    deferred_sources = sources.filter("source_id > least").drop("least")
    if deferred_sources.isEmpty():
        return passages
    uncovered_seeds = _filter_uncovered_seeds(
        search,
        seeds.join(
            select_ids_for_join(deferred_sources, "source_id"), "doc_id", "left_semi"
        ),
        passages,
    )
    probes = build_probes(
        _collect_by_document(uncovered_seeds, "seeds", "position", "kind")
    )
    return passages.union(
        _compare_probes(search, probes, deferred_sources, seeds, words, checkpoints)
    )


def find_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return one row per passage duplicated from a document with a smaller id.

    Columns are ``doc_id``, the word offsets ``start`` and ``stop``, ``source_id``,
    ``source_start``, ``source_stop`` and ``edits``. Passages may overlap. Outside them, no run of
    ``min_words`` words occurs in two documents. Duplicates within a document are ignored. Null
    and short texts yield no passages, rows with a null id are dropped, and duplicate ids are
    resolved by keeping the text that sorts last.
    """
    docs = deduplicate_by_doc_id(docs.select(F.col("doc_id").cast("long"), "text"))
    with working_steps(docs.sparkSession) as checkpoints:
        words = _materialise_words(search, docs, checkpoints)
        seed_matches = match_seeds(words, search, checkpoints)
        all_passages = _align(
            search,
            seed_matches.select("doc_id", F.inline("chains")),
            words,
            checkpoints,
        )

        def build_seed_lists(
            texts: DataFrame, passages: DataFrame, **seed_columns: Column
        ) -> DataFrame:
            coverage = seed_matches.drop("chains").join(
                _collect_passages(passages), "doc_id", "left"
            )
            aliased_columns = (
                column.alias(name) for name, column in seed_columns.items()
            )
            return checkpoints.store(
                texts.join(coverage, "doc_id").select("doc_id", *aliased_columns)
            )

        seed_lists = build_seed_lists(
            words, all_passages, short=search.open_seeds(), full=search.full_seeds()
        )
        matches = _find_first_occurrences(
            seed_lists.select("doc_id", F.inline("full")), checkpoints
        )
        exact_passages = _chain_and_align(
            search, matches, search.min_words, words, checkpoints
        )
        all_passages, changed_ids = all_passages.union(
            exact_passages
        ), select_ids_for_join(exact_passages)

        updated_seed_lists = build_seed_lists(
            words.join(changed_ids, "doc_id", "left_semi"),
            all_passages,
            short=search.open_seeds(),
        )
        seed_lists = (
            seed_lists.drop("full")
            .join(changed_ids, "doc_id", "left_anti")
            .union(updated_seed_lists)
        )
        seeds = seed_lists.select("doc_id", F.inline("short"))
        if not seeds.isEmpty():
            matches = _find_first_occurrences(seeds, checkpoints)
            frequent_passages = _chain_and_align(
                search, matches, search.seed_words, words, checkpoints
            )
            rare_passages = _find_linked_passages(
                search,
                _filter_uncovered_seeds(search, matches, frequent_passages),
                words,
                checkpoints,
            )
            all_passages = all_passages.union(frequent_passages).union(rare_passages)
        return materialise_until_exit(all_passages)


def _strip_passage_text(texts: pa.Array, passages: pa.Array) -> pa.Array:
    """Remove passages and their trailing whitespace from each text, counting the removed words."""
    spans = iter(struct_lists_to_matrices(passages))
    results = []
    for batch in iter_text_batches([texts]):
        words = split_words(batch, fold_case=False)
        bounds = byte_parts(batch)[1]
        for row, starts in enumerate(split_lists(words.starts, words.offsets)):
            starts = np.append(starts, bounds[row + 1])
            parts = []
            byte_offset = bounds[row]
            prev_stop = 0
            removed_words = 0
            for start, stop in next(spans)[:, :2].tolist():
                if stop > prev_stop:
                    start = max(start, prev_stop)
                    parts.append(words.data[byte_offset : starts[start]])
                    byte_offset = starts[stop]
                    prev_stop = stop
                    removed_words = removed_words + stop - start
            parts.append(words.data[byte_offset : starts[-1]])
            results.append((b"".join(parts), removed_words))
    return pa.array(
        results, pa.struct({"text": pa.binary(), "removed_words": pa.int64()})
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages that ``find_passages`` returned for these documents.

    Returns one row per document: the input row as ``original``, the remaining ``text``,
    ``removed_words`` and the list of ``passages``. All other text, including nulls, is unchanged.
    """
    original_docs = deduplicate_by_doc_id(docs).select(
        "doc_id", F.struct("*").alias("original")
    )
    passages = materialise_until_exit(_collect_passages(passages))
    affected_ids = select_ids_for_join(passages)
    text = F.col("original.text").cast("string")
    stripped_col = small_batch_udf("text binary, removed_words long")(
        _strip_passage_text
    )(text, "passages").alias("cut")
    stripped_docs = (
        original_docs.join(affected_ids, "doc_id", "left_semi")
        .join(passages, "doc_id")
        .select("original", stripped_col, "passages")
        .select(
            "original",
            F.col("cut.text").cast("string"),
            "cut.removed_words",
            "passages",
        )
    )
    unchanged_docs = original_docs.join(affected_ids, "doc_id", "left_anti").select(
        "original", text, F.lit(0), F.array()
    )
    return stripped_docs.union(unchanged_docs).toDF(
        "original", "text", "removed_words", "passages"
    )
