"""Test the shuffle volume of passage search, which determines its disk usage."""

from collections.abc import Iterator

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from payops.llm import seed_index
from payops.llm.parcels import gather_messages
from payops.llm.passage_search import PassageSearch
from payops.llm.passages import _find_first_occurrences, find_passages
from payops.llm.steps import CheckpointStore, working_steps
from tests.llm.corpus import documents


def copies(spark) -> DataFrame:
    """Build 20 synthetic documents of 103 words, followed by a duplicate of each."""
    texts = (
        " ".join(f"{doc_id % 20}-{position}" for position in range(103))
        for doc_id in range(40)
    )
    return documents(spark, enumerate(texts))


def shuffled_columns(plan: JavaObject) -> Iterator[set[str]]:
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    if plan.nodeName() == "Exchange":
        yield set(plan.schema().fieldNames())
    for child_index in range(plan.children().size()):
        yield from shuffled_columns(plan.children().apply(child_index))


@pytest.fixture
def shuffles(spark, monkeypatch) -> Iterator[list[set[str]]]:
    """Record the columns of each shuffle in checkpointed plans, with auto-broadcast disabled."""
    original_store = CheckpointStore.store
    recorded_columns = []

    def store_spy(checkpoints, rows):
        recorded_columns.extend(
            shuffled_columns(rows._jdf.queryExecution().executedPlan())
        )
        return original_store(checkpoints, rows)

    monkeypatch.setattr(CheckpointStore, "store", store_spy)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield recorded_columns
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_shuffles_all_seeds_but_fewer_than_half_per_pass(spark, monkeypatch):
    original_receive = seed_index._receive
    search = PassageSearch()
    shuffle_sizes = []

    def receive_spy(messages_df, *args):
        shuffle_sizes.append(len(gather_messages(messages_df.toArrow())[0]))
        return original_receive(messages_df, *args)

    monkeypatch.setattr(seed_index, "_SHARD_WORDS", 1000)
    monkeypatch.setattr(seed_index, "_receive", receive_spy)
    with working_steps(spark) as checkpoints:
        words_df = checkpoints.store(
            copies(spark).select("doc_id", search.hashed().alias("words"))
        )
        matched_df = seed_index.match_seeds(words_df, search, checkpoints)
        sources = dict(matched_df.select("doc_id", "chains.source_id").collect())
    assert sources == {doc_id: [doc_id - 20] * (doc_id >= 20) for doc_id in range(40)}
    assert sum(shuffle_sizes[:-1]) == 4000 and max(shuffle_sizes[:-1]) < 2000


def test_checkpointed_words_are_never_shuffled(spark, shuffles):
    actual = sorted(find_passages(copies(spark)).collect())
    assert actual == [
        (source_id + 20, 0, 103, source_id, 0, 103, 0) for source_id in range(20)
    ]
    assert shuffles and not any("words" in columns for columns in shuffles)


def test_finds_first_occurrence_of_rare_and_hot_seeds_in_one_shuffle(
    spark, shuffles, small_slices
):
    hot_rows = [(doc_id, 7, 900 - doc_id, True) for doc_id in range(500)] + [
        (0, 7, 950, False)
    ]
    rare_rows = [(3, 8, 9, False), (3, 8, 4, True), (5, 8, 1, True)]
    single_doc_rows = [(3, 9, 0, True), (3, 9, 2, False), (4, 10, 0, True)]
    schema = "doc_id long, seed long, position int, is_first boolean"
    with working_steps(spark) as checkpoints:
        seeds_df = spark.createDataFrame(hot_rows + rare_rows + single_doc_rows, schema)
        actual = _find_first_occurrences(seeds_df, checkpoints).collect()
    assert sorted((row.doc_id, row.seed, row.position) for row in actual) == sorted(
        row[:3] for row in hot_rows + rare_rows
    )
    first_occurrences = {
        (row.seed, row.source_id, row.source_position, row.kind) for row in actual
    }
    assert sorted(occurrence[:3] for occurrence in first_occurrences) == [
        (7, 0, 900),
        (8, 3, 4),
    ]
    assert sum("position" in columns for columns in shuffles) == 1
    assert not any("kind" in columns for columns in shuffles)
