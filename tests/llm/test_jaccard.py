"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from payops.llm.jaccard import (
    choose_banding,
    drop_near_duplicates,
    find_similar_documents,
)
from payops.llm.linking import find_component_roots
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_words,
    with_conflicting_columns,
)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_groups(texts: list[str | None]) -> list[tuple]:
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    links = np.array(
        [(i, j) for (i, a), (j, b) in pairs if a and 5 * len(a & b) >= 4 * len(a | b)]
    )
    roots = find_component_roots(len(texts), *links.T)
    link_counts = np.bincount(links.ravel(), minlength=len(texts))
    return [(i, roots[i], link_counts[i], roots[i] == i) for i in range(len(texts))]


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.99), (1.0, 0.999)]
)
def test_chooses_most_selective_banding_that_meets_recall(threshold, recall):
    banding = choose_banding(threshold, recall, 128)
    assert banding.bands * banding.rows <= 128 and banding.recall(threshold) >= recall
    stricter = banding._replace(bands=128 // (banding.rows + 1), rows=banding.rows + 1)
    assert stricter.recall(threshold) < recall


def test_links_and_clusters_match_brute_force(spark, small_slices):
    rng = random.Random(0)
    template = generate_words(rng, 120)
    long_words = generate_words(rng, 30_000)
    chain = [generate_words(rng, 100)]
    for step in range(12):
        chain.append(edited(rng, chain[-1], [7 * step + 5]))
    numbered_words = [f"w{i}" for i in range(55)]
    word_lists = [
        *(
            edited(rng, template, rng.sample(range(120), rng.randrange(3)))
            for _ in range(120)
        ),
        *(generate_words(rng, rng.randrange(1, 60)) for _ in range(60)),
        *chain,
        *(long_words, edited(rng, long_words, range(0, 30_000, 90))),
        *(numbered_words[:44], numbered_words[:54], numbered_words[:4] + ["other"]),
    ]
    texts = [
        *map(" ".join, word_lists),
        "\n".join(numbered_words[:54]).upper(),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    actual = find_similar_documents(docs, block_rows=16, block_ngrams=20_000)
    assert sorted(map(tuple, actual.collect())) == brute_force_groups(texts)


def test_many_duplicates_of_varying_similarity_match_brute_force(spark):
    rng = random.Random(1)
    template = generate_words(rng, 200)
    edit_counts = [1] * 200 + [2, 3, 4, 5] * 10
    texts = [
        " ".join(edited(rng, template, rng.sample(range(200), count)))
        for count in edit_counts
    ]
    texts += texts[::7]
    actual = find_similar_documents(
        documents(spark, enumerate(texts)), recall=1 - 1e-9, block_rows=32
    )
    assert sorted(map(tuple, actual.collect())) == brute_force_groups(texts)


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (7, "c"),
        (7, "d"),
        (8, None),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (None, "e")]))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        (3, "A  b"),
        (7, "d"),
        (8, None),
    ]


def test_empty_input_returns_empty_result(spark):
    assert find_similar_documents(documents(spark, [])).isEmpty()
