"""Check the operators against brute-force results on skewed synthetic data with one hot key."""

import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payops.operators import gram, skew
from payops.operators.latest import order_by_time_then_id, get_latest_per_key
from payops.operators.ordered import OrderedGroups, with_global_row_number
from payops.operators.quantiles import compute_distribution, quantile
from payops.operators.ranking import rank_by_count
from payops.operators.skew import HotKeys, salted_lookup_join, summary_join
from payops.operators.trailing import trailing_sums
from tests.compare import assert_same_rows, physical_plan, values

pytestmark = pytest.mark.usefixtures("small_slices")

NOON = datetime(2025, 3, 9, 12)


def _generate_rows():
    rng = random.Random(0)
    keys = ["hot"] * 12 + [None] * 3 + ["", "Hot", "hot "] + [f"k{n}" for n in range(4)]
    return [
        {
            "key": rng.choice(keys),
            "at": rng.choice(
                [None, NOON, NOON, NOON + timedelta(minutes=rng.randrange(90))]
            ),
            "id": row_id,
            "value": rng.choice([None, -3, 0, 1, 1, 7, row_id]),
        }
        for row_id in rng.sample(range(400), 400)
    ]


ROWS = _generate_rows()


def _make_df(spark, records):
    return spark.createDataFrame(pa.Table.from_pylist(records))


def _sort_key(row):
    return row["at"] or datetime.min, row["id"]


def _group(key):
    return sorted((row for row in ROWS if row["key"] == key), key=_sort_key)


@pytest.fixture
def rows(spark):
    return _make_df(spark, ROWS)


def test_sliced_windows_match_sequential_scan_of_each_group(rows):
    value_col = F.col("value")
    result_df = (
        OrderedGroups.of(rows, ["key"], ["at", "id"])
        .previous(rare=F.when(F.col("id") % 97 == 0, F.col("id")), before=value_col)
        .running_sum(rises=F.when(value_col > F.col("before"), 1).otherwise(0))
        .overall(F.max, top=value_col)
        .rows
    )
    expected = []
    for group in map(_group, {row["key"] for row in ROWS}):
        max_value = max(row["value"] for row in group if row["value"] is not None)
        prev_sparse_id = None
        prev_value = None
        increase_count = 0
        for row in group:
            increase_count += (
                None not in (prev_value, row["value"]) and row["value"] > prev_value
            )
            expected.append(
                (row["id"], prev_sparse_id, prev_value, increase_count, max_value)
            )
            prev_sparse_id = row["id"] if row["id"] % 97 == 0 else prev_sparse_id
            prev_value = prev_value if row["value"] is None else row["value"]
    assert values(result_df, "id", "rare", "before", "rises", "top") == sorted(expected)


def test_window_partition_size_is_bounded_when_key_and_timestamp_tie(rows):
    assert Counter((row["key"], row["at"]) for row in ROWS)["hot", NOON] > 100
    groups = OrderedGroups.of(rows, ["key"], ["at", "id"])
    assert max(values(groups.sliced.groupBy(*groups.pieces).count(), "count")) <= 50


def test_slice_size_grows_to_bound_slice_count(rows, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SLICES", 3)
    hot_keys = HotKeys.of(rows, ["key"])
    assert hot_keys.slice_rows > 80
    assert sum(values(hot_keys.salts, "salts")) <= 2 * 3


def test_window_plan_has_no_join_without_hot_keys(rows):
    plan = physical_plan(
        OrderedGroups.of(rows, ["id"], ["at"]).running_sum(n=F.lit(1)).rows
    )
    assert "Join" not in plan


def test_global_row_number_sorts_with_single_shuffle(rows):
    result_df = with_global_row_number(rows, ["at", "id"], "position")
    assert physical_plan(result_df).count("rangepartitioning") == 1
    expected = [
        (row["id"], n) for n, row in enumerate(sorted(ROWS, key=_sort_key), start=1)
    ]
    assert [(row.id, row.position) for row in result_df.collect()] == expected


@pytest.mark.parametrize("firsts", [[2**60, 2**60 + 1, 2**60 + 2], [-1.5, -0.0, 0.0]])
def test_global_row_number_orders_large_integers_and_signed_zeros(spark, firsts):
    sort_keys = [(firsts[n % 3], n) for n in range(150)]
    df = _make_df(spark, [{"first": first, "id": n} for first, n in sort_keys])
    actual = with_global_row_number(df, ["first", "id"], "position").collect()
    assert [row.id for row in actual] == [n for _, n in sorted(sort_keys)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    entries = [("hot", 1), ("hot", 2), (None, 3), ("k1", 4), ("absent", 5)]
    lookup_df = _make_df(
        spark, [{"key": key, "entry": entry} for key, entry in entries]
    )
    salted_df = salted_lookup_join(rows, lookup_df, ["key"], how)
    assert "_salt" in physical_plan(salted_df)
    assert_same_rows(salted_df.collect(), rows.join(lookup_df, "key", how).collect())


@pytest.mark.parametrize(("limit", "is_salted"), [(100, False), (3, True)])
def test_summary_join_is_salted_above_broadcast_threshold(
    rows, monkeypatch, limit, is_salted
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", limit)
    counts_df = rows.groupBy("key").count()
    result_df = summary_join(rows, counts_df, ["key"])
    assert ("_salt" in physical_plan(result_df)) == is_salted
    assert_same_rows(result_df.collect(), rows.join(counts_df, "key").collect())


def test_trailing_sums_match_brute_force(rows):
    windows = {"short": timedelta(minutes=10), "long": timedelta(hours=1)}
    sum_specs = {name: (F.col("id"), duration) for name, duration in windows.items()}
    result_df = trailing_sums(
        rows.dropna(subset="at"), ["key"], "at", "id", **sum_specs
    )

    def sum_in_window(row, duration):
        peers = (peer for peer in _group(row["key"]) if peer["at"])
        return sum(
            peer["id"]
            for peer in peers
            if row["at"] - duration < peer["at"] <= row["at"]
        )

    expected = [
        (r["id"], *(sum_in_window(r, duration) for duration in windows.values()))
        for r in ROWS
        if r["at"]
    ]
    assert values(result_df, "id", *windows) == sorted(expected)


def test_quantiles_match_nearest_rank_method(rows):
    probabilities = [Fraction(1, 100), Fraction(1, 2), Fraction(9, 10), Fraction(1)]
    grouped_counts = compute_distribution(rows, ["key"], "value").groupBy("key")
    for key, *actual in grouped_counts.agg(
        *(quantile(F.col("value"), p) for p in probabilities)
    ).collect():
        sorted_values = sorted(
            row["value"] for row in _group(key) if row["value"] is not None
        )
        assert actual == [
            sorted_values[ceil(probability * len(sorted_values)) - 1]
            for probability in probabilities
        ]


def test_latest_per_key_orders_by_time_then_id_with_null_time_as_latest(rows):
    result_df = get_latest_per_key(
        rows, ["key", "value"], order_by_time_then_id("at", "id")
    )
    sorted_rows = sorted(ROWS, key=lambda row: (row["at"] or datetime.max, row["id"]))
    latest_id_by_key = {(row["key"], row["value"]): row["id"] for row in sorted_rows}
    assert values(result_df, "id") == sorted(latest_id_by_key.values())


def test_tied_counts_share_a_rank_and_nulls_rank_first(spark):
    df = _make_df(spark, [{"count": count} for count in (5, None, 5, 0, 9)])
    ranks = values(rank_by_count(df, "count", "rank"), "rank", "count")
    assert ranks == [(1, None), (2, 9), (3, 5), (3, 5), (5, 0)]


def test_gram_matrix_matches_dense_product_with_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(gram, "BLOCK_ROWS", 16)
    monkeypatch.setattr(gram, "BLOCK_COLUMNS", 5)
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 9, (60, 12)) * (rng.random((60, 12)) < 0.2)
    dense[0] = 1
    entries = [
        {"row": r, "column": c, "value": dense[r, c]} for r, c in np.argwhere(dense)
    ]
    result_df = gram.compute_gram_matrix(
        _make_df(spark, entries), "row", "column", F.col("value")
    )
    product = np.triu(dense.T @ dense)
    expected = [(a, b, product[a, b]) for a, b in np.argwhere(product)]
    assert values(result_df, "a", "b", "product") == expected
