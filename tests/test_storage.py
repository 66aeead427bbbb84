"""Tests for stored tables, daily tables, CSV exports and scratch space."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payops.sources import files, stored
from payops.sources.csv_files import read_csv, replace_csv, write_csv
from payops.sources.daily import DailyTable
from payops.sources.scratch import materialize, passing_steps, get_shared_folder
from payops.sources.stored import StoredTable
from payops.sources.swaps import SUPERSEDED_FOLDER
from tests.compare import assert_same_rows, values
from tests.faults import (
    FAULT_MESSAGE,
    crash_before_commit,
    inject_fault,
    raises_injected_fault,
)


@pytest.fixture
def pairs(spark):
    return lambda rows: spark.createDataFrame(
        pa.table({"key": [*rows], "n": [*rows.values()]})
    )


@pytest.fixture
def table(spark, output):
    return StoredTable(spark, output, "figures", key=["key"])


def test_reading_unwritten_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_failed_write_preserves_rows_and_commit_metadata(table, pairs):
    table.replace(pairs({"a": 1}), marks={"run": 1})
    with raises_injected_fault():
        table.replace(inject_fault(materialize(pairs({"b": 2}))), marks={"run": 2})
    with crash_before_commit("figures"):
        table.merge(pairs({"a": 3}), marks={"run": 3})
    assert (table.read().collect(), table.marks) == ([("a", 1)], {"run": 1})


def test_replace_preserves_reader_snapshot_and_lists_its_folders_as_superseded(
    table, pairs
):
    table.replace(pairs({"a": 1}))
    snapshot_df = table.read()
    assert table.superseded_folders() == []
    table.replace(snapshot_df.withColumn("n", F.col("n") + 1))
    assert (values(snapshot_df, "n"), values(table.read(), "n")) == ([1], [2])
    (folder,) = table.superseded_folders()
    assert all(folder in file for file in snapshot_df.inputFiles())


@pytest.mark.parametrize(("share", "superseded"), [(0, 4), (100, 3)])
def test_merges_apply_in_order_with_full_or_delta_compaction(
    table, pairs, monkeypatch, share, superseded
):
    monkeypatch.setattr(stored, "MAX_FOLDERS", 2)
    monkeypatch.setattr(stored, "REWRITE_SHARE", share)
    expected = {"a": 1, "b": 1, None: 1}
    table.merge(pairs(expected))
    merges = [
        ({None: 2, "c": 2}, "a"),
        ({"a": 3}, None),
        ({"b": 4}, "b"),
        ({"": 5}, "c"),
    ]
    for upserts, deleted_key in merges:
        table.merge(pairs(upserts), deletes=pairs({deleted_key: 0, "absent": 0}))
        expected = {
            key: n for key, n in expected.items() if key != deleted_key
        } | upserts
        assert_same_rows(table.read().collect(), expected.items())
    assert len(table.superseded_folders()) == superseded


def test_merged_table_versions_are_readable_without_merge_key(
    spark, output, table, pairs
):
    for version in range(1, 7):
        table.merge(pairs({"a": version}))
        assert StoredTable(spark, output, "figures").version == version
    reader = StoredTable(spark, output, "figures")
    assert (reader.read().collect(), reader.read(version=3).collect()) == (
        [("a", 6)],
        [("a", 3)],
    )


def test_appends_are_compacted_without_losing_rows(spark, output, pairs, monkeypatch):
    monkeypatch.setattr(stored, "MAX_FOLDERS", 2)
    log = StoredTable(spark, output, "log")
    for n in (1, 1, 2, 3, 4):
        log.append(pairs({"a": n}))
    assert values(log.read(), "n") == [1, 1, 2, 3, 4]
    assert len({Path(file).parent for file in log.read().inputFiles()}) == 2


def test_merge_requires_key_and_append_rejects_keyed_table(spark, output, table, pairs):
    log = StoredTable(spark, output, "log")
    with pytest.raises(ValueError, match="needs a key"):
        log.merge(pairs({"a": 1}))
    with pytest.raises(ValueError, match="no appends"):
        table.append(pairs({"a": 1}))


def test_quarantine_split_routes_each_row_once_and_can_empty_either_table(
    spark, output, table, pairs
):
    quarantine = StoredTable(spark, output, "quarantine")
    for rows, valid_keys in [
        ({"a": 1, "b": -1, "c": None}, "a"),
        ({"d": 1}, "d"),
        ({"e": 0}, ""),
    ]:
        table.replace_sifted(pairs(rows), F.col("n") > 0, quarantine, evidence=["n"])
        assert table.read().collect() == [(key,) for key in valid_keys]
        assert dict(quarantine.read().collect()) == {
            k: n for k, n in rows.items() if k != valid_keys
        }


def test_replace_days_preserves_other_partitions_and_archives_replaced_ones(
    spark, output, pairs
):
    day1, day2, day3 = (date(2025, 6, day) for day in (1, 2, 3))
    daily_table = DailyTable(spark, output, "days", "key")
    df = pairs({day1: 1, day2: 1, day3: 1})
    assert not daily_table.exists()
    daily_table.replace_days(df)
    daily_table.replace_days(pairs({day3: 2}), [day2, day3])
    assert dict(daily_table.read(df.schema).collect()) == {day1: 1, day3: 2}
    (archive,) = Path(output, SUPERSEDED_FOLDER).iterdir()
    archived_df = DailyTable(spark, archive, "days", "key").read(df.schema)
    assert dict(archived_df.collect()) == {day2: 1, day3: 1}


def test_failed_swap_rolls_back_to_previous_export(spark, output, pairs, monkeypatch):
    old_df = pairs({"a": 1})
    original_move = files.move

    def fail_on_staged_move(spark, path, new_path):
        if "_drafts-" in path:
            raise OSError(FAULT_MESSAGE)
        original_move(spark, path, new_path)

    replace_csv(old_df, output, "export")
    monkeypatch.setattr(files, "move", fail_on_staged_move)
    with raises_injected_fault():
        replace_csv(pairs({"b": 2}), output, "export")
    assert read_csv(spark, f"{output}/export", old_df.schema).collect() == [("a", 1)]


def test_csv_round_trip_is_lossless(spark, output):
    names = [
        None,
        "",
        " ",
        " a ",
        'a, "b"',
        "l\nf",
        "cr\r\nlf",
        "cr\r",
        "\\",
        "null",
        "Ёлка",
    ]
    amounts = [
        Decimal("9999999999999999.99"),
        None,
        *[Decimal("-0.10")] * (len(names) - 2),
    ]
    df = spark.createDataFrame(pa.table({"имя, полное": names, "amount": amounts}))
    df = df.withColumn("at", F.lit("2025-03-09 02:30:00.000001").cast("timestamp_ntz"))
    write_csv(df, output)
    assert_same_rows(read_csv(spark, output, df.schema).collect(), df.collect())
    with pytest.raises(Exception, match="header"):
        read_csv(spark, output, df.toDF("name", "amount", "at").schema).collect()


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    shared_folder = get_shared_folder(spark)
    outer_df = materialize(spark.range(3))
    with passing_steps(spark):
        temp_files = materialize(outer_df).inputFiles()
        assert temp_files and all(
            shared_folder.removeprefix("file:") in file for file in temp_files
        )
    assert not any(files.exists(spark, file) for file in temp_files)
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
