"""Tests for merge tables, deduplication and progress stores, document folders and checkpoints."""

from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, input_file_name

from billfold.sources import folders, merge_table, scratch
from billfold.sources.filesystem import write_text
from billfold.sources.merge_table import MergeTable
from billfold.sources.progress import ProgressStore
from billfold.streaming import ledger
from tests.failures import stopped_at


@pytest.fixture
def open_table(spark, tmp_path):
    def open_table() -> MergeTable:
        schema = {"key": "int", "value": "bigint"}
        return MergeTable(
            spark, str(tmp_path / "a table"), schema, ["key"], expr("key DIV 5")
        )

    return open_table


@pytest.fixture
def changes(spark):
    return lambda values: spark.createDataFrame(
        list(values.items()), "key int, value bigint"
    )


def read_table_as_dict(table: MergeTable) -> dict:
    rows = table.read().collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key").agg(F.sum("value").alias("value")).filter("value <> 0")


INITIAL_VALUES = dict.fromkeys([None, *range(40)], 1)


def test_merge_lists_and_rewrites_only_affected_partitions(open_table, changes):
    table = open_table()
    table.merge(changes(INITIAL_VALUES))
    previous_df = table.read()
    with patch.object(
        merge_table, "file_sizes", wraps=merge_table.file_sizes
    ) as file_sizes_spy:
        table.merge(changes({None: 2}))

    assert read_table_as_dict(table) == INITIAL_VALUES | {None: 2}
    assert len(set(previous_df.inputFiles()) - set(table.read().inputFiles())) == 1
    assert len({call.args[1] for call in file_sizes_spy.call_args_list}) == 1
    assert dict(previous_df.collect()) == INITIAL_VALUES


def test_oversized_partitions_are_split_when_failed_merge_is_retried(
    open_table, changes
):
    open_table().merge(changes(INITIAL_VALUES))
    with patch.object(merge_table, "BYTES_PER_PARTITION", 1):
        with stopped_at(ProgressStore, "write"):
            open_table().merge(changes({5: 2}))
        assert read_table_as_dict(open_table()) == INITIAL_VALUES
        open_table().merge(changes({5: 2}))
    assert len(open_table().read().inputFiles()) > 12

    open_table().merge(changes({6: 2, 99: 2}))
    assert read_table_as_dict(open_table()) == INITIAL_VALUES | {5: 2, 6: 2, 99: 2}


@pytest.mark.parametrize("partition_bytes", [4_000, 100_000])
def test_skewed_key_is_not_rewritten_with_adjacent_keys(
    spark, open_table, changes, monkeypatch, partition_bytes
):
    def get_files_for_key(key: int) -> set:
        return set(
            table.read().filter(f"key = {key}").select(input_file_name()).collect()
        )

    def count_rows_by_key() -> dict:
        return dict(table.read().groupBy("key").count().collect())

    monkeypatch.setattr(merge_table, "BYTES_PER_PARTITION", partition_bytes)
    monkeypatch.setattr(merge_table, "HEAVY_KEY_ROWS", 1000)
    table = open_table()
    skewed_df = spark.range(20_000).selectExpr("7 AS key", "xxhash64(id) AS value")
    table.merge(changes(INITIAL_VALUES).union(skewed_df))
    with stopped_at(ProgressStore, "write"):
        table.merge(changes({6: 2}))
    table.merge(changes({6: 2}))
    skewed_files = get_files_for_key(7)
    unrelated_files = get_files_for_key(20)

    table.merge(changes({8: 2}))
    assert (get_files_for_key(7), get_files_for_key(20)) == (
        skewed_files,
        unrelated_files,
    ) and skewed_files.isdisjoint(get_files_for_key(6))
    assert count_rows_by_key() == INITIAL_VALUES | {7: 20_001}
    assert table.read_matching(changes({7: 0}).select("key")).count() == 20_001

    table.merge(changes({7: 3}))
    assert read_table_as_dict(table) == INITIAL_VALUES | {6: 2, 7: 3, 8: 2}


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_merge_preserves_rows_in_large_files_and_compacts_small_files(
    spark, tmp_path, changes, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(merge_table, "SMALL_FILE_BYTES", 2_000)
    monkeypatch.setattr(merge_table, "BROADCAST_KEYS", broadcast_keys)
    schema = {"key": "int", "value": "bigint"}
    table = MergeTable(spark, str(tmp_path), schema, ["key"], expr("key DIV 1000"))
    expected = dict.fromkeys([None, *range(2003)], 1)
    table.merge(changes(expected))
    for key in range(3):
        table.merge(changes({None: 1, key: 1, 1000 + key: -1, 2002 + key: 1}), add_up)
        expected |= {None: key + 2, key: 2, 2002 + key: expected.get(2002 + key, 0) + 1}
        del expected[1000 + key]
    assert read_table_as_dict(table) == expected
    assert len(table.read().inputFiles()) <= 5

    monkeypatch.setattr(merge_table, "BYTES_PER_PARTITION", 1)
    table.merge(changes({7: 9}))
    assert read_table_as_dict(table) == expected | {7: 9}


def test_deduplication_store_compacts_files_without_losing_keys(
    spark, tmp_path, monkeypatch
):
    def deduplicate_batch(batch_id: int) -> list[int]:
        rows = [(i, datetime(2025, 3, 1 + i, tzinfo=UTC)) for i in range(batch_id + 1)]
        batch_df = spark.createDataFrame(rows, "id int, extracted_at timestamp")
        store = ledger.DeduplicationStore(
            spark, str(tmp_path), dict(batch_df.dtypes), batch_df.columns
        )
        return [row.id for row in store.admit(batch_df, batch_id).collect()]

    monkeypatch.setattr(ledger, "SPARE_FILES", 2)
    assert [deduplicate_batch(batch_id) for batch_id in range(3)] == [[0], [1], [2]]
    with stopped_at(ProgressStore, "write"):
        deduplicate_batch(3)
    for batch_id in (3, 4, 4, 5, 6, 7):
        assert deduplicate_batch(batch_id) == [batch_id]
    assert len(list(tmp_path.glob("seen/*/*.parquet"))) <= 6


def test_deleted_rows_do_not_reappear_from_inactive_slot(open_table, changes):
    table = open_table()
    for value in (1, 1, -2):
        table.merge(changes({1: value, 2: value}), add_up)
    assert read_table_as_dict(table) == {}
    table.merge(changes({}), add_up)
    table.merge(changes({1: 7}), add_up)
    assert read_table_as_dict(table) == {1: 7}


@pytest.mark.parametrize("noted", [False, True])
def test_interrupted_merge_is_atomic_and_retry_is_idempotent(
    open_table, changes, noted
):
    table = open_table()
    doubled = dict.fromkeys(INITIAL_VALUES, 2)
    table.merge(changes(INITIAL_VALUES), add_up, batch_id=0)
    with stopped_at(ProgressStore, "write", after=noted):
        table.merge(changes(INITIAL_VALUES), add_up, batch_id=1)
    assert read_table_as_dict(open_table()) == (doubled if noted else INITIAL_VALUES)

    open_table().merge(changes(INITIAL_VALUES), add_up, batch_id=1)
    assert read_table_as_dict(open_table()) == doubled


def test_progress_store_returns_previous_state_after_partial_write(spark, tmp_path):
    store = ProgressStore(spark, str(tmp_path))
    assert store.read() == {}
    store.write(step=1)
    write_text(spark, f"{tmp_path}/_progress-0.json", '{"serial": 2, "val')
    assert store.read() == {"step": 1}
    store.write(step=2)
    assert store.read() == {"step": 2}


@pytest.mark.parametrize("as_object_store", [False, True])
def test_file_round_trip_preserves_exact_names(
    spark, tmp_path, monkeypatch, as_object_store
):
    if as_object_store:
        monkeypatch.setattr(folders, "_OBJECT_STORES", ("file:",))
        monkeypatch.setattr(folders, "_MOUNTED", ())
        monkeypatch.setattr(folders, "_NAMES_PER_PAGE", 2)
    names = ["a b.pdf", "a%20b.pdf", "_a.pdf", ".a.pdf", "é#?[1]:.pdf", "packed.gz"]
    files = {name: name.encode() * size for size, name in enumerate(names)}
    files_df = spark.createDataFrame(
        [*files.items(), ("old/a.pdf", b"x")], ["file_name", "content"]
    )
    folder = str(tmp_path / "100% landing")

    assert folders.write_files(files_df, folder) == len(files) + 1
    assert {path.name for path in Path(folder).iterdir()} == {*names, "old"}
    listing_df = folders.list_folder(spark, folder)
    assert dict(folders.read_files(listing_df, folder).collect()) == files
    assert len(listing_df.inputFiles()) == (3 if as_object_store else 1)


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("../outside.pdf", b"x")], ["file_name", "content"]
    )
    with pytest.raises(Exception, match="leads out of the folder"):
        folders.write_files(files_df, str(tmp_path / "inside"))
    assert not (tmp_path / "outside.pdf").exists()


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.new_scratch_path(
        spark, "test"
    )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(cluster_session)


def test_scratch_context_removes_only_its_own_intermediate_tables(spark):
    def get_table_dir(rows: DataFrame) -> Path:
        return Path(rows.inputFiles()[0].removeprefix("file://")).parent

    existing_df = scratch.materialise(spark.range(3))
    with scratch.keeping_last_table(spark):
        with scratch.keeping_last_table(spark):
            inner_df = scratch.materialise(existing_df)
        final_df = scratch.materialise(inner_df)
    assert [get_table_dir(df).exists() for df in (existing_df, inner_df, final_df)] == [
        True,
        False,
        True,
    ]
