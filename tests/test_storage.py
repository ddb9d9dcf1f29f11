"""Tests for table storage, folder-backed topics and temporary workspaces."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, timestamp_seconds, when

from climalert.settings import SettingsError
from climalert.sources import files
from climalert.sources.folders import FolderTopics
from climalert.sources.tables import (
    Batch,
    ChangelogTable,
    AppendOnlyTable,
    PartitionedTable,
)
from tests.support.building import create_df
from tests.support.comparing import collect_sorted_rows

SCHEMA = "part string, name string, amount int"
MESSAGE_SCHEMA = "topic string, msg_key string, msg_value string"


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


@pytest.fixture
def table(tmp_path):
    return PartitionedTable("amounts", SCHEMA, ("part",), never_null="name").under(
        str(tmp_path)
    )


def test_table_is_empty_until_rows_are_written(spark, table):
    assert table.read(spark).columns == ["part", "name", "amount"]
    assert table.read(spark).isEmpty()
    table.replace_partitions(create_df(spark, [], SCHEMA))
    assert table.read(spark).isEmpty()


def test_upsert_rewrites_only_affected_partitions(spark, table):
    def keep_max_amount(df):
        return df.groupBy("part", "name").agg(F.max("amount").alias("amount"))

    table.upsert(
        create_df(spark, [("a", "x", 1), ("b", "y", 2), ("b", "z", 3)], SCHEMA),
        keep_max_amount,
    )
    original_files = list_data_files(Path(table.path) / "part=a")
    table.upsert(
        create_df(spark, [("b", "y", 5), ("c", "w", 6)], SCHEMA), keep_max_amount
    )
    table.upsert(create_df(spark, [], SCHEMA), keep_max_amount)
    assert collect_sorted_rows(table.read(spark), "name", "amount") == [
        ("w", 6),
        ("x", 1),
        ("y", 5),
        ("z", 3),
    ]
    assert list_data_files(Path(table.path) / "part=a") == original_files


def test_upsert_interrupted_during_partition_swap_loses_no_rows(spark, table, tmp_path):
    def keep_max_amount(df):
        return df.groupBy("part", "name").agg(F.max("amount").alias("amount"))

    table.upsert(
        create_df(spark, [("a", "x", 1), ("b", "y", 2)], SCHEMA), keep_max_amount
    )
    updates_df = create_df(spark, [("b", "z", 3)], SCHEMA)
    table.upsert(updates_df, keep_max_amount)
    # Simulate a crash between removing the old partition and moving the new one into place.
    (Path(table.path) / "part=b").rename(tmp_path / "never-swapped-in")
    expected = [("a", "x", 1), ("b", "y", 2), ("b", "z", 3)]
    assert collect_sorted_rows(table.read(spark)) == expected
    table.upsert(updates_df, keep_max_amount)
    assert collect_sorted_rows(table.read(spark)) == expected and list_data_files(
        Path(table.path) / "part=b"
    )


def test_replace_where_clears_matching_partitions_without_new_rows(spark, table):
    table.replace_partitions(
        create_df(spark, [("a", "x", 1), ("b", "y", 2), ("c", "z", 3)], SCHEMA)
    )
    table.replace_where(
        create_df(spark, [("b", "new", None)], SCHEMA), col("part") != "c"
    )
    assert collect_sorted_rows(table.read(spark)) == [("b", "new", None), ("c", "z", 3)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace_partitions(create_df(spark, [("a", "x", 1)], SCHEMA))
    amount = when(col("id") == 99, raise_error("made to fail")).otherwise(2)
    columns = {"part": lit("a"), "name": lit("y"), "amount": amount}
    failing_df = spark.range(100).withColumns(columns)
    with pytest.raises(Exception, match="made to fail"):
        table.replace_partitions(failing_df)
    assert collect_sorted_rows(table.read(spark)) == [("a", "x", 1)]


def test_append_only_table_is_idempotent_on_batch_replay(spark, tmp_path):
    append_table = AppendOnlyTable("amounts", SCHEMA).under(str(tmp_path))
    for batch in (Batch("one", 0), Batch("one", 1), Batch("one", 1), Batch("two", 0)):
        append_table.append(create_df(spark, [("a", "x", 1)], SCHEMA), batch)
    assert collect_sorted_rows(append_table.read(spark), "writer", "batch") == [
        ("one", 0),
        ("one", 1),
        ("two", 0),
    ]


def test_changelog_returns_latest_version_including_nulls(spark, tmp_path):
    changelog = ChangelogTable("amounts", SCHEMA, key=("name",)).under(str(tmp_path))
    changelog.append(
        create_df(spark, [("a", "x", 1), ("a", None, 2)], SCHEMA), Batch("one", 0)
    )
    changelog.append(create_df(spark, [("b", "x", None)], SCHEMA), Batch("one", 1))
    assert collect_sorted_rows(changelog.read(spark)) == [
        ("a", None, 2),
        ("b", "x", None),
    ]


def test_changelog_compacts_and_tolerates_clock_rollback(spark, tmp_path, monkeypatch):
    changelog = ChangelogTable(
        "amounts", SCHEMA, key=("name",), writes_per_era=2
    ).under(str(tmp_path))
    replayed = ("a", 0, "y")
    writes = [
        ("z", 0, "x"),
        ("z", 1, "y"),
        replayed,
        replayed,
        ("a", 1, "w"),
        ("z", 2, "w"),
    ]
    for amount, (writer, batch_id, name) in enumerate(writes):
        monkeypatch.setattr(
            F, "current_timestamp", lambda: timestamp_seconds(lit(-amount))
        )
        changelog.append(
            create_df(spark, [("a", name, amount)], SCHEMA), Batch(writer, batch_id)
        )
    latest_df = changelog.read(spark)
    assert collect_sorted_rows(latest_df, "name", "amount") == [
        ("w", 5),
        ("x", 0),
        ("y", 3),
    ]
    assert all("era=2/" in file for file in latest_df.inputFiles())


def test_changelog_read_before_returns_same_state_on_replay(spark, tmp_path):
    changelog = ChangelogTable(
        "amounts", SCHEMA, key=("name",), writes_per_era=2
    ).under(str(tmp_path))
    expected = {}
    for batch_id, name in enumerate("xyxy"):
        batch = Batch("one", batch_id)
        initial_rows = collect_sorted_rows(
            changelog.read_before(spark, batch), "name", "amount"
        )
        changelog.append(create_df(spark, [("a", name, batch_id)], SCHEMA), batch)
        replay_rows = collect_sorted_rows(
            changelog.read_before(spark, batch), "name", "amount"
        )
        assert initial_rows == replay_rows == sorted(expected.items())
        expected[name] = batch_id


def test_folder_topics_never_overwrite_published_files(spark, tmp_path):
    topics = FolderTopics(str(tmp_path))
    topics.send(
        create_df(spark, [("a", "k", "first")], MESSAGE_SCHEMA), Batch("one", 0)
    )
    original_files = list_data_files(tmp_path)
    topics.send(
        create_df(spark, [("a", "k", "again"), ("b", None, "ü")], MESSAGE_SCHEMA),
        Batch("one", 0),
    )
    assert original_files < list_data_files(tmp_path)
    stored_rows = collect_sorted_rows(
        topics.read(spark, "a", "b"), "topic", "msg_key", "msg_value"
    )
    assert stored_rows == [("a", b"k", b"first"), ("b", None, "ü".encode())]


def test_folder_topics_assign_unique_partition_offset_pairs(spark, tmp_path):
    topics = FolderTopics(str(tmp_path))
    for batch in (Batch("one", 0), Batch("one", 1), Batch("two", 0)):
        topics.send(create_df(spark, [("a", None, "v")] * 20, MESSAGE_SCHEMA), batch)
    assert (
        len(
            set(
                collect_sorted_rows(
                    topics.read(spark, "a"), "msg_partition", "msg_offset"
                )
            )
        )
        == 60
    )


def test_materialize_writes_to_shared_folder(spark):
    df = files.materialize(spark.range(3))
    assert collect_sorted_rows(df) == [(0,), (1,), (2,)]
    shared_path = urlparse(files.get_shared_folder(spark)).path
    assert {
        urlparse(file).path.startswith(shared_path) for file in df.inputFiles()
    } == {True}


def test_shared_folder_is_read_from_session_config():
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=None
    )
    assert files.get_shared_folder(session) == "hdfs:///shared"


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://k8s.invalid", "local-cluster[2,1,1]"]
)
def test_cluster_never_falls_back_to_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match=files.SHARED_FOLDER_OPTION):
        files.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_workspace_deletes_only_its_own_tables(spark, tmp_path):
    with files.Workspace(spark) as workspace:
        stored_file, *_ = workspace.store(spark.range(3)).inputFiles()
        workspace.release_folder(str(tmp_path))
        assert files.exists(spark, stored_file)
    assert tmp_path.exists() and not files.exists(spark, stored_file)
