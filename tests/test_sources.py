"""Tests for topics, user files, versioned tables and the shared storage directory."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clicktrail.plans.ingestion import EXPORTED_USERS_SQL
from clicktrail.sources import versioned
from clicktrail.sources.file_streams import stream_table, stream_folder
from clicktrail.sources.files import Folder, scratch_dir, get_shared_root, store
from clicktrail.sources.shop import Shop
from clicktrail.sources.topics import FolderTopic, KafkaTopic
from clicktrail.sources.user_files import read_users, restore_files
from clicktrail.sources.versioned import VersionedTable
from clicktrail.streaming.runner import drain_to_table
from tests.helpers import assert_matches_sql, get_data_files, create_df, rows


def texts(spark, *values: str):
    return create_df(spark, "value string", [(value,) for value in values])


def test_kafka_topic_passes_expected_connector_options():
    topic = KafkaTopic("clicks", "broker.example:9092", options={"minPartitions": "64"})
    common_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "minPartitions": "64",
    }
    spark, messages = MagicMock(), MagicMock()

    topic.subscribe(spark, "unused")
    spark.readStream.format.assert_called_with("kafka")
    spark.readStream.format().options.assert_called_with(
        subscribe="clicks", startingOffsets="latest", **common_options
    )

    topic.publisher(messages)
    messages.select.assert_called_with("value")
    messages.select().writeStream.format().options.assert_called_with(
        topic="clicks", **common_options
    )

    assert (
        topic.read(spark)
        is spark.read.format.return_value.options.return_value.load.return_value
    )
    spark.read.format.assert_called_with("kafka")
    spark.read.format().options.assert_called_with(subscribe="clicks", **common_options)

    topic.publish(messages)
    messages.select.assert_called_with("value")
    messages.select().write.format.assert_called_with("kafka")
    messages.select().write.format().options.assert_called_with(
        topic="clicks", **common_options
    )
    messages.select().write.format().options().save.assert_called_once_with()


def test_folder_topic_assigns_unique_partition_offset_pairs(spark, tmp_path):
    topic = FolderTopic("news", str(tmp_path / "news"))
    assert topic.read(spark).isEmpty()
    for _ in range(2):
        topic.publish(texts(spark, *["same"] * 20))
    messages = topic.read(spark)
    assert len(set(rows(messages, "partition", "offset"))) == 40
    assert set(rows(messages, "topic", "key", "value")) == {("news", None, b"same")}


def test_subscriber_starting_at_latest_resumes_from_initial_offset(spark, tmp_path):
    topic = FolderTopic("news", str(tmp_path / "news"), start="latest")

    def consume() -> list[tuple]:
        return rows(
            drain_to_table(
                topic.subscribe(spark, f"{tmp_path}/checkpoint"), "got", str(tmp_path)
            ),
            "value",
        )

    topic.publish(texts(spark, "before"))
    assert consume() == []
    topic.publish(texts(spark, "while down"))
    assert consume() == consume() == [(b"while down",)]


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_stream_folder_processes_each_file_once(spark, tmp_path, file_format):
    input_dir = str(tmp_path / "inbox")
    stream = stream_folder(spark, input_dir, "value STRING", file_format)
    for value in ("first", "second"):
        texts(spark, value).write.save(input_dir, file_format, "append")
        result = drain_to_table(stream, "landed", str(tmp_path))
    assert rows(result) == [("first",), ("second",)]


def test_stream_table_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path / "absent"), "value string")


def test_restore_files_splits_large_files_without_data_loss(
    spark, awkward_dir, tmp_path
):
    restore_files(
        Shop(spark, awkward_dir).user_lines(), str(tmp_path / "users"), lines_per_file=2
    )
    assert_matches_sql(
        read_users(spark, str(tmp_path / "users")), awkward_dir, EXPORTED_USERS_SQL
    )


def test_replace_partitions_preserves_other_partitions_and_old_versions(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), "part", "n int, part int")
    assert rows(table.read()) == []
    table.append(
        create_df(spark, "n int, part int", [(1, 1), (2, 2)]), {"loaded": "first"}
    )
    original_files = get_data_files(table.read().filter("part = 1"))

    table.replace_partitions([2], create_df(spark, "n int, part int", [(3, 2), (4, 3)]))
    assert rows(table.read()) == [(1, 1), (3, 2), (4, 3)]
    assert get_data_files(table.read().filter("part = 1")) == original_files
    assert rows(table.read(version=1)) == [(1, 1), (2, 2)]
    assert table.notes() == {"loaded": "first"}
    assert [Path(folder).name for folder in table.unused_folders()] == ["part=2"]


def test_failed_write_or_schema_mismatch_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.overwrite(spark.range(2))
    with pytest.raises(PySparkException, match="planned failure"):
        table.overwrite(
            spark.range(100).select(
                F.expr("if(id = 99, raise_error('planned failure'), id) AS id")
            )
        )
    with pytest.raises(ValueError, match="don't fit"):
        table.append(texts(spark, "other columns"))
    assert (rows(table.read()), table.version(), table.unused_folders()) == (
        [(0,), (1,)],
        1,
        [],
    )


def test_writer_deletes_only_its_own_superseded_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "GRACE_VERSIONS", 0)
    VersionedTable(spark, str(tmp_path)).overwrite(texts(spark, "earlier run"))
    table = VersionedTable(spark, str(tmp_path))
    for value in ("replaced", "current"):
        table.overwrite(texts(spark, value))
    assert len(table.unused_folders()) == 1
    assert len(list(tmp_path.glob("_manifests/version-*"))) == 2
    assert (rows(table.read(version=1)), rows(table.read())) == (
        [("earlier run",)],
        [("current",)],
    )


def test_write_note_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_note("note", "først")
    with pytest.raises(FileExistsError):
        folder.write_note("note", "second")
    assert folder.read_note("note") == "først"


def test_scratch_dir_is_under_shared_root_and_removed_on_exit(spark):
    with scratch_dir(spark, "trial") as path:
        assert rows(store(spark.range(1), path)) == [(0,)]
        assert Path(path).parent == Path(get_shared_root(spark).path)
    assert not Folder(spark, path).exists()
    assert get_shared_root(spark).exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_spark = MagicMock()
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_spark)
