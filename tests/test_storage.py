"""Tests for versioned folders, persisted tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfcast.errors import InvalidParameterError
from shelfcast.sources.outputs import publish_table, get_published_path
from shelfcast.sources.scratch import (
    materialize,
    scratch_scope,
    get_shared_dir,
    create_small_df,
)
from shelfcast.sources.tables import AppendTable, KeyedTable
from shelfcast.sources.versions import VersionedFolder

SCHEMA = "key long, value string"


@pytest.fixture
def rows(spark):
    return lambda mapping: create_small_df(spark, mapping.items(), SCHEMA)


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_publish_preserves_previous_versions_and_unrelated_files(spark, rows, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    first_version_df = publish_table(rows({1: "old"}), tmp_path)
    publish_table(rows({2: "new"}), tmp_path)
    assert spark.read.parquet(get_published_path(spark, tmp_path)).collect() == [
        (2, "new")
    ]
    assert first_version_df.collect() == [(1, "old")]
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_uncommitted_version_is_not_published(spark, rows, tmp_path):
    with pytest.raises(KeyboardInterrupt), VersionedFolder(
        spark, tmp_path
    ).commit() as version:
        rows({1: "half done"}).write.parquet(version.path)
        raise KeyboardInterrupt
    with pytest.raises(FileNotFoundError):
        get_published_path(spark, tmp_path)


def test_append_is_idempotent_per_version(spark, rows, tmp_path):
    table = AppendTable(spark, tmp_path, SCHEMA)
    assert table.read().collect() == []
    for version, batch in [(0, {1: "a"}), (1, {2: "b"}), (1, {2: "b"})]:
        table.append(rows(batch), version)
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b")]
    assert table.read(0).collect() == [(1, "a")]
    assert table.appended_after(0).collect() == [(2, "b")]


@pytest.mark.parametrize("max_parts", [2, 50])
def test_upserts_and_deletes_with_and_without_compaction(
    spark, rows, tmp_path, max_parts
):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], max_parts=max_parts)
    table.replace(rows({1: "a", 2: "b", None: "c"}))
    for batch in (
        {2: "drop", None: "d", 7: "drop"},
        {3: "e", 1: None},
        {2: "back", 3: "drop"},
    ):
        table.upsert(rows(batch), delete_where=F.col("value") == "drop")
    assert dict(table.read().collect()) == {1: None, 2: "back", None: "d"}
    assert dict(table.read(2).collect()) == {1: "a", None: "d"}
    assert dict(table.lookup(rows({None: "", 3: ""})).collect()) == {None: "d"}
    assert {row.key for row in table.keys_upserted_after(2).collect()} == {1, 2, 3}


def test_append_compaction_limits_directories_read(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(AppendTable, "fan_in", 3)
    table = AppendTable(spark, tmp_path, SCHEMA)
    for key in range(20):
        table.append(rows({key: "a"}))
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 5
    assert sorted(row.key for row in table.read().collect()) == list(range(20))
    assert sorted(row.key for row in table.read(8).collect()) == list(range(8))
    assert sorted(row.key for row in table.appended_after(8).collect()) == list(
        range(8, 20)
    )


def test_compaction_rewrites_only_modified_partitions(spark, rows, tmp_path):
    table = KeyedTable(
        spark, tmp_path, SCHEMA, ["key"], F.floor(F.col("key") / 10), max_parts=2
    )
    table.replace(rows({1: "a", 11: "b", 12: "c", 21: "d"}))
    original_files = set(table.read().inputFiles())
    for batch in ({11: "e", 21: "drop"}, {31: "f"}):
        table.upsert(rows(batch), delete_where=F.col("value") == "drop")
    assert dict(table.read().collect()) == {1: "a", 11: "e", 12: "c", 31: "f"}
    assert not any("-part-" in file for file in table.read().inputFiles())
    unchanged_files = original_files & set(table.read().inputFiles())
    assert unchanged_files == set(table.lookup(rows({1: ""})).inputFiles()) != set()


def test_scratch_scope_deletes_only_its_own_tables(spark, rows):
    outer_df = materialize(rows({1: "a"}))
    with scratch_scope(spark):
        scratch_files = materialize(rows({2: "b"})).inputFiles()
        assert all(
            get_shared_dir(spark).removeprefix("file:") in file
            for file in scratch_files
        )
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in scratch_files
    )
    assert outer_df.collect() == [(1, "a")]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    assert (
        get_shared_dir(make_stub_session(master, {"spark.checkpoint.dir": "hdfs:///x"}))
        == "hdfs:///x"
    )
    with pytest.raises(InvalidParameterError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session(master, {}))
