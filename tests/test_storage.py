"""Tests for stored tables, file publishing and the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from shelfcast.sources import stored_table
from shelfcast.sources.small_tables import create_local_dataframe
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.workspace import materialize, get_shared_folder


def pairs(spark, **values):
    return create_local_dataframe(spark, values.items(), "name string, value int")


def test_replace_preserves_snapshot_for_existing_readers(spark, location):
    table = StoredTable(location)
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    snapshot_df = table.replace(pairs(spark, a=1))
    table.replace(pairs(spark, b=2))
    assert table.read().collect() == [("b", 2)]
    assert snapshot_df.collect() == [("a", 1)]


def test_failed_write_leaves_table_unchanged(spark, location):
    table = StoredTable(location)
    table.replace(pairs(spark, a=1))
    failing_df = spark.range(4).selectExpr(
        "string(id) AS name", "int(1 DIV (id - 3)) AS value"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert table.read().collect() == [("a", 1)]


def test_versioned_append_is_idempotent(spark, location):
    table = StoredTable(location)
    for batch_id in (0, 0, 1, 1):
        table.add(pairs(spark, a=batch_id), version=batch_id)
    assert sorted(table.read().collect()) == [("a", 0), ("a", 1)]
    assert table.read(after=0).collect() == [("a", 1)]


def test_compaction_keeps_latest_upsert_per_key(spark, location, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_PENDING_UPSERTS", 8)
    table = StoredTable(location, ["name"])
    expected = {"kept": -1}
    table.replace(pairs(spark, **expected))
    for i in range(stored_table.MAX_PENDING_UPSERTS + 3):
        updates = {"always": i, f"key{i % 3}": i}
        table.add(pairs(spark, **updates))
        expected |= updates
    assert sorted(table.read().collect()) == sorted(expected.items())
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_publish_never_overwrites_and_cleans_up_on_failure(location):
    def failing_write(staging_dir):
        (staging_dir / "part").write_text("half")
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        (location / "result").publish(failing_write)
    assert list(Path(location.path).iterdir()) == []

    (location / "note").write_text("crème")
    with pytest.raises(FileExistsError):
        (location / "note").write_text("other")
    assert (location / "note").read_text() == "crème"


def test_materialize_writes_to_shared_folder(spark):
    folder = spark.conf.get("spark.checkpoint.dir")
    assert all(folder in file for file in materialize(spark.range(3)).inputFiles())


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
