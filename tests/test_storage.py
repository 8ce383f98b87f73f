from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from broadsheet import workspace
from broadsheet.filesystem import drafted
from broadsheet.operators.keyed import latest_per_key
from broadsheet.sources import versions
from broadsheet.sources.formats import CSV
from broadsheet.sources.versions import AppendTable, KeyedTable
from tests.support import assert_same_rows, frame, rows

SCHEMA = "key string, value bigint"


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope(spark):
        inner_file = Path(
            urlparse(workspace.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert inner_file.is_relative_to(urlparse(workspace.shared_folder(spark)).path)
    assert not inner_file.exists()
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_second_concurrent_commit_fails(spark, tmp_path):
    path = str(tmp_path / "output")
    with pytest.raises(FileExistsError), drafted(spark, path) as outer_staging_path:
        spark.range(5).write.parquet(outer_staging_path)
        with drafted(spark, path) as inner_staging_path:
            spark.range(1).write.parquet(inner_staging_path)
    assert spark.read.parquet(path).count() == 1


def test_appends_are_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA)
    with pytest.raises(InterruptedError), table.publish(0) as staging_path:
        frame(spark, SCHEMA, [("lost", 0)]).write.parquet(staging_path)
        raise InterruptedError
    assert rows(table.read()) == []
    for version in (0, 0, 1):
        table.append(frame(spark, SCHEMA, [("a", version)]), version)
    assert_same_rows(table.read(), [("a", 0), ("a", 1)])


def test_keyed_table_preserves_upserts_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "SNAPSHOT_INTERVAL", 3)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    expected = {}
    for version, keys in enumerate(
        ["ab", "bc", "c", "d", "", "ae", "a", "", "f", "b", "a"]
    ):
        changes = dict.fromkeys(keys, version)
        table.upsert(frame(spark, SCHEMA, changes.items()), version)
        expected |= changes
        assert_same_rows(table.read(), expected.items())
    assert [
        spark.read.parquet(f"{tmp_path}/version={version}").count()
        for version in (2, 3, 6, 9)
    ] == [1, 3, 2, 6]


def test_key_lookup_prunes_partitions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], part=F.left("key", F.lit(1))
    )
    table.upsert(frame(spark, SCHEMA, [("a1", 1), ("a2", 2), ("b1", 3)]), 0)
    # Corrupt this partition so that the test fails if it is read.
    next(tmp_path.glob("version=0/part=b/*.parquet")).write_text("damaged")
    table.merge(
        frame(spark, SCHEMA, [("a1", 10)]),
        1,
        lambda df: df.groupBy("key").agg(F.expr("sum(value) value")),
    )
    assert_same_rows(
        table.read(matching=frame(spark, "key string", [("a1",), ("a2",)])),
        [("a1", 11), ("a2", 2)],
    )


def test_partitioned_table_handles_empty_versions_and_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "SNAPSHOT_INTERVAL", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], CSV, F.upper("key"))
    expected = {}
    for version, keys in enumerate(["", "ab", "b", "", "c"]):
        changes = dict.fromkeys(keys, version)
        table.merge(
            frame(spark, SCHEMA, changes.items()),
            version,
            lambda df: latest_per_key(df, ["key"], "value"),
        )
        expected |= changes
        assert_same_rows(table.read(), expected.items())
