"""Test the shared folder, snapshots and streaming sink tables."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cellsieve import workspace
from cellsieve.sources import snapshots
from cellsieve.streaming.tables import UpsertTable, merge_by
from tests.comparing import assert_same_rows


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_folder = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    assert all(
        shared_folder in path
        for path in workspace.stage_to_parquet(spark.range(5)).inputFiles()
    )
    assert workspace.materialize(spark.range(5)).count() == 5
    assert shared_folder in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.configure_shared_folder(
            SimpleNamespace(sparkContext=context, conf={})
        )


def test_local_mode_defaults_shared_folder_to_warehouse_dir(monkeypatch):
    monkeypatch.delenv(workspace.SHARED_FOLDER_ENV_VAR, raising=False)
    context = SimpleNamespace(
        master="local", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/house"}
    )
    assert workspace.configure_shared_folder(session) == "file:/house/cellsieve-shared"


def test_interrupted_snapshot_write_is_not_committed(spark, tmp_path):
    table_path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        snapshots.read_latest(spark, table_path)
    snapshots.publish_snapshot(spark.range(1), table_path)
    with pytest.raises(InterruptedError), snapshots.new_snapshot(
        spark, table_path
    ) as snapshot_dir:
        spark.range(2).write.parquet(snapshot_dir)
        raise InterruptedError
    assert snapshots.read_latest(spark, table_path).count() == 1
    snapshots.publish_snapshot(spark.range(3), table_path)
    assert snapshots.read_latest(spark, table_path).count() == 3
    assert len(list(snapshots.iter_snapshots(spark, table_path))) == 2


def test_upsert_table_is_idempotent_on_replay_and_compacts_batches(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id bigint, n bigint", merge_by(["id"], F.sum)
    )
    assert table.read().count() == 0
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5, 6):
        table.add(spark.range(batch_id + 1).selectExpr("id", "1L AS n"), batch_id)
        assert_same_rows(
            table.read(), [(i, batch_id + 1 - i) for i in range(batch_id + 1)]
        )
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 3
