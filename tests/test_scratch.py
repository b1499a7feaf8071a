"""Tests that intermediate results are written to a directory shared by all executors."""

from types import SimpleNamespace

import pytest

from spendlake.sources import scratch


def mock_cluster_session(conf):
    """Return a mock Spark session on YARN, since the tests cannot start a real cluster."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None, chosen=[])
    context.setCheckpointDir = context.chosen.append
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({scratch.CHECKPOINT_SETTING: "hdfs:///shared"})
    assert scratch.make_scratch_path(session, "trial").startswith("hdfs:///shared/")
    assert session.sparkContext.chosen == ["hdfs:///shared"]


def test_cluster_without_checkpoint_dir_raises_instead_of_using_local_dir():
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_folder(mock_cluster_session({}))


def test_materialize_to_parquet_writes_to_shared_dir(spark):
    materialized_df = scratch.materialize_to_parquet(spark.range(3), "trial")
    assert materialized_df.count() == 3
    assert all(
        scratch.get_shared_folder(spark).removeprefix("file:") in f
        for f in materialized_df.inputFiles()
    )
