"""Tests for materializing intermediate results in the session's shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ticketloom.sources import scratch
from ticketloom.sources.tables import overwrite_table


def make_mock_cluster_session(**conf: str) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_materialize_writes_under_checkpoint_root(spark):
    df = scratch.materialize(spark.range(5), "numbers")
    assert df.count() == 5
    assert all(
        f"{scratch.get_checkpoint_root(spark)}/numbers-" in path
        for path in df.inputFiles()
    )


def test_cluster_session_requires_checkpoint_dir():
    session = make_mock_cluster_session(
        **{scratch.CHECKPOINT_DIR_KEY: "hdfs:///shared/"}
    )
    assert scratch.get_checkpoint_root(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(make_mock_cluster_session())


def test_scratch_scope_deletes_only_directories_created_in_scope(spark):
    before_dir = Path(scratch.scratch_folder(spark, "before"))
    with scratch.scratch_scope():
        scoped_dir = Path(scratch.scratch_folder(spark, "inside"))
        assert scoped_dir.is_dir()
    after_dir = Path(scratch.scratch_folder(spark, "after"))
    assert (before_dir.exists(), scoped_dir.exists(), after_dir.exists()) == (
        True,
        False,
        True,
    )


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    scratch_df = scratch.materialize(spark.range(5), "spent")
    permanent_df = overwrite_table(spark.range(5), str(tmp_path / "given"))
    files = [
        Path(urlparse(df.inputFiles()[0]).path) for df in (scratch_df, permanent_df)
    ]
    scratch.release(scratch_df, permanent_df)
    assert [path.exists() for path in files] == [False, True]
