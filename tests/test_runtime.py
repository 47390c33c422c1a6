"""Tests for scratch and checkpoint directories and task sizing."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from scorelake import runtime
from scorelake.errors import ScorelakeError


def make_session_without_shared_dir(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_scratch_and_checkpoints_use_configured_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert runtime.create_scratch_dir(spark, "test").startswith(f"file:{shared_dir}/")
    existing_checkpoints = set(shared_dir.rglob("rdd-*"))
    materialized_df = runtime.materialize(spark.range(3))
    assert (
        set(shared_dir.rglob("rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ScorelakeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_session_without_shared_dir(master))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_session_without_shared_dir("local[2]")
    shared_dir = runtime.get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)
    assert Path(shared_dir).parent == tmp_path


def test_task_count_scales_with_input_size(spark):
    n_cores = spark.sparkContext.defaultParallelism
    task_counts = [
        runtime.task_count(spark, n, least=10, most=1_000)
        for n in (0, 20 * n_cores, 10**9)
    ]
    assert task_counts == [1, n_cores, 10**6]
