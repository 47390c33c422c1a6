"""Tests for DataFrame materialization and model broadcasting."""

import subprocess
import sys

from scorelake.llm.frames import BoundedBroadcast, materialize
from scorelake.llm.lattice import Vocabulary


def test_materialize_writes_to_session_checkpoint_dir(spark):
    df = materialize(spark.range(3), "test")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )
    assert df.count() == 3


def test_broadcast_model_unpickles_without_package_installed(spark):
    broadcast = BoundedBroadcast(spark, Vocabulary(["ab"]))
    script = "import pickle, sys; sys.modules['scorelake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=broadcast._pickled.value, check=True
    )
    assert len(broadcast.load()) == 257
