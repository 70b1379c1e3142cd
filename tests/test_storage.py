"""Intermediate tables need a folder that all executors see."""

from types import SimpleNamespace

import pytest

from eventlake.functions.storage import new_folder, shared_folder


def session(master, setting=None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={"spark.checkpoint.dir": setting}, sparkContext=context)


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(session("spark://host:7077"))
    assert shared_folder(session("yarn", "hdfs:///shared")) == "hdfs:///shared"


def test_each_folder_is_new():
    made = {new_folder(session("yarn", "hdfs:///shared/"), "rows") for _ in range(2)}
    assert len(made) == 2 and all(path.startswith("hdfs:///shared/rows-") for path in made)
