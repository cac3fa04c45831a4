"""Where jobs put shared intermediate data."""

from __future__ import annotations

import pytest

from cupstats.session import shared_dir


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint_dir=None):
        self.master = master
        self.checkpoint_dir = checkpoint_dir

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path


class _Session:
    def __init__(self, master, conf):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(master)


def test_configured_folder_is_used_as_is():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/ckpt"})
    assert shared_dir(session) == "hdfs://nn/shared/ckpt"
    assert session.sparkContext.checkpoint_dir == "hdfs://nn/shared/ckpt"


def test_cluster_session_without_shared_folder_fails():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(_Session("spark://host:7077", {}))


def test_local_session_without_setting_gets_a_local_folder():
    session = _Session("local[4]", {})
    path = shared_dir(session)
    assert path.endswith("cupstats-checkpoints")
    assert session.conf.get("spark.checkpoint.dir") == path
