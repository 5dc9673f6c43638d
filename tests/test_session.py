"""Where jobs keep durable intermediate data."""

import pytest

from quarry.session import fresh_folder, work_root


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    """A stand-in exposing only what the helpers read."""

    def __init__(self, conf_value, master, checkpoint=None):
        self.conf = _Conf(conf_value)
        self.sparkContext = _Context(master, checkpoint)


def test_configured_folder_wins():
    s = _Session("hdfs:///shared/ckpt/", "yarn")
    assert work_root(s) == "hdfs:///shared/ckpt"
    assert fresh_folder(s, "job").startswith("hdfs:///shared/ckpt/quarry/job-")


def test_context_folder_is_used_when_conf_is_unset():
    assert work_root(_Session(None, "yarn", "hdfs:///ctx/abc")) == "hdfs:///ctx/abc"


def test_cluster_without_shared_folder_is_an_error():
    with pytest.raises(ValueError):
        work_root(_Session(None, "yarn"))


def test_local_session_gets_a_private_folder():
    s = _Session(None, "local[2]")
    folder = work_root(s)
    assert folder and s.sparkContext.checkpoint == folder
