"""Where jobs put staged tables: the session's shared checkpoint folder."""

import pytest

from tradelake.session import checkpoint_root, run_folder


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self):
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = "file:" + folder + "/abc"


class _Session:
    def __init__(self, values):
        self.conf = _Conf(values)
        self.sparkContext = _Context()


def test_configured_folder_is_used(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == configured.rstrip("/")
    assert run_folder(spark, "x").startswith(configured.rstrip("/") + "/tradelake-runs/x-")
    assert run_folder(spark, "x") != run_folder(spark, "x")


def test_local_session_without_setting_gets_a_private_folder():
    session = _Session({"spark.master": "local[2]"})
    root = checkpoint_root(session)
    assert root.startswith("file:/") and checkpoint_root(session) == root


def test_cluster_session_without_setting_fails():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session({"spark.master": "yarn"}))
