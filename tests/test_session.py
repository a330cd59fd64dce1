"""Checkpoint folder rules: use the configured one; refuse a machine-local fallback on a cluster."""

from __future__ import annotations

import pytest

from ballotmap.session import checkpoint_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, current=None):
        self.master = master
        self.current = current
        self.set_to = None

    def getCheckpointDir(self):
        return self.current or self.set_to

    def setCheckpointDir(self, path):
        self.set_to = path


class _Session:
    # A stand-in for a session, holding only what checkpoint_root reads.
    def __init__(self, master, conf=None, current=None):
        self.sparkContext = _Context(master, current)
        self.conf = _Conf(conf or {})


def test_configured_folder_is_used():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ckpt"})
    assert checkpoint_root(session) == "hdfs:///shared/ckpt"


def test_existing_folder_wins():
    assert checkpoint_root(_Session("yarn", current="s3a://bucket/ckpt")) == "s3a://bucket/ckpt"


def test_cluster_without_setting_is_refused():
    with pytest.raises(ValueError, match="shared storage"):
        checkpoint_root(_Session("yarn"))


def test_local_master_gets_a_temporary_folder():
    assert checkpoint_root(_Session("local[2]")).startswith("/")
