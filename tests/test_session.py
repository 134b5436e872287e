"""Tests for Spark session configuration and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest

from fadeout.session import get_broadcast_threshold, settings, get_shared_dir


def make_stub_session(master: str, conf: dict):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_shared_dir_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_shared_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_shared_dir_has_no_local_fallback_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn", {})[0])


@pytest.mark.parametrize(
    "text, size", [("-1", -1), ("100b", 100), ("10MB", 10 * 2**20), ("1g", 2**30)]
)
def test_broadcast_threshold_parses_size_units(spark, text, size):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": text}):
        assert get_broadcast_threshold(spark) == size


def test_settings_are_restored_after_exception(spark):
    keys = ("spark.sql.shuffle.partitions", "spark.sql.pivotMaxValues")
    original_values = [spark.conf.get(key) for key in keys]
    with pytest.raises(KeyError), settings(spark, dict.fromkeys(keys, "3")):
        raise KeyError
    assert [spark.conf.get(key) for key in keys] == original_values
