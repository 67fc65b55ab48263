"""Where jobs keep their files."""

import pytest

from lakeflowkit.sources import storage


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, d, master):
        self.d, self.master = d, master

    def getCheckpointDir(self):
        return self.d


class _Session:
    """A stand-in with only the settings that are read."""

    def __init__(self, conf, context_dir=None, master="local[2]"):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(context_dir, master)


def test_checkpoint_setting_wins():
    s = _Session({"spark.checkpoint.dir": "hdfs:///shared/ckpt/",
                  "spark.sql.warehouse.dir": "hdfs:///warehouse"})
    assert storage.shared_dir(s) == "hdfs:///shared/ckpt"


def test_context_checkpoint_dir_next():
    s = _Session({"spark.sql.warehouse.dir": "hdfs:///warehouse"}, "hdfs:///ctx/abc")
    assert storage.shared_dir(s) == "hdfs:///ctx/abc"


def test_warehouse_when_nothing_is_set():
    s = _Session({"spark.sql.warehouse.dir": "s3a://bucket/warehouse/"})
    assert storage.shared_dir(s) == "s3a://bucket/warehouse/_checkpoints"
    with pytest.raises(ValueError):
        storage.shared_dir(_Session({}, master="yarn"))


def test_arrow_uris():
    assert storage.arrow_uri("file:/tmp/x") == "file:///tmp/x"
    assert storage.arrow_uri("/tmp/x") == "file:///tmp/x"
    assert storage.arrow_uri("s3://b/k") == "s3://b/k"


def test_a_folder_moves_only_to_a_free_place(spark, scratch):
    for name in ("a", "b"):
        storage.touch(spark, f"{scratch}/{name}/{name}")
    assert storage.move_new(spark, f"{scratch}/a", f"{scratch}/there/x")
    assert not storage.move_new(spark, f"{scratch}/b", f"{scratch}/there/x")
    assert storage.list_names(spark, f"{scratch}/there/x") == ["a"]
    assert storage.list_names(spark, f"{scratch}/b") == ["b"]
