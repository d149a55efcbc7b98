"""Session helpers: the shared work folder and spreading single-split inputs."""

from __future__ import annotations

from market_pulse.session import checkpoint_root, new_work_dir
from market_pulse.sources.tables import spread


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    first, second = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert first.startswith(root) and second.startswith(root) and first != second


def test_spread_only_touches_small_split_counts(spark):
    parallelism = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == parallelism
    many = spark.range(1000).repartition(parallelism * 2)
    assert spread(many) is many
    assert sorted(r[0] for r in spread(one).collect()) == list(range(100))


class _Context:
    # A stand-in for a SparkContext without a checkpoint folder.
    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Conf:
    def get(self, key, default=None):
        return default


class _Session:
    def __init__(self, master):
        self.sparkContext, self.conf = _Context(master), _Conf()


def test_unset_checkpoint_folder():
    import pytest

    local = _Session("local[2]")
    folder = checkpoint_root(local)
    assert folder and local.sparkContext.folder == folder
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))
