"""The work folder of sessions started without spark.checkpoint.dir."""

import os

import pytest

from learnlens import session as S


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, app_id):
        self.master, self.applicationId, self.dirs = master, app_id, []

    def getConf(self):
        return _Conf({})

    def setCheckpointDir(self, path):
        self.dirs.append(path)


class _Session:
    def __init__(self, master, app_id, values=None):
        self.conf = _Conf(values or {})
        self.sparkContext = _Context(master, app_id)


def test_configured_folder_is_used():
    s = _Session("local[2]", "app-configured", {"spark.checkpoint.dir": "/shared/ckpt"})
    assert S.checkpoint_root(s) == "/shared/ckpt"
    assert s.sparkContext.dirs == [os.path.join("/shared/ckpt", "rdd")]


def test_local_session_without_setting_keeps_one_private_folder():
    s = _Session("local[2]", "app-unset-local")
    first = S.checkpoint_root(s)
    assert os.path.isdir(first)
    assert S.checkpoint_root(s) == first
    assert S.work_path(s, "x").startswith(first)


def test_cluster_session_without_setting_is_an_error():
    with pytest.raises(RuntimeError):
        S.checkpoint_root(_Session("yarn", "app-unset-cluster"))


def test_large_tables_get_more_tasks_not_larger_ones(spark, tmp_path):
    names = ("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.files.maxPartitionBytes",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before = {n: spark.conf.get(n, None) for n in names}
    path = str(tmp_path / "t")
    spark.range(50_000).write.parquet(path)
    size = sum(length for _, length, _ in S.file_marks(spark, path))
    try:
        S.fit_tasks(spark, path)
        assert {n: spark.conf.get(n, None) for n in names} == before
        S.fit_tasks(spark, path, shuffled=size // 500, piece=size // 10)
        assert int(spark.conf.get(names[0])) >= 500
        assert [int(spark.conf.get(n)) for n in names[1:]] == [size // 10] * 2
        assert spark.read.parquet(path).groupBy("id").count().count() == 50_000
        S.fit_tasks(spark, path, shuffled=size, piece=size // 2)
        assert int(spark.conf.get(names[0])) >= 500
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_tasks_follow_rows_where_files_pack_well(spark, tmp_path):
    names = ("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.files.maxPartitionBytes",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes")
    before = {n: spark.conf.get(n, None) for n in names}
    path = str(tmp_path / "t")
    spark.range(100_000).selectExpr("'same' AS v").write.parquet(path)
    size = sum(length for _, length, _ in S.file_marks(spark, path))
    try:
        S.fit_tasks(spark, path, shuffled=16_000, piece=160_000, rows=100_000)
        assert int(spark.conf.get(names[0])) >= 100
        piece = int(spark.conf.get(names[1]))
        # 160,000 bytes are meant for 10,000 rows, a tenth of the table.
        assert 0 < piece <= size // 10 and int(spark.conf.get(names[2])) == piece
        assert int(spark.conf.get(names[3])) == 4 * piece
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
