"""Joins with very uneven groups."""

from __future__ import annotations

from pyspark.sql import functions as F

from learnlens.llm.tables import join_groups, written


def test_hot_group_is_spread_over_tasks(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id")).alias("k"))
    rows = rows.union(spark.createDataFrame([(-1, None)], "id long, k long"))
    groups = written(rows.groupBy("k").agg(F.count(F.lit(1)).alias("n")), "group_sizes")
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    try:
        found = join_groups(rows, groups, "k", "n", "id").withColumn("task", F.spark_partition_id()).toPandas()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    sizes = {k: n for k, n in rows.groupBy("k").count().collect() if k is not None}
    assert len(found) == 20_001 and found["n"].isna().sum() == 1
    known = found.dropna()
    assert (known["n"] == known["k"].map(sizes)).all()
    assert found["task"].value_counts().max() < 2 * len(found) / int(spark.conf.get("spark.sql.shuffle.partitions"))
