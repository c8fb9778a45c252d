"""Reading corpus tables, written intermediate tables, and joins that survive very common keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.session import work_path

# A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"
# Groups above this share of all rows are hot; fewer than 1 / HOT_SHARE of them can exist.
HOT_SHARE = 0.001


def table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a Parquet table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").select(*columns)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared work folder and read it back.

    Later steps then start from files that survive the loss of executors,
    and costly columns are computed once.
    """
    spark = df.sparkSession
    path = work_path(spark, "llm", name, unique=True)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def crc_fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key's text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, spread: str) -> DataFrame:
    """Left-join one row per group onto the rows of the groups, however uneven the groups are.

    ``groups`` has the columns ``key`` and ``size`` (its row count) besides the
    values to attach, and should be a written table, since it is read three
    times. Groups with more than ``HOT_SHARE`` of all rows number fewer than
    ``1 / HOT_SHARE``; only those are broadcast, and their rows are spread over
    the other join's partitions by ``spread``, a column with many values.
    Null keys match nothing.
    """
    values = [c for c in groups.columns if c != key]
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = groups.where(F.col(size) > total * HOT_SHARE)
    cold = groups.where(F.col(size) <= total * HOT_SHARE)
    # Always 0, yet no literal: Spark drops a constant from the join's keys, and the hot rows would stay together.
    zero = (F.col(size) > total * HOT_SHARE).cast("long")
    hot = hot.select(F.col(key).alias("_hot_key"), F.struct(*values).alias("_hot"))
    cold = cold.select(F.col(key).alias("_cold_key"), zero.alias("_cold_part"), F.struct(*values).alias("_cold"))
    part = F.when(F.col("_hot").isNull() & F.col(key).isNotNull(), 0).otherwise(
        1 + F.pmod(F.xxhash64(spread), F.lit(1 << 16)))
    joined = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left").withColumn("_part", part)
    joined = joined.join(cold, (F.col(key) == F.col("_cold_key")) & (F.col("_part") == F.col("_cold_part")), "left")
    found = F.coalesce("_hot", "_cold")
    return joined.select(*[F.col(c) for c in rows.columns], *[found[v].alias(v) for v in values])
