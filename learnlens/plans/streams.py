"""Streaming jobs over the action log of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlens.session import work_path
from learnlens.sources.tables import table_format, table_path
from learnlens.streaming import progress as P


def _log(spark: SparkSession, data_dir: str) -> str:
    return table_path(data_dir, "action_logs", table_format(spark, data_dir, "action_logs"))


def assignment_progress_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    state = work_path(spark, "assignment_progress_stream", unique=True)
    return P.assignment_progress_stream(spark, _log(spark, data_dir), state)


def hourly_action_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    state = work_path(spark, "hourly_action_counts_stream", unique=True)
    return P.hourly_action_counts_stream(spark, _log(spark, data_dir), state)
