"""Tutoring-analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlens.operators import tutoring as TU
from learnlens.sources.tables import Tables


def _inputs(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    return t.unit_test_scores, t.assignment_relationships, t.action_logs, t.problem_details


def tutoring_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return TU.tutoring_rates(*_inputs(spark, data_dir))


def tutoring_effect(spark: SparkSession, data_dir: str, upper: float = 0.7,
                    lower: float = 0.3) -> DataFrame:
    """The whole tutoring analysis: arms and t-tests for all eight rates, per grade and total."""
    return TU.tutoring_effect(*_inputs(spark, data_dir), upper=upper, lower=lower)


def correct_rate_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return TU.correct_rate_t_test(*_inputs(spark, data_dir))


def tutoring_report_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return TU.tutoring_report_wide(TU.tutoring_effect(*_inputs(spark, data_dir)))


def low_video_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return TU.low_video_by_grade(*_inputs(spark, data_dir))
