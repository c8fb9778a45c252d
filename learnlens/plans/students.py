"""Student jobs: skill mastery, study sessions, ability beside problem difficulty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlens.operators import ability as A
from learnlens.operators import students as S
from learnlens.sources.tables import Tables


def student_skill_mastery(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return S.student_skill_mastery(t.action_logs, t.unit_test_scores, t.assignment_details, t.problem_details)


def study_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return S.study_sessions(t.action_logs, t.assignment_details)


def help_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.help_effectiveness(Tables(spark, data_dir).action_logs)


def class_homework_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return S.class_homework_report(t.assignment_details, t.action_logs)


def ability_difficulty_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.ability_difficulty_scale(t.unit_test_scores, t.assignment_details)
