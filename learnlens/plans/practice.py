"""Practice-log jobs: per-test action counts, setting modes, verdicts and matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlens.operators import actions as A
from learnlens.sources.tables import Tables


def action_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.action_onehot(Tables(spark, data_dir).action_logs)


def first_setting_per_problem(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.first_setting_per_problem(Tables(spark, data_dir).action_logs)


def action_counts_per_test(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.action_counts_per_test(t.training_unit_test_scores, t.evaluation_unit_test_scores,
                                    t.assignment_relationships, t.action_logs)


def setting_modes_per_test(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.setting_modes_per_test(t.training_unit_test_scores, t.evaluation_unit_test_scores,
                                    t.assignment_relationships, t.action_logs)


def action_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.action_features(t.training_unit_test_scores, t.evaluation_unit_test_scores,
                             t.assignment_relationships, t.action_logs)


def in_unit_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.in_unit_verdict(Tables(spark, data_dir).action_logs)


def matched_verdict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.matched_verdict_pairs(t.unit_test_scores, t.assignment_relationships, t.action_logs)
