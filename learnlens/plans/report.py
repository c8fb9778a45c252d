"""Data-report jobs: each reads the activity tables from a folder and returns one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlens.operators import descriptive as D
from learnlens.operators import actions as A
from learnlens.sources.tables import Tables


def avg_score_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return D.avg_score_by_grade(t.unit_test_scores, t.problem_details)


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.score_distribution(Tables(spark, data_dir).unit_test_scores)


def problems_per_sequence_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.problems_per_sequence_mean(Tables(spark, data_dir).sequence_details)


def tested_problems_per_sequence_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return D.tested_problems_per_sequence_mean(t.unit_test_scores, t.sequence_details)


def problems_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.problems_per_type(Tables(spark, data_dir).problem_details)


def tutoring_availability_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.tutoring_availability_share(Tables(spark, data_dir).action_logs)


def grade_folder_score_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return D.grade_folder_score_mean(t.training_unit_test_scores, t.assignment_details,
                                     t.sequence_details)


def topic_score_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return D.topic_score_mean(t.training_unit_test_scores, t.assignment_details, t.sequence_details)


def topic_score_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return D.topic_score_top10(t.training_unit_test_scores, t.assignment_details, t.sequence_details)


def topic_score_bottom10(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return D.topic_score_bottom10(t.training_unit_test_scores, t.assignment_details,
                                  t.sequence_details)


def sequence_problem_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.sequence_problem_pairs(Tables(spark, data_dir).sequence_details)


def skill_code_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.skill_code_parts(Tables(spark, data_dir).problem_details)


def clean_skill_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.clean_skill_descriptions(Tables(spark, data_dir).problem_details)


def problem_text_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.problem_text_vectors(Tables(spark, data_dir).problem_details)


def multipart_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return D.multipart_frequency(t.training_unit_test_scores, t.evaluation_unit_test_scores,
                                 t.problem_details)


def unfinished_share(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return D.unfinished_share(t.assignment_relationships, t.assignment_details)


def assignment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return D.assignment_features(t.training_unit_test_scores, t.evaluation_unit_test_scores,
                                 t.assignment_relationships, t.assignment_details)


def video_problem_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.video_problems(Tables(spark, data_dir).action_logs)


def problem_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.problem_activity_counts(Tables(spark, data_dir).action_logs)


def approx_students_per_teacher(spark: SparkSession, data_dir: str) -> DataFrame:
    from learnlens.operators.approx import approx_students_per_teacher as run
    return run(Tables(spark, data_dir).assignment_details)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from learnlens.operators.approx import approx_duration_quantiles as run
    t = Tables(spark, data_dir)
    return run(t.assignment_details, t.sequence_details)


def activity_statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole data-statistics job: every report table written together.

    Each table goes to ``<work>/activity_statistics_report/<run>/<name>``;
    the returned index lists table names, row counts and paths.
    """
    from learnlens.session import work_path
    from pyspark.sql import functions as F
    base = work_path(spark, "activity_statistics_report", unique=True)
    jobs = {
        "score_distribution": score_distribution, "avg_score_by_grade": avg_score_by_grade,
        "problems_per_sequence_mean": problems_per_sequence_mean,
        "tested_problems_per_sequence_mean": tested_problems_per_sequence_mean,
        "problems_per_type": problems_per_type,
        "tutoring_availability_share": tutoring_availability_share,
        "grade_folder_score_mean": grade_folder_score_mean, "topic_score_mean": topic_score_mean,
        "topic_score_top10": topic_score_top10, "topic_score_bottom10": topic_score_bottom10,
    }
    index = None
    for name, job in jobs.items():
        path = f"{base}/{name}"
        job(spark, data_dir).write.parquet(path)
        row = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(path).alias("path"))
        index = row if index is None else index.unionByName(row)
    return index
