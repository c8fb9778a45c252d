"""Declared schemas of the activity tables and a loader.

Tables are read with the declared schema so a wrong column type fails at
read time instead of surfacing as nulls deep inside a job, and so that
Parquet column pruning and filter pushdown work from the first scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from learnlens.session import fit_tasks, path_exists

S, D, I, L, TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "action_logs": _schema(
        ("assignment_log_id", S), ("timestamp", TS), ("problem_id", S), ("max_attempts", D),
        ("available_core_tutoring", S), ("score_viewable", D), ("continuous_score_viewable", D),
        ("action", S), ("hint_id", S), ("explanation_id", S)),
    "assignment_details": _schema(
        ("assignment_log_id", S), ("teacher_id", S), ("class_id", S), ("student_id", S),
        ("sequence_id", S), ("assignment_release_date", TS), ("assignment_due_date", TS),
        ("assignment_start_time", TS), ("assignment_end_time", TS)),
    "assignment_relationships": _schema(
        ("unit_test_assignment_log_id", S), ("in_unit_assignment_log_id", S)),
    "unit_test_scores": _schema(("assignment_log_id", S), ("problem_id", S), ("score", I)),
    "training_unit_test_scores": _schema(("assignment_log_id", S), ("problem_id", S), ("score", I)),
    "evaluation_unit_test_scores": _schema(
        ("id", L), ("assignment_log_id", S), ("problem_id", S), ("score", I)),
    "problem_details": _schema(
        ("problem_id", S), ("problem_multipart_id", S), ("problem_multipart_position", S),
        ("problem_type", S), ("problem_skill_code", S), ("problem_skill_description", S),
        ("problem_contains_image", I), ("problem_contains_equation", I),
        ("problem_contains_video", I), ("problem_text_bert_pca", S)),
    "sequence_details": _schema(
        ("sequence_id", S), ("sequence_folder_path_level_1", S), ("sequence_folder_path_level_2", S),
        ("sequence_folder_path_level_3", S), ("sequence_folder_path_level_4", S),
        ("sequence_problem_ids", S)),
}

ACTIVITY_TABLES = tuple(SCHEMAS)

# Tables that do not grow with the activity volume.
DIMENSIONS = ("problem_details", "sequence_details")


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of one table inside a data folder (``<dir>/<name>.<fmt>``)."""
    return os.path.join(base_dir, f"{name}.{fmt}")


def table_format(spark: SparkSession, base_dir: str, name: str) -> str:
    """``parquet`` when ``<name>.parquet`` exists in the folder, else ``csv`` if ``<name>.csv`` does."""
    if path_exists(spark, table_path(base_dir, name, "parquet")):
        return "parquet"
    if path_exists(spark, table_path(base_dir, name, "csv")):
        return "csv"
    raise FileNotFoundError(f"no {name}.parquet or {name}.csv in {base_dir}")


def load(spark: SparkSession, base_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read one activity table with its declared schema.

    Parquet is read directly; CSV (header line, ISO timestamps, empty field =
    NULL) is read with the same schema, so both give identical frames.
    """
    fmt = fmt or table_format(spark, base_dir, name)
    path = table_path(base_dir, name, fmt)
    # Parquet files know their number of rows, so counting reads no column.
    fit_tasks(spark, path, rows=spark.read.schema(SCHEMAS[name]).parquet(path).count() if fmt == "parquet" else None)
    if fmt == "csv":
        # Blanks inside values are data (odd action spellings), so nothing is trimmed.
        reader = (spark.read.schema(SCHEMAS[name]).option("header", True).option("mode", "FAILFAST")
                  .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False))
        if name in DIMENSIONS:
            # Free-text fields may hold quoted line breaks. Only the small
            # dimension files are read whole; large tables stay splittable.
            reader = reader.option("multiLine", True)
        return reader.csv(path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """Lazy accessor: ``Tables(spark, dir).action_logs`` reads on first use."""

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load(self.spark, self.base_dir, name, self.fmt)
        return self._cache[name]
