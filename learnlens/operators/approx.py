"""Approximate dashboard aggregates for very large assignment tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_students_per_teacher(assignments: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct students per teacher from one theta sketch each.

    A sketch keeps up to 2 ** ``log_entries`` hashes: counts below that are exact,
    larger ones within about one percent, in a single partially aggregated pass.
    """
    rows = assignments.where("teacher_id is not null").groupBy("teacher_id")
    sketch = F.theta_sketch_agg("student_id", log_entries)
    return rows.agg(F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("n_students"))


def approx_duration_quantiles(assignments: DataFrame, sequences: DataFrame,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of finished durations (seconds) per grade folder."""
    dur = (F.unix_micros("assignment_end_time") - F.unix_micros("assignment_start_time")) / 1e6
    rows = (assignments.where(F.col("assignment_end_time").isNotNull()
                              & F.col("assignment_start_time").isNotNull())
            .select("sequence_id", dur.alias("duration"))
            .join(sequences.select("sequence_id", "sequence_folder_path_level_2"), "sequence_id")
            .where(F.col("sequence_folder_path_level_2").isNotNull()))
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    return rows.groupBy("sequence_folder_path_level_2").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "sequence_folder_path_level_2", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
