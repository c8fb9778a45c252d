"""Ingest jobs: validated copies of the raw tables, quarantine, deduplicated log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlens.session import work_path
from learnlens.sources import ingest as I
from learnlens.sources.tables import Tables


def ingest_activity_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the eight raw tables, keep valid rows, quarantine the rest, count both."""
    return I.ingest_activity_tables(spark, data_dir, work_path(spark, "ingest", unique=True))


def quarantine_action_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing action-log rows, written to a quarantine table and read back."""
    t = Tables(spark, data_dir)
    path = work_path(spark, "quarantine_action_rows", unique=True)
    I.quarantine_action_rows(t.action_logs, t.assignment_details, t.assignment_relationships) \
        .write.parquet(path)
    return spark.read.parquet(path)


def dedupe_action_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The action log without exact repeats, written as a table and read back."""
    path = work_path(spark, "dedupe_action_logs", unique=True)
    I.dedupe_action_logs(Tables(spark, data_dir).action_logs).write.parquet(path)
    return spark.read.parquet(path)
