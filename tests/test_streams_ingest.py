"""Stream restarts, ingest checks and approximate aggregates."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from learnlens.functions.exprs import ACTIONS
from learnlens.operators.approx import approx_duration_quantiles, approx_students_per_teacher
from learnlens.sources import ingest as I
from learnlens.sources.tables import Tables, table_path
from learnlens.streaming import progress as P


def test_stream_restarts_do_not_double_count(spark, data_root):
    src_dir = os.path.join(data_root, "sf0.001")
    logs = Tables(spark, src_dir).action_logs
    # Split the log into two files; the second arrives after a restart.
    folder = tempfile.mkdtemp(prefix="logstream-")
    a, b = logs.randomSplit([0.5, 0.5], seed=1)
    a.write.parquet(os.path.join(folder, "part_a"))
    inbox = os.path.join(folder, "inbox")
    os.makedirs(inbox)
    for f in os.listdir(os.path.join(folder, "part_a")):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(folder, "part_a", f), os.path.join(inbox, "a_" + f))
    state = tempfile.mkdtemp(prefix="state-")
    hours = tempfile.mkdtemp(prefix="state-")
    P.assignment_progress_stream(spark, inbox, state)
    P.hourly_action_counts_stream(spark, inbox, hours)
    b.write.parquet(os.path.join(folder, "part_b"))
    for f in os.listdir(os.path.join(folder, "part_b")):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(folder, "part_b", f), os.path.join(inbox, "b_" + f))
    res = P.assignment_progress_stream(spark, inbox, state)
    want = logs.groupBy("assignment_log_id").agg(F.count(F.lit(1)), F.count_distinct("problem_id"))
    assert sorted(res.select("assignment_log_id", "n_events", "n_problems").collect()) == sorted(want.collect())
    counted = P.hourly_action_counts_stream(spark, inbox, hours).agg(F.sum("n_events")).first()[0]
    assert counted == logs.where(F.col("action").isin(*ACTIONS)).count()


def test_schema_mismatch_fails(spark, data_root):
    folder = tempfile.mkdtemp(prefix="badschema-")
    src = Tables(spark, os.path.join(data_root, "sf0.001")).problem_details
    src.withColumn("problem_contains_image", F.col("problem_contains_image").cast("string")) \
        .write.parquet(table_path(folder, "problem_details"))
    with pytest.raises(I.SchemaMismatch):
        I.check_schema(spark, folder, "problem_details")
    src.drop("problem_type").write.parquet(table_path(folder, "sequence_details"))
    with pytest.raises(I.SchemaMismatch):
        I.check_schema(spark, folder, "sequence_details")


def test_approx_students_within_bounds(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.1"))
    got = {r.teacher_id: r.n_students for r in approx_students_per_teacher(t.assignment_details).collect()}
    exact = {r.teacher_id: r.n for r in t.assignment_details.where(F.col("teacher_id").isNotNull())
             .groupBy("teacher_id").agg(F.count_distinct("student_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_duration_quantiles_rank_bound(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    out = approx_duration_quantiles(t.assignment_details, t.sequence_details).collect()
    d = (t.assignment_details.where(F.col("assignment_end_time").isNotNull()
                                    & F.col("assignment_start_time").isNotNull())
         .join(t.sequence_details, "sequence_id")
         .select("sequence_folder_path_level_2",
                 ((F.unix_micros("assignment_end_time") - F.unix_micros("assignment_start_time")) / 1e6)
                 .alias("d")).collect())
    for r in out:
        vals = sorted(x.d for x in d if x.sequence_folder_path_level_2 == r.sequence_folder_path_level_2)
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def test_csv_tables_give_the_same_results(spark, data_root):
    from learnlens.plans import practice, report
    from learnlens.sources.tables import ACTIVITY_TABLES
    src = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="csvtables-")
    t = Tables(spark, src)
    for name in ACTIVITY_TABLES:
        (getattr(t, name).write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(table_path(folder, name, "csv")))
    for job in (report.avg_score_by_grade, practice.action_counts_per_test, report.topic_score_mean):
        a = sorted(job(spark, src).collect())
        b = sorted(job(spark, folder).collect())
        assert a == b
    counts = {r.table_name: r.rows_kept for r in I.ingest_activity_tables(
        spark, folder, tempfile.mkdtemp(prefix="ingest-")).collect()}
    assert counts["action_logs"] > 0
