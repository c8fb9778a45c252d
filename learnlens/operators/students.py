"""What students practised and mastered, and when they worked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlens.operators.actions import HELP_OR_WRONG, in_unit_verdict


def student_skill_mastery(logs: DataFrame, scores: DataFrame, assignments: DataFrame, problems: DataFrame) -> DataFrame:
    """Per student and skill domain: solved share of practised problems beside that of tested ones.

    Logs and scores are first reduced to one row per assignment and problem, so
    repeated rows count once and only those pairs meet the other tables.
    """
    practised = in_unit_verdict(logs).select("assignment_log_id", "problem_id", F.col("verdict").alias("practice"),
                                             F.lit(None).cast("int").alias("test"))
    tested = scores.groupBy("assignment_log_id", "problem_id").agg(F.max("score").alias("test")).select(
        "assignment_log_id", "problem_id", F.lit(None).cast("int").alias("practice"), "test")
    domains = problems.select("problem_id", F.substring_index("problem_skill_code", ".", 2).alias("domain"))
    pairs = (practised.union(tested).join(assignments.select("assignment_log_id", "student_id"), "assignment_log_id")
             .join(domains, "problem_id").where("student_id is not null and domain is not null"))
    return pairs.groupBy("student_id", "domain").agg(
        F.count("practice").alias("n_practised"), F.avg("practice").alias("practice_rate"),
        F.count("test").alias("n_tested"), F.avg("test").alias("test_rate"))


def study_sessions(logs: DataFrame, assignments: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each student's events over all assignments, cut where more than ``gap_minutes`` pass without one."""
    events = logs.select("assignment_log_id", "timestamp", "problem_id").join(
        assignments.where("student_id is not null").select("assignment_log_id", "student_id"), "assignment_log_id")
    order = Window.partitionBy("student_id").orderBy("timestamp")
    micros = F.unix_micros("timestamp")
    pause = micros - F.lag(micros).over(order)
    events = events.withColumn("starts", (F.coalesce(pause, F.lit(0)) > gap_minutes * 60_000_000).cast("long"))
    events = events.withColumn("session", F.sum("starts").over(order))
    sessions = events.groupBy("student_id", "session").agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("assignment_log_id").alias("n_assignments"),
        F.count_distinct("problem_id").alias("n_problems"))
    seconds = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1e6
    return sessions.select("student_id", "session_start", "session_end", seconds.alias("duration_seconds"),
                           "n_events", "n_assignments", "n_problems")


def help_effectiveness(logs: DataFrame) -> DataFrame:
    """Per hint and explanation: what follows it, beside how often a retry without help succeeds on the same problem.

    Rows of one assignment, problem and time are one moment: help if anything was requested, else wrong or right. Repeated
    rows thus change nothing. A rate is null if nothing right or wrong followed. The log is dealt out once, by assignment
    and problem, and sorted once; every window below reads it in that order.
    """
    right, wrong, helped = 0, 1, 2
    key, action = ["assignment_log_id", "problem_id"], F.col("action")
    hint = (action == "hint_requested") & F.col("hint_id").isNotNull()
    explanation = (action == "explanation_requested") & F.col("explanation_id").isNotNull()
    rows = logs.where(F.col("problem_id").isNotNull() & action.isin("correct_response", *HELP_OR_WRONG)).select(
        *key, "timestamp", F.when(action.endswith("_requested"), helped).when(action == "wrong_response", wrong).otherwise(right).alias("outcome"),
        F.when(hint, "hint").when(explanation, "explanation").alias("kind"),
        F.when(hint, F.col("hint_id")).when(explanation, F.col("explanation_id")).alias("help_id"))

    copies = Window.partitionBy(*rows.columns).orderBy("timestamp")
    moment = Window.partitionBy(*key, "timestamp")
    events = rows.repartition(*key).withColumn("copy", F.row_number().over(copies)).where("copy = 1")
    events = events.withColumn("moment", F.max("outcome").over(moment))
    # Only a moment's last row is followed by a row of another time; what it sees holds for the whole moment.
    events = events.withColumn("next", F.lead(F.struct("timestamp", "moment")).over(Window.partitionBy(*key).orderBy("timestamp")))
    events = events.withColumn("then", F.max(F.when(~F.col("next.timestamp").eqNullSafe(F.col("timestamp")), F.col("next.moment"))).over(moment))

    def followed(what: int) -> Column:
        return F.count_if(F.col("then") == what)

    # Wrong moments have no kind, so each problem gets one more row, which counts its retries.
    rate = followed(right) / F.nullif(followed(right) + followed(wrong), F.lit(0))
    counts = events.where(F.col("kind").isNotNull() | (F.col("moment") == wrong) & (F.col("outcome") == wrong)).groupBy(
        "problem_id", "kind", "help_id").agg(
        F.count(F.lit(1)).alias("n_requests"), followed(right).alias("n_right"), followed(wrong).alias("n_wrong"),
        followed(helped).alias("n_more_help"), F.count_if(F.col("then").isNull()).alias("n_left"), rate.alias("correct_rate"))
    retries = F.max(F.when(F.col("kind").isNull(), F.col("correct_rate"))).over(Window.partitionBy("problem_id"))
    return counts.withColumn("retry_rate", retries).where(F.col("kind").isNotNull())


def class_homework_report(assignments: DataFrame, logs: DataFrame) -> DataFrame:
    """Per class and assigned sequence: who finished, how late and how fast, and the problem that most students failed.

    The hardest problem has the largest share of failed practice; ties go to the more practised one, then to the smallest id.
    """
    key = ["class_id", "sequence_id"]
    start, end = F.unix_micros("assignment_start_time"), F.unix_micros("assignment_end_time")
    work = assignments.groupBy(*key).agg(
        F.count_distinct("student_id").alias("n_students"), F.count(F.lit(1)).alias("n_assignments"),
        F.count_if(F.col("assignment_end_time").isNull()).alias("n_unfinished"),
        F.count_if(F.col("assignment_end_time") > F.col("assignment_due_date")).alias("n_late"),
        F.median((end - start) / 6e7).alias("median_minutes"))
    tried = in_unit_verdict(logs).join(assignments.select("assignment_log_id", *key), "assignment_log_id")
    tried = tried.groupBy(*key, "problem_id").agg(F.count(F.lit(1)).alias("n"), F.avg(1 - F.col("verdict")).alias("share"))
    hardest = tried.groupBy(*key).agg(F.min(F.struct((-F.col("share")).alias("share"), -F.col("n"), "problem_id")).alias("h")).select(
        *key, F.col("h.problem_id").alias("hardest_problem"), (-F.col("h.share")).alias("failed_share"))
    return work.join(hardest, key, "left")
