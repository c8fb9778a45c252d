"""Tutoring analysis: per unit-test problem tutoring rates, high/low arms, t-tests.

Rates come from per-assignment counts summed over each test's linked
practice assignments (never from the raw test x log fan-out). All eight
rates are unpivoted into one long column so a single grouped aggregate
yields the arm statistics of every metric and grade at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlens.functions import exprs as X
from learnlens.functions.stats import pooled_t, t_p_value
from learnlens.operators import actions as A

METRICS = ("hint_requested", "explanation_requested", "answer_requested", "total_req_tutoring",
           "skill_video_requested", "live_tutor_requested", "correct_response", "wrong_response")

_COUNTS = ("action_hint_requested", "action_explanation_requested", "action_answer_requested",
           "action_skill_related_video_requested", "action_live_tutor_requested",
           "action_correct_response", "action_wrong_response", "action_problem_started")


def tutoring_rates(scores: DataFrame, rels: DataFrame, logs: DataFrame,
                   problems: DataFrame, live_tutor_set: str = "video") -> DataFrame:
    """Per (unit test, problem): requested/offered tutoring rates of its linked practice.

    Counts are per score-row copy; P (number_of_problems) is the number of
    distinct practice problems; V is problem_started rows on video problems
    (those with a skill-video request anywhere in the log). The live-tutor
    rate divides by V as well by default; ``live_tutor_set="live"`` divides
    by problem_started rows on problems with a live-tutor request instead.
    """
    ap = A.assignment_problem_counts(logs)
    video = A.video_problems(logs).withColumn("is_video", F.lit(True))
    live = (logs.where((F.col("action") == "live_tutor_requested") & F.col("problem_id").isNotNull())
            .select("problem_id").distinct().withColumn("is_live", F.lit(True)))
    flagged = ap.join(video, "problem_id", "left")
    if live_tutor_set == "live":
        flagged = flagged.join(live, "problem_id", "left")
    elif live_tutor_set == "video":
        flagged = flagged.withColumn("is_live", F.col("is_video"))
    else:
        raise ValueError("live_tutor_set is 'video' or 'live'")
    started = F.col("action_problem_started")
    per_a = (flagged.groupBy("assignment_log_id")
             .agg(*[F.sum(c).alias(c) for c in _COUNTS],
                  *[F.sum(c).alias(c) for c in A.RAW_KIND_COLS],
                  F.sum(F.when(F.col("is_video"), started).otherwise(0)).alias("video_started"),
                  F.sum(F.when(F.col("is_live"), started).otherwise(0)).alias("live_started")))
    cols = (*_COUNTS, *A.RAW_KIND_COLS, "video_started", "live_started")
    sums = A.per_test_sums(rels, per_a, cols)
    distinct_problems = (rels.join(ap.where(F.col("problem_id").isNotNull())
                                   .select("assignment_log_id", "problem_id"),
                                   rels["in_unit_assignment_log_id"] == F.col("assignment_log_id"))
                         .select("unit_test_assignment_log_id", "problem_id").distinct()
                         .groupBy("unit_test_assignment_log_id")
                         .agg(F.count(F.lit(1)).alias("number_of_problems")))
    pairs = A.score_pairs(scores)
    grade = problems.select("problem_id", X.code_grade("problem_skill_code").alias("grade"))
    j = (pairs.join(sums, "unit_test_assignment_log_id", "left")
         .join(distinct_problems, "unit_test_assignment_log_id", "left")
         .join(grade, "problem_id", "left"))

    def c(name: str):
        return F.coalesce(F.col(name), F.lit(0)) * F.col("m")

    p = F.coalesce(F.col("number_of_problems"), F.lit(0))
    requested = (c("action_answer_requested") + c("action_hint_requested")
                 + c("action_explanation_requested") + c("action_skill_related_video_requested")
                 + c("action_live_tutor_requested"))
    return j.select(
        "unit_test_assignment_log_id", "problem_id", F.col("score").cast("int"), "grade",
        p.cast("bigint").alias("number_of_problems"),
        X.clip1(X.ratio(c("action_hint_requested"), c("raw_tutoring_hint"))).alias("hint_requested"),
        X.clip1(X.ratio(c("action_explanation_requested"), c("raw_tutoring_explanation")))
        .alias("explanation_requested"),
        X.clip1(X.ratio(c("action_answer_requested"), c("raw_tutoring_answer"))).alias("answer_requested"),
        X.ratio(requested, p).alias("total_req_tutoring"),
        X.ratio(c("action_skill_related_video_requested"), c("video_started")).alias("skill_video_requested"),
        X.ratio(c("action_live_tutor_requested"), c("live_started")).alias("live_tutor_requested"),
        X.clip1(X.ratio(c("action_correct_response"), p)).alias("correct_response"),
        X.clip1(X.ratio(c("action_wrong_response"), p)).alias("wrong_response"),
    )


def long_rates(rates: DataFrame, metrics=METRICS) -> DataFrame:
    """Rates unpivoted to (pair, grade, score, metric, rate)."""
    return rates.unpivot(["unit_test_assignment_log_id", "problem_id", "score", "grade"],
                         list(metrics), "metric", "rate")


def arm_tests(long: DataFrame, upper: float = 0.7, lower: float = 0.3) -> DataFrame:
    """Per metric and grade (plus 'Total'), arm sizes, means, difference, t and p.

    Upper arm: rate >= upper; lower arm: rate < lower; NULL rates in neither.
    Grade rows exist for grades present in the upper arm; 'Total' covers all
    pairs, NULL grades included.
    """
    if not lower < upper:
        raise ValueError("lower limit must be below the upper limit")
    r, s = F.col("rate"), F.col("score").cast("double")
    up, lo = r >= upper, r < lower
    parts = [X.count_if(up).alias("n_upper"), X.count_if(lo).alias("n_lower"),
             F.sum(F.when(up, s)).alias("s_upper"), F.sum(F.when(lo, s)).alias("s_lower"),
             F.sum(F.when(up, s * s)).alias("q_upper"), F.sum(F.when(lo, s * s)).alias("q_lower")]
    by_grade = long.groupBy("metric", "grade").agg(*parts)
    summed = [F.sum(c).alias(c) for c in ("n_upper", "n_lower", "s_upper", "s_lower",
                                          "q_upper", "q_lower")]
    total = by_grade.groupBy("metric").agg(*summed).withColumn("grade", F.lit("Total"))
    grades = by_grade.where(F.col("grade").isNotNull() & (F.col("n_upper") > 0))
    g = grades.unionByName(total)
    n1, n0 = F.col("n_upper"), F.col("n_lower")
    m1 = F.when(n1 > 0, F.col("s_upper") / n1)
    m0 = F.when(n0 > 0, F.col("s_lower") / n0)
    ss1 = F.greatest(F.lit(0.0), F.coalesce(F.col("q_upper") - F.col("s_upper") * m1, F.lit(0.0)))
    ss0 = F.greatest(F.lit(0.0), F.coalesce(F.col("q_lower") - F.col("s_lower") * m0, F.lit(0.0)))
    out = g.select("metric", "grade", F.col("n_upper").cast("bigint"), F.col("n_lower").cast("bigint"),
                   m1.alias("mean_upper"), m0.alias("mean_lower"), (m1 - m0).alias("diff"),
                   pooled_t(n1, m1, ss1, n0, m0, ss0).alias("t"))
    return out.withColumn("p", t_p_value(F.col("t"), F.col("n_upper") + F.col("n_lower") - 2))


def tutoring_effect(scores, rels, logs, problems, upper: float = 0.7, lower: float = 0.3) -> DataFrame:
    rates = tutoring_rates(scores, rels, logs, problems)
    return arm_tests(long_rates(rates), upper, lower)


def correct_rate_t_test(scores, rels, logs, problems, upper: float = 0.7,
                        lower: float = 0.3) -> DataFrame:
    rates = tutoring_rates(scores, rels, logs, problems)
    return arm_tests(long_rates(rates, ["correct_response"]), upper, lower).drop("metric")


def tutoring_report_wide(effect: DataFrame) -> DataFrame:
    """One row per grade, with arm sizes and means of every metric side by side."""
    return (effect.groupBy("grade").pivot("metric", list(METRICS))
            .agg(F.first("n_upper").alias("n_upper"), F.first("n_lower").alias("n_lower"),
                 F.first("mean_upper").alias("mean_upper"), F.first("mean_lower").alias("mean_lower"),
                 F.first("diff").alias("diff")))


def low_video_by_grade(scores, rels, logs, problems, lower: float = 0.3) -> DataFrame:
    """Per grade, unit-test problems whose skill-video request rate is below ``lower``."""
    rates = tutoring_rates(scores, rels, logs, problems)
    return (rates.where(F.col("grade").isNotNull() & (F.col("skill_video_requested") < lower))
            .groupBy("grade").agg(F.count(F.lit(1)).alias("n_low")))
