"""Action-log building blocks.

A unit-test problem is linked to the practice (in-unit) assignments of its
unit, and each of those has many log rows. Joining score rows to log rows
directly multiplies rows (tests x links x log rows). Every per-test feature
here is additive or mergeable, so the logs are first reduced to one row per
(assignment, problem) or per assignment with map-side partial aggregation,
and only those small rows take part in the joins. Score-row copies are
carried as a multiplicity ``m`` instead of being joined twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlens.functions.exprs import (
    ACTIONS, HELP_OR_WRONG, NUMERIC_SETTINGS, SETTINGS, TUTORING_KINDS, count_if, one_hot,
)

ACTION_COLS = tuple(f"action_{a}" for a in ACTIONS)
KIND_COLS = tuple(f"available_core_tutoring_{k}" for k in TUTORING_KINDS)
RAW_KIND_COLS = tuple(f"raw_tutoring_{k}" for k in TUTORING_KINDS)


def action_onehot(logs: DataFrame) -> DataFrame:
    """Each log row with a 0/1 column per action name and per tutoring kind."""
    return logs.select(
        "assignment_log_id", "timestamp", "problem_id", "action", "available_core_tutoring",
        *[c.cast("int") for c in one_hot("action", ACTIONS)],
        *[c.cast("int") for c in one_hot("available_core_tutoring", TUTORING_KINDS)],
    )


def problem_settings(logs: DataFrame) -> DataFrame:
    """Per logged problem, the first non-null value of each setting column.

    First means the earliest timestamp; equal timestamps go to the smallest
    value. ``min`` over a (timestamp, value) struct does both in one
    partially aggregated pass, so repeated rows and a very hot problem cost
    nothing extra.
    """
    firsts = [
        F.min(F.when(F.col(s).isNotNull(), F.struct(F.col("timestamp").alias("t"),
                                                    F.col(s).alias("v")))).getField("v").alias(s)
        for s in SETTINGS
    ]
    return logs.where(F.col("problem_id").isNotNull()).groupBy("problem_id").agg(*firsts)


def assignment_problem_counts(logs: DataFrame) -> DataFrame:
    """Log rows reduced to one row per (assignment, problem), problem NULL included.

    Holds the row count, a count per exact action name, a count per raw
    tutoring value, and the counts the practice verdict needs.
    """
    a, t = F.col("action"), F.col("available_core_tutoring")
    return logs.groupBy("assignment_log_id", "problem_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[count_if(a == n).alias(c) for n, c in zip(ACTIONS, ACTION_COLS)],
        *[count_if(t == k).alias(c) for k, c in zip(TUTORING_KINDS, RAW_KIND_COLS)],
        count_if(a.isin(*HELP_OR_WRONG)).alias("n_help_or_wrong"),
        count_if((a == "wrong_response") | a.endswith("_requested")).alias("n_wrong_or_requested"),
    )


def video_problems(logs: DataFrame) -> DataFrame:
    """Distinct problems with at least one skill_related_video_requested row."""
    return (logs.where((F.col("action") == "skill_related_video_requested")
                       & F.col("problem_id").isNotNull())
            .select("problem_id").distinct())


def verdicts(ap_counts: DataFrame, requested_suffix: bool = False) -> DataFrame:
    """Inferred outcome of each practice problem (assignment, non-null problem).

    1 if any open_response row; else 0 if any wrong or help row; else 1.
    With ``requested_suffix`` every action ending in '_requested' counts as a
    help row, not only the exact names.
    """
    bad = F.col("n_wrong_or_requested" if requested_suffix else "n_help_or_wrong")
    return (ap_counts.where(F.col("problem_id").isNotNull())
            .select("assignment_log_id", "problem_id",
                    F.when(F.col("action_open_response") > 0, 1)
                    .when(bad > 0, 0).otherwise(1).cast("int").alias("verdict")))


def feature_pairs(train: DataFrame, evaluation: DataFrame) -> DataFrame:
    """Distinct (unit test, problem) over training + evaluation score rows.

    ``m`` is the number of score-row copies of the pair and ``score`` the
    largest score (NULL for evaluation rows).
    """
    rows = train.select("assignment_log_id", "problem_id", "score").unionByName(
        evaluation.select("assignment_log_id", "problem_id", "score"))
    return score_pairs(rows)


def score_pairs(scores: DataFrame) -> DataFrame:
    """Distinct (unit test, problem) of score rows with multiplicity and largest score."""
    return (scores.groupBy(F.col("assignment_log_id").alias("unit_test_assignment_log_id"),
                           "problem_id")
            .agg(F.count(F.lit(1)).alias("m"), F.max("score").alias("score")))


def linked_tests(rels: DataFrame) -> DataFrame:
    """Unit tests that have at least one in-unit link."""
    return rels.where(F.col("in_unit_assignment_log_id").isNotNull()).select(
        "unit_test_assignment_log_id").distinct()


def per_test_sums(rels: DataFrame, per_assignment: DataFrame, cols) -> DataFrame:
    """Sum per-assignment columns over the in-unit assignments linked to each test."""
    joined = rels.join(per_assignment,
                       rels["in_unit_assignment_log_id"] == per_assignment["assignment_log_id"])
    return joined.groupBy("unit_test_assignment_log_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in cols])


def assignment_action_counts(ap_counts: DataFrame, settings: DataFrame) -> DataFrame:
    """Per assignment: rows per exact action and per problem tutoring kind.

    A row's tutoring kind is the first available_core_tutoring of its
    problem; rows with NULL problem have none.
    """
    # Sent to the logs, problems cause no task that holds all rows of a popular one or all rows without any.
    with_kind = ap_counts.join(F.broadcast(settings.select("problem_id", "available_core_tutoring")),
                               "problem_id", "left")
    kind = F.col("available_core_tutoring")
    return with_kind.groupBy("assignment_log_id").agg(
        F.sum("n_rows").alias("n_rows"),
        *[F.sum(c).alias(c) for c in ACTION_COLS],
        *[F.sum(F.when(kind == k, F.col("n_rows")).otherwise(0)).alias(c)
          for k, c in zip(TUTORING_KINDS, KIND_COLS)],
    )


def action_counts_per_test(train: DataFrame, evaluation: DataFrame, rels: DataFrame,
                           logs: DataFrame, require_logs: bool = False) -> DataFrame:
    """Per unit-test problem: practice rows per action and per problem tutoring kind.

    Counts are the per-test totals times the pair's score-row copies. Pairs
    of tests with links but no log rows get zeros unless ``require_logs``.
    """
    ap = assignment_problem_counts(logs)
    per_a = assignment_action_counts(ap, problem_settings(logs))
    cols = ("n_rows", *ACTION_COLS, *KIND_COLS)
    sums = per_test_sums(rels, per_a, cols)
    pairs = feature_pairs(train, evaluation).join(linked_tests(rels),
                                                  "unit_test_assignment_log_id", "left_semi")
    how = "inner" if require_logs else "left"
    out = pairs.join(sums, "unit_test_assignment_log_id", how)
    if require_logs:
        out = out.where(F.col("n_rows") > 0)
    return out.select(
        "unit_test_assignment_log_id", "problem_id", F.col("score").cast("int"),
        *[(F.coalesce(F.col(c), F.lit(0)) * F.col("m")).cast("bigint").alias(c)
          for c in (*ACTION_COLS, *KIND_COLS)],
    )


def setting_modes_per_test(train: DataFrame, evaluation: DataFrame, rels: DataFrame,
                           logs: DataFrame) -> DataFrame:
    """Per unit-test problem with practice logs: the most frequent value of each
    numeric problem setting over those log rows (ties to the smallest value).

    A log row's setting is its problem's first non-null value, -1 when there is
    none or the row has no problem. Multiplying every count of a test by the
    pair's copy count does not move the mode, so modes are found per test and
    joined to the pairs.
    """
    settings = problem_settings(logs)
    # The same (assignment, problem) reduction as the action counts, so a plan
    # holding both shuffles the log once and reuses the exchange.
    per_ap = (assignment_problem_counts(logs)
              .select("assignment_log_id", "problem_id", F.col("n_rows").alias("n"))
              .join(F.broadcast(settings), "problem_id", "left"))
    # The three settings stay side by side up to the links. Only then do they become rows of a
    # setting's place and value, so one aggregate counts every value of every setting per test.
    per_a = (per_ap.groupBy("assignment_log_id", *[F.coalesce(F.col(s), F.lit(-1.0)).alias(s) for s in NUMERIC_SETTINGS])
             .agg(F.sum("n").alias("n")))
    linked = rels.join(per_a, rels["in_unit_assignment_log_id"] == per_a["assignment_log_id"])
    long = linked.select("unit_test_assignment_log_id", "n", F.posexplode(F.array(*NUMERIC_SETTINGS)).alias("setting", "v"))
    counts = long.groupBy("unit_test_assignment_log_id", "setting", "v").agg(F.sum("n").alias("n"))
    modes = counts.groupBy("unit_test_assignment_log_id").agg(*[
        F.max_by(F.when(F.col("setting") == i, F.col("v")), F.when(F.col("setting") == i, F.struct(F.col("n"), -F.col("v"))))
        .alias(f"mode_{s}") for i, s in enumerate(NUMERIC_SETTINGS)])
    pairs = feature_pairs(train, evaluation)
    return pairs.join(modes, "unit_test_assignment_log_id").select(
        "unit_test_assignment_log_id", "problem_id", *[f"mode_{s}" for s in NUMERIC_SETTINGS])


def action_features(train: DataFrame, evaluation: DataFrame, rels: DataFrame,
                    logs: DataFrame) -> DataFrame:
    """The action-log feature block: counts plus setting modes, for pairs with logs."""
    counts = action_counts_per_test(train, evaluation, rels, logs, require_logs=True)
    modes = setting_modes_per_test(train, evaluation, rels, logs)
    return counts.join(modes, ["unit_test_assignment_log_id", "problem_id"])


def in_unit_verdict(logs: DataFrame) -> DataFrame:
    """Practice outcome per distinct (assignment, non-null problem)."""
    return verdicts(assignment_problem_counts(logs))


def matched_verdict_pairs(scores: DataFrame, rels: DataFrame, logs: DataFrame,
                          requested_suffix: bool = False) -> DataFrame:
    """Unit-test problems linked to same-unit practice problems whose verdict equals the score.

    The verdict equality is part of the join condition, so pairs that do not
    match are never built. Repeated rows are dropped before the joins, which
    then give every pair once, so no task has to hold the pairs it found. Links
    and verdicts grow with the logs, so neither is ever broadcast.
    """
    tests = (scores.where(F.col("score").isin(0, 1))
             .select(F.col("assignment_log_id").alias("unit_test_assignment_log_id"),
                     "problem_id", "score").distinct())
    links = rels.select("unit_test_assignment_log_id", "in_unit_assignment_log_id").distinct()
    linked = tests.join(links.hint("merge"), "unit_test_assignment_log_id")
    v = verdicts(assignment_problem_counts(logs), requested_suffix).select(
        F.col("assignment_log_id").alias("in_unit_assignment_log_id"),
        F.col("problem_id").alias("problem_id_action"), "verdict")
    return (linked.join(v.hint("merge"), (linked["in_unit_assignment_log_id"] == v["in_unit_assignment_log_id"])
                        & (linked["score"] == v["verdict"]))
            .select("unit_test_assignment_log_id", "problem_id", F.col("score").cast("int"),
                    linked["in_unit_assignment_log_id"], "problem_id_action"))


def first_setting_per_problem(logs: DataFrame) -> DataFrame:
    return problem_settings(logs).select("problem_id", *SETTINGS)


def problem_activity_counts(logs: DataFrame) -> DataFrame:
    """Per problem: rows, distinct assignments, help requests and help rate.

    The distinct count goes through (problem, assignment) pairs reduced
    first, so a very popular problem is handled by partial aggregation
    rather than one task collecting all its assignment ids.
    """
    from learnlens.functions.exprs import HELP_REQUESTS
    per_pa = (logs.where(F.col("problem_id").isNotNull())
              .groupBy("problem_id", "assignment_log_id")
              .agg(F.count(F.lit(1)).alias("n"),
                   count_if(F.col("action").isin(*HELP_REQUESTS)).alias("h")))
    return (per_pa.groupBy("problem_id")
            .agg(F.sum("n").cast("bigint").alias("n_events"),
                 F.count(F.lit(1)).cast("bigint").alias("n_assignments"),
                 F.sum("h").cast("bigint").alias("n_help"))
            .withColumn("help_rate", F.col("n_help") / F.col("n_events")))
