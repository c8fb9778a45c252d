"""Practice-log operators on hand-made logs."""

import datetime as dt

from learnlens.operators import actions as A
from learnlens.operators import students as S
from learnlens.sources.tables import SCHEMAS

T0 = dt.datetime(2023, 1, 1, 10, 0, 0)


def _logs(spark, rows):
    full = []
    for r in rows:
        a, ts, p, action = r[:4]
        ma, act = (r[4], r[5]) if len(r) > 4 else (None, None)
        full.append((a, T0 + dt.timedelta(seconds=ts), p, ma, act, None, None, action, None, None))
    return spark.createDataFrame(full, SCHEMAS["action_logs"])


def test_verdict_rules(spark):
    logs = _logs(spark, [
        ("A", 1, "p1", "wrong_response"), ("A", 2, "p1", "open_response"),       # open wins: 1
        ("A", 3, "p2", "hint_requested"), ("A", 4, "p2", "correct_response"),    # help: 0
        ("A", 5, "p3", "correct_response"), ("A", 6, "p3", "correct_response"),  # no evidence: 1
        ("A", 7, "p4", "HINT_REQUESTED"),                                        # off-vocabulary ignored: 1
        ("A", 8, None, "assignment_started"),                                     # no problem: no row
    ])
    got = {(r.problem_id): r.verdict for r in A.in_unit_verdict(logs).collect()}
    assert got == {"p1": 1, "p2": 0, "p3": 1, "p4": 1}


def test_first_setting_ties_and_nulls(spark):
    logs = _logs(spark, [
        ("A", 5, "p1", "problem_started", 3.0, "hint"),
        ("B", 5, "p1", "problem_started", 2.0, "answer"),   # same time: smallest value wins
        ("B", 9, "p1", "problem_started", 1.0, "explanation"),
        ("A", 1, "p1", "correct_response"),                  # earlier but null: skipped
        ("A", 2, "p2", "correct_response"),                  # never set: null
    ])
    got = {r.problem_id: (r.max_attempts, r.available_core_tutoring)
           for r in A.first_setting_per_problem(logs).collect()}
    assert got == {"p1": (2.0, "answer"), "p2": (None, None)}


def test_counts_multiply_by_copies_and_modes_tie_to_smallest(spark):
    logs = _logs(spark, [
        ("IU1", 1, "p1", "problem_started", 2.0, "hint"), ("IU1", 2, "p1", "correct_response"),
        ("IU2", 1, "p2", "problem_started", 1.0, None), ("IU2", 2, "p2", "wrong_response"),
        ("IU2", 3, None, "assignment_finished"),
    ])
    rels = spark.createDataFrame([("T1", "IU1"), ("T1", "IU2"), ("T2", "IUX")],
                                 SCHEMAS["assignment_relationships"])
    # The repeated score row of (T1, q) is made up to check that copies count twice.
    train = spark.createDataFrame([("T1", "q", 1), ("T1", "q", 1), ("T2", "q", 0)],
                                  SCHEMAS["training_unit_test_scores"])
    ev = spark.createDataFrame([], SCHEMAS["evaluation_unit_test_scores"])
    counts = {r.unit_test_assignment_log_id: r for r in
              A.action_counts_per_test(train, ev, rels, logs).collect()}
    t1 = counts["T1"]
    assert t1.action_problem_started == 4 and t1.action_assignment_finished == 2
    assert t1.available_core_tutoring_hint == 4 and t1.available_core_tutoring_answer == 0
    assert counts["T2"].action_problem_started == 0
    modes = A.setting_modes_per_test(train, ev, rels, logs).collect()
    assert len(modes) == 1
    # max_attempts values over T1's rows: 2, 2, 1, 1, -1 -> tie between 1 and 2 at two rows each.
    assert modes[0].mode_max_attempts == 1.0


def test_matched_pairs_are_built_once_without_collecting_them(spark):
    logs = _logs(spark, [("IU1", 1, "p1", "correct_response"), ("IU1", 2, "p1", "correct_response"),
                         ("IU1", 3, "p2", "wrong_response"), ("IU1", 4, "p3", "open_response")])
    # Score rows and links are repeated on purpose.
    rels = spark.createDataFrame([("T1", "IU1")] * 2, SCHEMAS["assignment_relationships"])
    scores = spark.createDataFrame([("T1", "q", 1)] * 2 + [("T1", "q", 0)], SCHEMAS["unit_test_scores"])
    pairs = A.matched_verdict_pairs(scores, rels, logs)
    got = sorted((r.problem_id, r.score, r.problem_id_action) for r in pairs.collect())
    assert got == [("q", 0, "p2"), ("q", 1, "p1"), ("q", 1, "p3")]
    # The last step is a join, not an aggregate over all pairs.
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[:plan.index("Join")]


def test_rows_without_problem_are_not_gathered_in_one_task(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        logs = _logs(spark, [("IU1", 1, None, "assignment_started"), ("IU1", 2, "p1", "problem_started", 2.0, "hint")])
        rels = spark.createDataFrame([("T1", "IU1")], SCHEMAS["assignment_relationships"])
        train = spark.createDataFrame([("T1", "q", 1)], SCHEMAS["training_unit_test_scores"])
        ev = spark.createDataFrame([], SCHEMAS["evaluation_unit_test_scores"])
        features = A.action_features(train, ev, rels, logs)
        plan = features._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin [problem_id" not in plan
        row = features.first()
        assert (row.action_assignment_started, row.available_core_tutoring_hint, row.mode_max_attempts) == (1, 1, -1.0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_help_is_judged_by_the_next_moment_from_one_shuffle_of_the_log(spark):
    def row(a, second, p, action, hint=None, explanation=None):
        ts = None if second is None else T0 + dt.timedelta(seconds=second)
        return a, ts, p, None, None, None, None, action, hint, explanation

    logs = spark.createDataFrame([
        # Two hints and a wrong answer at one time are one moment of help; the repeated row adds nothing.
        row("A", 1, "p", "hint_requested", "h1"), row("A", 1, "p", "hint_requested", "h1"),
        row("A", 1, "p", "hint_requested", "h2"), row("A", 1, "p", "wrong_response"),
        row("A", 2, "p", "wrong_response"), row("A", 2, "p", "correct_response"), row("A", 3, "p", "correct_response"),
        row("A", 4, "p", "explanation_requested", "h1", "e1"),
        # Rows without a time come first, and rows without an assignment belong together.
        row(None, None, "p", "hint_requested", "h1"), row(None, 5, "p", "hint_requested"), row(None, 6, "p", "correct_response"),
        row("A", 7, None, "hint_requested", "h1"), row("B", 1, "q", "hint_requested", "h1"),
    ], SCHEMAS["action_logs"])
    found = S.help_effectiveness(logs)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(assignment_log_id") == 1
    assert sorted(map(tuple, found.collect())) == [
        ("p", "explanation", "e1", 1, 0, 0, 0, 1, None, 1.0),
        ("p", "hint", "h1", 2, 0, 1, 1, 0, 0.0, 1.0),
        ("p", "hint", "h2", 1, 0, 1, 0, 0, 0.0, 1.0),
        ("q", "hint", "h1", 1, 0, 0, 0, 1, None, None)]


def test_modes_add_up_over_problems_whose_other_settings_differ(spark):
    def row(second, p, *settings):
        most, shown, steady = settings
        return "IU1", T0 + dt.timedelta(seconds=second), p, most, None, shown, steady, "problem_started", None, None

    # Three attempts are the most frequent for one problem, two attempts over all of them. A problem without settings counts as -1.
    logs = spark.createDataFrame([row(1, "p1", 3.0, 1.0, 0.0), row(2, "p1", 3.0, 1.0, 0.0), row(3, "p2", 2.0, 1.0, 1.0),
                                  row(4, "p3", 2.0, 0.0, None), row(5, "p4", 2.0, 0.0, None), row(6, None, None, None, None)],
                                 SCHEMAS["action_logs"])
    rels = spark.createDataFrame([("T1", "IU1"), ("T2", "none")], SCHEMAS["assignment_relationships"])
    train = spark.createDataFrame([("T1", "q", 1)] * 2 + [("T2", "q", 1)], SCHEMAS["training_unit_test_scores"])
    modes = A.setting_modes_per_test(train, spark.createDataFrame([], SCHEMAS["evaluation_unit_test_scores"]), rels, logs)
    plan = modes._jdf.queryExecution().optimizedPlan().toString()
    # Settings become rows of their own only after the links, so the log is shuffled with one row per problem.
    assert plan.index("Generate") < plan.index("Join Inner, (in_unit_assignment_log_id")
    assert list(map(tuple, modes.collect())) == [("T1", "q", 2.0, 1.0, -1.0)]
