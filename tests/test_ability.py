"""Ability and difficulty estimates against a dense Newton solution and their balance laws."""

import os
import random

import numpy as np
import pytest

from learnlens.operators.ability import ability_difficulty_scale
from learnlens.plans import students
from learnlens.sources.tables import Tables

SCORES, ASSIGNMENTS = "assignment_log_id string, problem_id string, score int", "assignment_log_id string, student_id string"


def _dense(rows):
    """All estimates at once by full Newton steps; ``rows`` holds (student, problem, score)."""
    names = sorted({("student", s) for s, _, _ in rows} | {("problem", p) for _, p, _ in rows})
    at = {n: i for i, n in enumerate(names)}
    s, p = (np.array([at[k, r[i]] for r in rows]) for i, k in enumerate(("student", "problem")))
    y, x = np.array([r[2] for r in rows]), np.zeros(len(names))
    for _ in range(50):
        chance = 1 / (1 + np.exp(x[p] - x[s]))
        slope, curve = x.copy(), np.eye(len(names))
        np.add.at(slope, s, chance - y)
        np.add.at(slope, p, y - chance)
        for a, b, sign in ((s, s, 1), (p, p, 1), (s, p, -1), (p, s, -1)):
            np.add.at(curve, (a, b), sign * chance * (1 - chance))
        x -= np.linalg.solve(curve, slope)
    return dict(zip(names, x))


def test_estimates_equal_a_dense_solution(spark):
    # Made-up scores: one student with many right answers, one problem that all try, a student and a problem apart.
    rnd = random.Random(3)
    rows = [(f"s{i % 12}", f"p{rnd.randint(0, 8)}", int(rnd.random() < (i % 12) / 12)) for i in range(400)]
    rows += [("s11", "p0", 1)] * 300 + [(f"s{i}", "hot", i % 2) for i in range(12)] + [("alone", "apart", 0)]
    scores = [(f"a_{s}", p, y) for s, p, y in rows] + [("a_s1", "p1", None), ("a_s1", "p1", 7), ("unknown", "p1", 1),
                                                        ("nobody", "p1", 1)]
    known = [(f"a_{s}", s) for s in {r[0] for r in rows}] + [("nobody", None)]
    got = ability_difficulty_scale(spark.createDataFrame(scores, SCORES), spark.createDataFrame(known, ASSIGNMENTS)).collect()
    want = _dense(rows)
    assert {(r.kind, r.id) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        assert r.estimate == pytest.approx(want[r.kind, r.id], abs=1e-4)
        assert r.n_rows == sum(r.id == row[r.kind == "problem"] for row in rows)


def test_no_scores_give_no_estimates(spark):
    assert ability_difficulty_scale(spark.createDataFrame([], SCORES), spark.createDataFrame([], ASSIGNMENTS)).count() == 0


def test_estimates_balance_scores(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {(r.kind, r.id): r.estimate for r in students.ability_difficulty_scale(spark, folder).collect()}
    t = Tables(spark, folder)
    left = dict(got)
    for r in t.unit_test_scores.join(t.assignment_details, "assignment_log_id").select(
            "student_id", "problem_id", "score").collect():
        s, p = ("student", r.student_id), ("problem", r.problem_id)
        rest = r.score - 1 / (1 + np.exp(got[p] - got[s]))
        left[s] -= rest
        left[p] += rest
    assert max(map(abs, left.values())) < 1e-4
