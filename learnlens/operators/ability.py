"""Student ability and problem difficulty on one scale.

A student of ability a solves a problem of difficulty d with probability
1 / (1 + exp(d - a)). All estimates together minimise the negative
log-likelihood of the scores plus half the sum of squares of the estimates.

Given the difficulties, every student's ability is a problem of its own, so
students are solved inside tasks. What is left is a convex function of the
difficulties alone: the tasks return its gradient, one number per problem, and
the driver takes quasi-Newton steps. Problems are a dimension of the
curriculum; their number does not follow the number of students or scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlens.session import write_once


def _chance(ability: np.ndarray, difficulty: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * (ability - difficulty))


class _Students:
    """The scores of some students, as one row per student and problem."""

    def __init__(self, batch: pd.DataFrame):
        answers = np.concatenate([np.stack(a) for a in batch.answers]).astype(np.int64)
        self.problem, self.rows, self.right = answers.T
        self.owner = np.repeat(np.arange(len(batch)), batch.answers.str.len())
        self.count = len(batch)

    def per_student(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, values, self.count)

    def abilities(self, difficulty: np.ndarray) -> np.ndarray:
        """Newton steps for all students at once, halving the known range where a step would leave it."""
        d, right = difficulty[self.problem], self.per_student(self.right)
        low, high = right - self.per_student(self.rows), right
        a = np.clip(0.0, low, high)
        while True:
            p = _chance(a[self.owner], d)
            slope = a - right + self.per_student(self.rows * p)
            low, high = np.where(slope < 0, a, low), np.where(slope > 0, a, high)
            new = a - slope / (1 + self.per_student(self.rows * p * (1 - p)))
            new = np.where((new < low) | (new > high), (low + high) / 2, new)
            if np.abs(new - a).max(initial=0) <= 1e-10 * (1 + np.abs(a).max(initial=0)):
                return new
            a = new


def _slopes(students: DataFrame, difficulty: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient in the difficulties, with abilities at their best, and the scores' information per problem."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, len(difficulty)))
        for batch in batches:
            s = _Students(batch)
            p = _chance(s.abilities(difficulty)[s.owner], difficulty[s.problem])
            for k, values in enumerate((s.right - s.rows * p, s.rows * p * (1 - p))):
                total[k] += np.bincount(s.problem, values, len(difficulty))
        at = np.flatnonzero(total.any(axis=0))
        yield pd.DataFrame({"problem": at, "slope": total[0][at], "information": total[1][at]})

    parts = students.select("answers").mapInPandas(run, "problem long, slope double, information double")
    slope, information = difficulty.copy(), np.ones(len(difficulty))
    # One row per problem.
    for r in parts.groupBy("problem").agg(F.sum("slope"), F.sum("information")).collect():
        slope[r[0]] += r[1]
        information[r[0]] += r[2]
    return slope, information


def _direction(slope: np.ndarray, scale: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The limited-memory quasi-Newton direction from the last steps and their changes of slope."""
    q, kept = slope.copy(), []
    for step, change in reversed(steps):
        share = step @ q / (step @ change)
        q -= share * change
        kept.append(share)
    q /= scale
    for (step, change), share in zip(steps, reversed(kept)):
        q += step * (share - change @ q / (step @ change))
    return -q


def _difficulties(students: DataFrame, count: int, tolerance: float, memory: int = 20) -> np.ndarray:
    """The difficulties at the minimum.

    The function curves by at least 1 in every direction, so no difficulty is further from the
    minimum than the length of the slope, and no ability is either.
    """
    x = np.zeros(count)
    slope, scale = _slopes(students, x)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    while np.linalg.norm(slope) > tolerance:
        way, t = _direction(slope, scale, steps), 1.0
        while True:
            new, _ = _slopes(students, x + t * way)
            # Far behind the lowest point of the line the slope along it has turned steep: go back.
            if new @ way <= -0.5 * (slope @ way):
                break
            t *= 0.5
        steps = [*steps, (t * way, new - slope)][-memory:]
        x, slope = x + t * way, new
    return x


def ability_difficulty_scale(scores: DataFrame, assignments: DataFrame, tolerance: float = 2e-5) -> DataFrame:
    """One row per student and per problem with its estimate: (kind, id, n_rows, estimate).

    Uses all score rows that are 0 or 1 and whose assignment has a known student; repeated
    rows count again. Every estimate is within ``tolerance`` of the minimum. No such rows give no result rows.
    """
    spark = scores.sparkSession
    who = assignments.where("student_id is not null").select("assignment_log_id", "student_id").distinct()
    pairs = write_once(
        scores.where("score in (0, 1) and problem_id is not null").join(who, "assignment_log_id")
        .groupBy("student_id", "problem_id").agg(F.count("score").alias("n"), F.sum("score").alias("n_right")), "score_pairs")
    problems = pairs.groupBy("problem_id").agg(F.sum("n").alias("n")).orderBy("problem_id").collect()
    places = spark.createDataFrame([(r.problem_id, i) for i, r in enumerate(problems)], "problem_id string, place long")
    # A student's list has at most one entry per problem.
    students = write_once(
        pairs.join(places, "problem_id").groupBy("student_id").agg(
            F.sum("n").alias("n_rows"), F.collect_list(F.array("place", "n", "n_right")).alias("answers")), "student_answers")
    difficulty = _difficulties(students, len(problems), tolerance)

    def abilities(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"kind": "student", "id": batch.student_id, "n_rows": batch.n_rows,
                                "estimate": _Students(batch).abilities(difficulty)})

    schema = "kind string, id string, n_rows long, estimate double"
    return students.mapInPandas(abilities, schema).union(spark.createDataFrame(
        [("problem", r.problem_id, r.n, float(d)) for r, d in zip(problems, difficulty)], schema))
