"""t-test pieces against textbook values and a direct computation."""

import math
import random

import pytest
from pyspark.sql import functions as F

from learnlens.functions.stats import regularized_beta, t_two_sided_p
from learnlens.operators.tutoring import arm_tests


@pytest.mark.parametrize("t,df,p", [(2.228, 10, 0.05), (1.96, 100000, 0.05), (2.576, 100000, 0.01),
                                    (0.0, 5, 1.0), (12.706, 1, 0.05)])
def test_p_value_textbook(t, df, p):
    assert t_two_sided_p(t, df) == pytest.approx(p, abs=5e-4)


def test_regularized_beta_symmetry():
    for a, b, x in [(2.0, 3.0, 0.3), (0.5, 0.5, 0.9), (10.0, 0.5, 0.7)]:
        assert regularized_beta(a, b, x) + regularized_beta(b, a, 1 - x) == pytest.approx(1.0, abs=1e-12)


def _pooled(a, b):
    n1, n0 = len(a), len(b)
    m1, m0 = sum(a) / n1, sum(b) / n0
    ss = sum((x - m1) ** 2 for x in a) + sum((x - m0) ** 2 for x in b)
    sp2 = ss / (n1 + n0 - 2)
    return (m1 - m0) / math.sqrt(sp2 * (1 / n1 + 1 / n0))


def test_arm_tests_against_direct_computation(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        grade = rnd.choice(["6", "7", None])
        rows.append((f"t{i}", "p", rnd.randint(0, 1), grade, "m", rnd.random()))
    # A grade that only occurs in the lower arm must not get a row.
    rows.append(("tx", "p", 1, "lonely", "m", 0.1))
    df = spark.createDataFrame(rows, "unit_test_assignment_log_id string, problem_id string, score int, "
                                     "grade string, metric string, rate double")
    out = {r.grade: r for r in arm_tests(df, 0.7, 0.3).collect()}
    assert "lonely" not in out and None not in out
    for g in ("6", "7", "Total"):
        sel = [x for x in rows if g == "Total" or x[3] == g]
        up = [x[2] for x in sel if x[5] >= 0.7]
        lo = [x[2] for x in sel if x[5] < 0.3]
        r = out[g]
        assert (r.n_upper, r.n_lower) == (len(up), len(lo))
        assert r.t == pytest.approx(_pooled(up, lo), rel=1e-9)
        assert 0 <= r.p <= 1


def test_empty_arm_gives_null_t(spark):
    df = spark.createDataFrame([("a", "p", 1, "6", "m", 0.9), ("b", "p", 0, "6", "m", 0.8)],
                               "unit_test_assignment_log_id string, problem_id string, score int, "
                               "grade string, metric string, rate double")
    r = arm_tests(df).where(F.col("grade") == "6").first()
    assert r.n_lower == 0 and r.t is None and r.p is None and r.mean_lower is None
