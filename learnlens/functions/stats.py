"""Two-sample t-test pieces.

Arm sizes, means and sums of squares are plain Spark aggregates. The only
thing Spark lacks is the Student-t tail probability, which needs the
regularised incomplete beta function; it runs as a pandas UDF over the few
already-aggregated rows (one per metric and grade), never over raw data.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

_EPS = 3e-16
_TINY = 1e-300
_MAX_ITER = 500


def _beta_cf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = 1.0
    d = 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, _MAX_ITER + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                     + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_cf(a, b, x) / a
    return 1.0 - front * _beta_cf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float | None:
    """Two-sided p-value of a Student-t statistic with df degrees of freedom."""
    if t is None or df is None or not df > 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    return regularized_beta(df / 2.0, 0.5, df / (df + t * t))


@pandas_udf(T.DoubleType())
def _p_value_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    out = [t_two_sided_p(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b))
           for a, b in zip(t, df)]
    return pd.Series(np.array([np.nan if v is None else v for v in out], dtype="float64"))


def t_p_value(t: Column, df: Column) -> Column:
    """Two-sided Student-t p-value as a column (NULL where t or df is NULL)."""
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0), _p_value_udf(t, df.cast("double")))


def pooled_t(n1: Column, mean1: Column, ss1: Column, n0: Column, mean0: Column, ss0: Column) -> Column:
    """Pooled-variance two-sample t from arm sizes, means and centred sums of squares.

    NULL when an arm is empty or n1 + n0 - 2 <= 0; +-inf when the pooled
    variance is 0 and the means differ; NULL when it is 0 and they agree.
    """
    df = n1 + n0 - 2
    sp2 = (ss1 + ss0) / df
    se = F.sqrt(sp2 * (F.lit(1.0) / n1 + F.lit(1.0) / n0))
    diff = mean1 - mean0
    return (F.when((n1 == 0) | (n0 == 0) | (df <= 0), F.lit(None).cast("double"))
            .when(sp2 > 0, diff / se)
            .when(diff > 0, F.lit(float("inf")))
            .when(diff < 0, F.lit(float("-inf")))
            .otherwise(F.lit(None).cast("double")))
