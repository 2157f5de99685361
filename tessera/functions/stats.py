"""Student t tail probabilities as a vectorised column function.

Spark has no t distribution, so the two-sided p-value is computed in a pandas
UDF from the regularised incomplete beta function:
``p = I_x(df / 2, 1 / 2)`` with ``x = df / (df + t^2)``.  The UDF only ever
runs on already-aggregated rows (one per test), never on raw data.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def _betacf(a: float, b: float, x: float, eps: float = 1e-15) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz method).

    The number of terms that it needs grows with the root of the larger parameter.
    """
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 300 + int(10 * math.sqrt(max(a, b)))):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def regularized_beta(x: float, a: float, b: float) -> float:
    """I_x(a, b) for 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float | None, df: float | None) -> float | None:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or not math.isfinite(t) or df <= 0:
        return None
    x = df / (df + t * t)
    return min(1.0, max(0.0, regularized_beta(x, df / 2.0, 0.5)))


@F.pandas_udf(DoubleType())
def _t_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    out = np.full(len(t), np.nan)
    for i, (tv, dv) in enumerate(zip(t.to_numpy(dtype=float), df.to_numpy(dtype=float))):
        if not (np.isnan(tv) or np.isnan(dv)):
            p = t_two_sided_p(float(tv), float(dv))
            out[i] = np.nan if p is None else p
    return pd.Series(out)


def t_test_p(t: Column, df: Column) -> Column:
    """Two-sided Student t p-value column; NULL when t or df is NULL."""
    p = _t_p_udf(t.cast("double"), df.cast("double"))
    return F.when(t.isNotNull() & df.isNotNull(), F.nanvl(p, F.lit(None).cast("double")))
