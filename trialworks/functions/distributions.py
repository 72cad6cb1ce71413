"""Probability functions for test results.

Spark SQL has no normal, t or chi-square distribution functions. The tails
below are vectorized pandas UDFs; jobs apply them only to result rows (one
row per test), never to subject-level rows. The normal quantile, which the
Shapiro-Wilk weights need once per rank, is a plain Column expression
(Wichura's algorithm AS 241) so it stays inside generated JVM code.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_EPS = 1e-15

# Executors may not have this package installed: ship the code of the
# functions that run inside Python workers with the task itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
_TINY = 1e-300
_MAX_ITER = 500


def normal_upper(z: float) -> float:
    """P(Z > z) for a standard normal Z."""
    if z is None or math.isnan(z):
        return math.nan
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz method)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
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
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_continued_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_continued_fraction(b, a, 1.0 - x) / b


def t_upper(t: float, df: float) -> float:
    """P(T > t) for Student's t with ``df`` (possibly fractional) degrees of freedom."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return math.nan
    if math.isinf(t):
        return 0.0 if t > 0 else 1.0
    half = 0.5 * incomplete_beta(df / 2.0, 0.5, df / (df + t * t))
    return half if t >= 0 else 1.0 - half


def _gamma_series(a: float, x: float) -> float:
    term = total = 1.0 / a
    ap = a
    for _ in range(_MAX_ITER * 20):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * _EPS:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_continued_fraction(a: float, x: float) -> float:
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_ITER * 20):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = b + an / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_upper(x: float, df: float) -> float:
    """P(X > x) for a chi-square variable with ``df`` degrees of freedom."""
    if x is None or df is None or math.isnan(x) or math.isnan(df) or df <= 0:
        return math.nan
    if x <= 0:
        return 1.0
    a, half_x = df / 2.0, x / 2.0
    if half_x < a + 1.0:
        return 1.0 - _gamma_series(a, half_x)
    return _gamma_continued_fraction(a, half_x)


def f_upper(f: float, df1: float, df2: float) -> float:
    """P(F > f) for an F variable with ``df1`` and ``df2`` degrees of freedom."""
    if any(math.isnan(v) for v in (f, df1, df2)) or df1 <= 0 or df2 <= 0:
        return math.nan
    return incomplete_beta(df2 / 2.0, df1 / 2.0, df2 / (df2 + df1 * f))


def _vectorize(fn, *series: pd.Series) -> pd.Series:
    values = [s.to_numpy(dtype="float64", na_value=np.nan) for s in series]
    out = np.array([fn(*row) for row in zip(*values)], dtype="float64")
    return pd.Series(out)


@F.pandas_udf(DoubleType())
def normal_upper_udf(z: pd.Series) -> pd.Series:
    return _vectorize(normal_upper, z)


@F.pandas_udf(DoubleType())
def t_upper_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorize(t_upper, t, df)


@F.pandas_udf(DoubleType())
def chi2_upper_udf(x: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorize(chi2_upper, x, df)


@F.pandas_udf(DoubleType())
def f_upper_udf(f: pd.Series, df1: pd.Series, df2: pd.Series) -> pd.Series:
    return _vectorize(f_upper, f, df1, df2)


def _nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def normal_upper_tail(z: Column) -> Column:
    """P(Z > z); NULL input gives NULL."""
    return F.when(z.isNotNull(), _nan_to_null(normal_upper_udf(z.cast("double"))))


def t_upper_tail(t: Column, df: Column) -> Column:
    return F.when(t.isNotNull() & df.isNotNull(),
                  _nan_to_null(t_upper_udf(t.cast("double"), df.cast("double"))))


def t_two_sided(t: Column, df: Column) -> Column:
    return F.least(F.lit(1.0), 2.0 * t_upper_tail(F.abs(t), df))


def chi2_upper_tail(x: Column, df: Column) -> Column:
    return F.when(x.isNotNull() & df.isNotNull(),
                  _nan_to_null(chi2_upper_udf(x.cast("double"), df.cast("double"))))


def f_upper_tail(f: Column, df1: Column, df2: Column) -> Column:
    return F.when(f.isNotNull() & df1.isNotNull() & df2.isNotNull(),
                  _nan_to_null(f_upper_udf(f.cast("double"), df1.cast("double"), df2.cast("double"))))


def _poly(x: Column, coefficients: list[float]) -> Column:
    """Horner evaluation, coefficients listed from the highest power down."""
    acc = F.lit(coefficients[0])
    for coef in coefficients[1:]:
        acc = acc * x + F.lit(coef)
    return acc


# Coefficients of Wichura's AS 241 (PPND16), highest power first: the
# numerator and denominator for |p - 0.5| <= 0.425, then for the tails with
# r = sqrt(-log(min(p, 1 - p))) below 5, then for r of 5 or more.
_CENTRAL_NUM = [2509.0809287301226727, 33430.575583588128105, 67265.770927008700853,
                45921.953931549871457, 13731.693765509461125, 1971.5909503065514427,
                133.14166789178437745, 3.387132872796366608]
_CENTRAL_DEN = [5226.495278852545925, 28729.085735721942674, 39307.89580009271061,
                21213.794301586595867, 5394.1960214247511077, 687.1870074920579083,
                42.313330701600911252, 1.0]
_NEAR_NUM = [7.7454501427834140764e-4, 0.0227238449892691845833, 0.24178072517745061177,
             1.27045825245236838258, 3.64784832476320460504, 5.7694972214606914055,
             4.6303378461565452959, 1.42343711074968357734]
_NEAR_DEN = [1.05075007164441684324e-9, 5.475938084995344946e-4, 0.0151986665636164571966,
             0.14810397642748007459, 0.68976733498510000455, 1.6763848301838038494,
             2.05319162663775882187, 1.0]
_FAR_NUM = [2.01033439929228813265e-7, 2.71155556874348757815e-5, 0.0012426609473880784386,
            0.026532189526576123093, 0.29656057182850489123, 1.7848265399172913358,
            5.4637849111641143699, 6.6579046435011037772]
_FAR_DEN = [2.04426310338993978564e-15, 1.4215117583164458887e-7, 1.8463183175100546818e-5,
            7.868691311456132591e-4, 0.0148753612908506148525, 0.13692988092273580531,
            0.59983220655588793769, 1.0]


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile of ``p`` in (0, 1) as a Column expression (AS 241)."""
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(r_central, _CENTRAL_NUM) / _poly(r_central, _CENTRAL_DEN)
    r = F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))
    near = _poly(r - F.lit(1.6), _NEAR_NUM) / _poly(r - F.lit(1.6), _NEAR_DEN)
    far = _poly(r - F.lit(5.0), _FAR_NUM) / _poly(r - F.lit(5.0), _FAR_DEN)
    tail = F.when(r <= 5.0, near).otherwise(far)
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when(F.abs(q) <= 0.425, central).otherwise(signed_tail)
