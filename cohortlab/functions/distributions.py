"""Tail probabilities and quantiles as JVM-side Column expressions.

Spark SQL has no ``erf`` or incomplete beta function, but Apache Commons Math ships with
Spark. ``reflect`` calls its static special functions row by row inside the executors, so
no Python worker is involved. NULL inputs give NULL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_ERF = "org.apache.commons.math3.special.Erf"


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def _guard(cond: Column, value: Column) -> Column:
    return F.when(cond, value)


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return _call(_BETA, "regularizedBeta", x, a, b)


def log_gamma(x: Column) -> Column:
    return _call(_GAMMA, "logGamma", x)


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided tail probability of Student's t: P(|T| >= |t|) on ``df`` degrees of freedom."""
    df = df.cast("double")
    x = df / (df + t * t)
    return _guard(t.isNotNull() & df.isNotNull() & (df > 0), regularized_beta(x, df / 2, F.lit(0.5)))


def chi2_upper(x: Column, df: Column) -> Column:
    """Upper tail probability of the chi-square distribution, P(X >= x)."""
    df = df.cast("double")
    return _guard(x.isNotNull() & df.isNotNull() & (df > 0),
                  F.when(x <= 0, F.lit(1.0)).otherwise(_call(_GAMMA, "regularizedGammaQ", df / 2, x / 2)))


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided tail probability of the standard normal, P(|Z| >= |z|)."""
    return _guard(z.isNotNull(), _call(_ERF, "erfc", F.abs(z) / F.lit(math.sqrt(2.0))))


def _t_cdf_upper_half(t: Column, df: Column) -> Column:
    """P(T <= t) for t >= 0."""
    return 1 - 0.5 * regularized_beta(df / (df + t * t), df / 2, F.lit(0.5))


def with_t_quantile(frame: DataFrame, p: float, df_col: str, out: str, iterations: int = 8) -> DataFrame:
    """Adds ``out``: the quantile of Student's t at probability ``p`` in (0.5, 1) on each row's df.

    Starts from the Cornish-Fisher expansion around the normal quantile and refines with
    Newton steps on the exact distribution function. Each step is its own projection, so
    the expression does not grow with the number of steps. The CDF is concave above 0,
    which makes the steps approach the root from below.
    """
    if not 0.5 < p < 1:
        raise ValueError("p must lie in (0.5, 1)")
    z = math.sqrt(2.0) * _erf_inv_py(2 * p - 1)
    d = F.col(df_col).cast("double")
    g1 = (z ** 3 + z) / 4
    g2 = (5 * z ** 5 + 16 * z ** 3 + 3 * z) / 96
    g3 = (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / 384
    tmp, logc = f"_{out}_t", f"_{out}_logc"
    frame = frame.withColumn(tmp, F.when(d > 0, F.lit(z) + g1 / d + g2 / (d * d) + g3 / (d * d * d)))
    frame = frame.withColumn(
        logc, log_gamma((d + 1) / 2) - log_gamma(d / 2) - 0.5 * F.log(d * F.lit(math.pi)))
    t = F.col(tmp)
    for _ in range(iterations):
        density = F.exp(F.col(logc) - (d + 1) / 2 * F.log1p(t * t / d))
        step = t - (_t_cdf_upper_half(t, d) - F.lit(p)) / density
        frame = frame.withColumn(tmp, F.greatest(step, F.lit(0.0)))
    return frame.withColumn(out, F.col(tmp)).drop(tmp, logc)


def _erf_inv_py(y: float) -> float:
    """Inverse error function for a driver-side constant (bisection; called once per query)."""
    lo, hi = -10.0, 10.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if math.erf(mid) < y:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2
