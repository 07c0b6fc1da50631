"""Ordinary least squares from aggregated cross-products."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class LinearFit:
    terms: list
    estimate: np.ndarray      # NaN where a coefficient is not estimable
    std_error: np.ndarray
    n_used: int
    rank: int
    rss: float

    @property
    def df_resid(self) -> int:
        return self.n_used - self.rank

    @property
    def residual_variance(self) -> float | None:
        return self.rss / self.df_resid if self.df_resid > 0 else None


def solve_normal_equations(xtx: np.ndarray, xty: np.ndarray, yty: float, n: int, terms: list,
                           tol: float = 1e-9) -> LinearFit:
    """Least squares from X'X, X'y and y'y, dropping aliased columns in order (as R's ``lm`` does).

    An incremental Cholesky factorisation keeps a column when its squared distance from the
    span of the kept columns exceeds ``tol`` times its own squared norm.
    """
    p = xtx.shape[0]
    keep: list[int] = []
    chol = np.zeros((0, 0))
    for j in range(p):
        a_jj = xtx[j, j]
        if a_jj <= 0:
            continue
        if keep:
            l_vec = np.linalg.solve(chol, xtx[keep, j]) if len(keep) else np.zeros(0)
            d = a_jj - float(l_vec @ l_vec)
        else:
            l_vec, d = np.zeros(0), a_jj
        if d > tol * a_jj:
            k = len(keep)
            grown = np.zeros((k + 1, k + 1))
            grown[:k, :k] = chol
            grown[k, :k] = l_vec
            grown[k, k] = np.sqrt(d)
            chol = grown
            keep.append(j)
    est = np.full(p, np.nan)
    se = np.full(p, np.nan)
    if keep:
        inv_l = np.linalg.inv(chol)
        inv = inv_l.T @ inv_l
        b = inv @ xty[keep]
        rss = float(max(yty - b @ xty[keep], 0.0))
        rank = len(keep)
        sigma2 = rss / (n - rank) if n > rank else np.nan
        est[keep] = b
        se[keep] = np.sqrt(np.maximum(np.diag(inv) * sigma2, 0.0))
    else:
        rss = float(yty)
    return LinearFit(terms, est, se, n, len(keep), rss)


def ols(df: DataFrame, y: str, xs: Sequence[str]) -> LinearFit:
    """Least squares of ``y`` on an intercept and numeric columns ``xs``; rows with a NULL are dropped.

    One aggregate computes every cross-product; ``y`` is centred on a first-pass mean so the
    sums of squares keep their precision.
    """
    xs = list(xs)
    rows = df.select(F.col(y).cast("double").alias("_y"), *[F.col(x).cast("double").alias(x) for x in xs]).dropna()
    ybar = rows.agg(F.avg("_y")).first()[0] or 0.0
    cols = ["_one"] + xs + ["_yc"]
    z = rows.select(F.lit(1.0).alias("_one"), *xs, (F.col("_y") - F.lit(ybar)).alias("_yc"))
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    agg = z.agg(F.count(F.lit(1)).alias("n"),
                *[F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"s{i}_{j}") for i, j in pairs]).first()
    k = len(cols)
    m = np.zeros((k, k))
    for i, j in pairs:
        m[i, j] = m[j, i] = agg[f"s{i}_{j}"] or 0.0
    fit = solve_normal_equations(m[:-1, :-1], m[:-1, -1], m[-1, -1], int(agg["n"]), ["(Intercept)"] + xs)
    if not np.isnan(fit.estimate[0]):
        fit.estimate[0] += ybar
    return fit


def factor_levels(df: DataFrame, column: str) -> list:
    """Sorted distinct non-NULL levels of a factor; the first is the baseline."""
    return [r[0] for r in df.where(F.col(column).isNotNull()).select(column).distinct().orderBy(column).collect()]
