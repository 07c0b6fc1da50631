"""Linear mixed models with random intercepts, fitted by restricted maximum likelihood (REML).

With ``Z = [X, y]``, cell ``c`` holding ``n_c`` rows with column sums ``s_c``, and variance
ratios ``g1`` (block) and ``g2`` (cell) relative to the residual variance:

    d_c = 1 + n_c g2,   m_b = sum_c n_c / d_c,   u_b = sum_c s_c / d_c      (cells of block b)
    M   = Z'Z - sum_c (g2 / d_c) s_c s_c' - sum_b g1 / (1 + g1 m_b) u_b u_b'
    beta = M_xx^-1 M_xy,   r2 = M_yy - M_xy' beta,   sigma2 = r2 / (N - p)
    REML = sum_c ln d_c + sum_b ln(1 + g1 m_b) + ln det M_xx + (N - p)(1 + ln(2 pi sigma2))

A single random intercept is the case of one cell per group and ``g1 = 0``; its terms then
depend on a group only through its size, so Spark pre-sums ``s s'`` and the cross-products within
groups per group size, and the search over ``g2`` needs no further pass over the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


#: Logarithms above this have no double exponential; a search that gets here has no finite optimum.
MAX_LOG = 690.0


@dataclass
class MixedFit:
    beta: np.ndarray
    std_error: np.ndarray
    sigma2: float
    ratios: tuple          # variance ratios of the random effects to sigma2
    criterion: float       # minimised REML criterion (-2 restricted log-likelihood)
    converged: bool


def _solve(m: np.ndarray, p: int):
    mxx, mxy, myy = m[:p, :p], m[:p, p], m[p, p]
    sign, logdet = np.linalg.slogdet(mxx)
    if sign <= 0:
        return None
    inv = np.linalg.inv(mxx)
    beta = inv @ mxy
    r2 = float(myy - mxy @ beta)
    return beta, inv, r2, logdet


def reml_by_group_size(within: np.ndarray, sizes: np.ndarray, counts: np.ndarray, outer: np.ndarray,
                       n: int) -> MixedFit:
    """One random intercept. ``within`` sums the cross-products of the rows' deviations from their group's means, and
    ``outer[k]`` is the sum of ``s_g s_g'`` over the ``counts[k]`` groups of size ``sizes[k]``.

    Kept apart, both parts stay exact however much larger one is: ``M = within + sum_k outer_k / (n_k (1 + n_k g))``.
    The search runs over the log-odds of the groups' share of the variance, ``ln g``, and its range grows for as long as
    the criterion still falls at the upper end, so no ratio is out of reach.
    """
    p = within.shape[0] - 1

    def parts(g: float):
        m = within + np.tensordot(1.0 / (sizes * (1.0 + sizes * g)), outer, axes=1)
        solved = _solve(m, p)
        if solved is None or solved[2] <= 0:
            return None
        beta, inv, r2, logdet = solved
        sigma2 = r2 / (n - p)
        crit = float(np.sum(counts * np.log1p(sizes * g)) + logdet + (n - p) * (1 + math.log(2 * math.pi * sigma2)))
        return crit, beta, inv, sigma2

    def crit(log_g: float) -> float:
        r = parts(math.exp(log_g))
        return r[0] if r else math.inf

    high = 12.0
    while high < MAX_LOG and crit(high) < crit(high - 0.5):
        high += 12.0
    lo, hi = golden_bracket_minimise(crit, -25.0, high, points=int(2 * (high + 25)))
    g = math.exp((lo + hi) / 2)
    at_zero, best = parts(0.0), parts(g)
    if at_zero and (best is None or at_zero[0] <= best[0]):
        best, g = at_zero, 0.0
    crit_val, beta, inv, sigma2 = best
    return MixedFit(beta, np.sqrt(np.diag(inv) * sigma2), sigma2, (g,), crit_val, high < MAX_LOG)


def golden_bracket_minimise(f, lo: float, hi: float, steps: int = 120, points: int = 60):
    """Golden-section search after a coarse grid, for a criterion of one variable."""
    grid = np.linspace(lo, hi, points)
    vals = [f(x) for x in grid]
    i = int(np.argmin(vals))
    a, b = grid[max(i - 1, 0)], grid[min(i + 1, len(grid) - 1)]
    r = (math.sqrt(5) - 1) / 2
    c, d = b - r * (b - a), a + r * (b - a)
    fc, fd = f(c), f(d)
    for _ in range(steps):
        if fc < fd:
            b, d, fd = d, c, fc
            c = b - r * (b - a)
            fc = f(c)
        else:
            a, c, fc = c, d, fd
            d = a + r * (b - a)
            fd = f(d)
    return a, b


def nelder_mead(f, x0, step: float = 0.5, iters: int = 2000, tol: float = 1e-12):
    """Plain Nelder-Mead simplex minimisation; returns (x, f(x), converged)."""
    x0 = np.asarray(x0, dtype=float)
    k = len(x0)
    pts = [x0] + [x0 + step * np.eye(k)[i] for i in range(k)]
    vals = [f(p) for p in pts]
    for _ in range(iters):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) <= tol * (1 + abs(vals[0])) and np.max(np.abs(np.array(pts) - pts[0])) < 1e-9:
            return pts[0], vals[0], True
        centroid = np.mean(pts[:-1], axis=0)
        xr = centroid + (centroid - pts[-1])
        fr = f(xr)
        if fr < vals[0]:
            xe = centroid + 2 * (centroid - pts[-1])
            fe = f(xe)
            pts[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (pts[-1] - centroid)
            fcv = f(xc)
            if fcv < vals[-1]:
                pts[-1], vals[-1] = xc, fcv
            else:
                pts = [pts[0]] + [pts[0] + 0.5 * (p - pts[0]) for p in pts[1:]]
                vals = [vals[0]] + [f(p) for p in pts[1:]]
    order = np.argsort(vals)
    return pts[order[0]], vals[order[0]], False
