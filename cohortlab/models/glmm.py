"""Generalised linear mixed models with one random intercept, by the Laplace approximation.

Model: ``eta = X beta + offset + sigma u_g`` with ``u_g`` standard normal per group, binomial
(logit link) or Poisson (log link). Rows with equal group and predictors are first collapsed
on Spark to sums (trials and successes, or counts and exposure), the collapsed table is
partitioned by group and persisted, and every evaluation of the deviance is one Spark job.

Inside a task all groups of the partition are handled at once with NumPy: Newton steps find
each group's mode ``u_g``, and the group contributes
``-2 loglik_g(u_g) + u_g^2 + ln(1 + sigma^2 W_g)`` with ``W_g`` the summed working weights.
The same pass can give the deviance's exact gradient and Hessian, so a Newton step costs one evaluation of each group,
however many parameters there are; groups never leave their task.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.models import blas as _blas

BINOMIAL = "binomial"
_PINNED = _blas.single_thread_blas()

# The per-partition evaluator ships with its code, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
POISSON = "poisson"
#: Farthest that one Newton step moves a parameter; where the deviance is flat, the step itself says little.
LONGEST_STEP = 10.0


def _moments(eta: np.ndarray, ysum: np.ndarray, weight: np.ndarray, family: str) -> tuple[np.ndarray, np.ndarray]:
    """Expected sums and working weights at a linear predictor."""
    if family == BINOMIAL:
        p = 1.0 / (1.0 + np.exp(-np.maximum(eta, -700.0)))
        return weight * p, weight * p * (1.0 - p)
    mu = np.exp(np.minimum(eta, 700.0))
    return mu, mu


def group_modes(eta0: np.ndarray, g: np.ndarray, ngroups: int, ysum: np.ndarray, weight: np.ndarray, sigma: float,
                family: str) -> np.ndarray:
    """Most probable standardised intercept u of each group, where ``sigma sum(y - mu) = u``.

    The left side falls as u rises, so 0 and the difference there bound the root. Where a Newton step leaves the bounds
    or the last one gained too little, the bounds are halved instead, which ends at the root from any start.
    """
    def slope(u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean, w = _moments(eta0 + sigma * u[g], ysum, weight, family)
        return sigma * np.bincount(g, ysum - mean, ngroups) - u, 1.0 + sigma * sigma * np.bincount(g, w, ngroups)

    u = np.zeros(ngroups)
    rise, curve = slope(u)
    low, high, slow = np.minimum(rise, 0.0), np.maximum(rise, 0.0), np.zeros(ngroups, bool)
    while True:
        step = u + rise / curve
        step = np.where((step >= low) & (step <= high) & ~slow, step, (low + high) / 2)
        moved = np.abs(step - u) > 1e-12 * np.maximum(1.0, np.abs(u))
        u = step
        if not (moved & (high > low)).any():
            return u
        before, (rise, curve) = rise, slope(u)
        slow = np.abs(rise) > np.abs(before) / 2
        low, high = np.where(rise >= 0, u, low), np.where(rise <= 0, u, high)


def _group_deviance(x: np.ndarray, g: np.ndarray, ngroups: int, ysum: np.ndarray, weight: np.ndarray,
                    log_offset: np.ndarray, beta: np.ndarray, sigma: float, family: str) -> float:
    eta0 = x @ beta + log_offset
    u = group_modes(eta0, g, ngroups, ysum, weight, sigma, family)
    eta = eta0 + sigma * u[g]
    mean, w = _moments(eta, ysum, weight, family)
    ll = ysum * eta - (weight * np.logaddexp(0.0, eta) if family == BINOMIAL else mean)
    info = np.bincount(g, w, ngroups)
    return float(-2.0 * ll.sum() + (u * u).sum() + np.log1p(sigma * sigma * info).sum())


def _group_derivatives(x: np.ndarray, g: np.ndarray, ngroups: int, ysum: np.ndarray, weight: np.ndarray,
                       log_offset: np.ndarray, beta: np.ndarray, sigma: float, family: str) -> np.ndarray:
    """Deviance, gradient and Hessian (row by row) over ``(beta, sigma)``, one after another.

    The modes move with the parameters, by the implicit function theorem. A row's linear predictor then has
    the total derivative ``e = a + sigma u'`` with ``a = (x, u)``, and sums over groups become weighted sums over rows.
    """
    eta0 = x @ beta + log_offset
    u = group_modes(eta0, g, ngroups, ysum, weight, sigma, family)
    eta = eta0 + sigma * u[g]
    mean, w = _moments(eta, ysum, weight, family)
    ll = ysum * eta - (weight * np.logaddexp(0.0, eta) if family == BINOMIAL else mean)
    if family == BINOMIAL:
        p = 1.0 / (1.0 + np.exp(-np.maximum(eta, -700.0)))
        w1, w2 = w * (1.0 - 2.0 * p), w * (1.0 - 6.0 * p * (1.0 - p))
    else:
        w1, w2 = w, w

    def by_group(rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.bincount(g, column, ngroups) for column in rows.T])

    a = np.column_stack([x, u[g]])
    rest, info, info1 = (np.bincount(g, v, ngroups) for v in (ysum - mean, w, w1))
    spread = 1.0 + sigma * sigma * info
    s = np.zeros(a.shape[1])
    s[-1] = 1.0
    du = (np.outer(rest, s) - sigma * by_group(w[:, None] * a)) / spread[:, None]
    e = a + sigma * du[g]
    q, dinfo = by_group(w[:, None] * e), by_group(w1[:, None] * e)
    dspread = 2.0 * sigma * np.outer(info, s) + sigma * sigma * dinfo
    gradient = -2.0 * (ysum - mean) @ a + (dspread / spread[:, None]).sum(axis=0)

    def with_sigma(v: np.ndarray) -> np.ndarray:
        return np.outer(s, v) + np.outer(v, s)

    # second derivatives of a group's mode: -(s q' + q s' + sigma sum(w1 e e') + sigma info (s u' + u' s')) / spread
    pull = sigma * sigma * info1 / spread
    bend = pull / spread
    hessian = (2.0 * (w[:, None] * a).T @ e - 2.0 * np.outer(s, rest @ du) + 2.0 * (info / spread).sum() * np.outer(s, s)
               + 2.0 * sigma * with_sigma((dinfo / spread[:, None]).sum(axis=0))
               + e.T @ ((sigma * sigma * (w2 / spread[g] - bend[g] * w1))[:, None] * e)
               + with_sigma(pull @ du) - sigma * with_sigma(bend @ q) - sigma * sigma * with_sigma((bend * info) @ du)
               - (dspread / spread[:, None]).T @ (dspread / spread[:, None]))
    deviance = -2.0 * ll.sum() + (u * u).sum() + np.log1p(sigma * sigma * info).sum()
    return np.concatenate([[deviance], gradient, hessian.ravel()])


def _evaluator(points: np.ndarray, xcols: list[str], family: str, evaluate=_group_deviance, values: int = 1):
    def run(batches):
        frames = list(batches)
        out = np.zeros((len(points), values))
        if frames:
            pdf = pd.concat(frames, ignore_index=True)
            if len(pdf):
                g, uniq = pd.factorize(pdf["_g"])
                x = pdf[xcols].to_numpy(float)
                ysum = pdf["_ysum"].to_numpy(float)
                weight = pdf["_n"].to_numpy(float)
                log_offset = (np.log(pdf["_exposure"].to_numpy(float)) if family == POISSON
                              else np.zeros(len(pdf)))
                for k, theta in enumerate(points):
                    out[k] = evaluate(x, g, len(uniq), ysum, weight, log_offset, theta[:-1], abs(theta[-1]), family)
        yield pd.DataFrame({"k": np.arange(out.size, dtype=np.int64), "dev": out.ravel()})
    return run


@dataclass
class GlmmData:
    collapsed: DataFrame
    xcols: list
    family: str
    n_used: int
    n_groups: int


def prepare(rows: DataFrame, group: str, xs: Sequence[str], y: str, family: str,
            exposure: str | None = None, partitions: int | None = None) -> GlmmData:
    """Collapse rows with equal group and predictors, add an intercept, partition by group and persist."""
    xs = list(xs)
    keys = [F.col(group).alias("_g")] + [F.col(x).cast("double").alias(x) for x in xs]
    aggs = [F.count(F.lit(1)).cast("double").alias("_n"), F.sum(F.col(y).cast("double")).alias("_ysum")]
    if exposure:
        aggs.append(F.sum(F.col(exposure).cast("double")).alias("_exposure"))
    collapsed = rows.groupBy(*keys).agg(*aggs).withColumn("_one", F.lit(1.0))
    parts = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    collapsed = collapsed.repartition(parts, "_g").persist()
    stats = collapsed.agg(F.sum("_n"), F.count_distinct("_g")).first()
    return GlmmData(collapsed, ["_one"] + xs, family, int(stats[0] or 0), int(stats[1] or 0))


def _summed(data: GlmmData, points: np.ndarray, evaluate, values: int) -> np.ndarray:
    """Sums over all groups of the values that ``evaluate`` gives at each point, in one Spark job."""
    cols = ["_g", "_n", "_ysum"] + data.xcols[1:] + (["_exposure"] if data.family == POISSON else [])
    src = data.collapsed.select(*cols, "_one")
    run = _evaluator(np.asarray(points, float), data.xcols, data.family, evaluate, values)
    got = {r.k: r.dev for r in src.mapInPandas(run, "k long, dev double").groupBy("k").agg(F.sum("dev").alias("dev")).collect()}
    return np.array([got[k] for k in range(len(points) * values)]).reshape(len(points), values)


def deviances(data: GlmmData, points: np.ndarray) -> np.ndarray:
    """Laplace deviance at each parameter point ``(beta..., sigma)``, in one Spark job."""
    return _summed(data, points, _group_deviance, 1)[:, 0]


def derivatives(data: GlmmData, points: np.ndarray) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """Laplace deviance with its gradient and Hessian at each parameter point, in one Spark job."""
    q = len(data.xcols) + 1
    found = []
    for theta, row in zip(points, _summed(data, points, _group_derivatives, 1 + q + q * q)):
        gradient, hessian = row[1:1 + q], row[1 + q:].reshape(q, q)
        if theta[-1] < 0:  # the deviance is the same for either sign of sigma
            gradient[-1] *= -1
            hessian[-1, :-1] *= -1
            hessian[:-1, -1] *= -1
        found.append((float(row[0]), gradient, hessian))
    return found


def group_intercepts(data: GlmmData, theta: np.ndarray) -> DataFrame:
    """Most probable random intercept of every group at ``theta = (beta..., sigma)``: (_g, intercept), on the link's scale."""
    xcols, family, beta, sigma = data.xcols, data.family, np.asarray(theta[:-1], float), abs(float(theta[-1]))

    def run(batches):
        frames = [batch for batch in batches if len(batch)]
        if frames:
            rows = pd.concat(frames, ignore_index=True)
            g, groups = pd.factorize(rows["_g"])
            offset = np.log(rows["_exposure"].to_numpy(float)) if family == POISSON else 0.0
            u = group_modes(rows[xcols].to_numpy(float) @ beta + offset, g, len(groups), rows["_ysum"].to_numpy(float),
                            rows["_n"].to_numpy(float), sigma, family)
            yield pd.DataFrame({"_g": groups, "intercept": sigma * u})

    group_type = data.collapsed.schema["_g"].dataType.simpleString()
    return data.collapsed.mapInPandas(run, f"_g {group_type}, intercept double")


def _stencil(theta: np.ndarray, h: np.ndarray, free: list[int]) -> list[np.ndarray]:
    pts = [theta.copy()]
    for i in free:
        for s in (1, -1):
            p = theta.copy()
            p[i] += s * h[i]
            pts.append(p)
    for a, i in enumerate(free):
        for j in free[a + 1:]:
            for si, sj in ((1, 1), (1, -1), (-1, 1), (-1, -1)):
                p = theta.copy()
                p[i] += si * h[i]
                p[j] += sj * h[j]
                pts.append(p)
    return pts


def _derivatives(vals: np.ndarray, h: np.ndarray, free: list[int]):
    f0 = vals[0]
    m = len(free)
    grad, hess = np.zeros(m), np.zeros((m, m))
    pos = 1
    for a, i in enumerate(free):
        fp, fm = vals[pos], vals[pos + 1]
        pos += 2
        grad[a] = (fp - fm) / (2 * h[i])
        hess[a, a] = (fp - 2 * f0 + fm) / (h[i] ** 2)
    for a, i in enumerate(free):
        for b in range(a + 1, m):
            j = free[b]
            fpp, fpm, fmp, fmm = vals[pos:pos + 4]
            pos += 4
            hess[a, b] = hess[b, a] = (fpp - fpm - fmp + fmm) / (4 * h[i] * h[j])
    return f0, grad, hess


def _differences(batch_eval, thetas: list[np.ndarray], frees: list[list[int]]) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """Deviance, gradient and Hessian over each point's free parameters by finite differences, in one evaluation pass."""
    hs = [1e-4 * np.maximum(1.0, np.abs(theta)) for theta in thetas]
    stencils = [_stencil(theta, h, free) for theta, h, free in zip(thetas, hs, frees)]
    vals = batch_eval(np.array([p for stencil in stencils for p in stencil]))
    ends = np.cumsum([len(stencil) for stencil in stencils])
    return [_derivatives(part, h, free) for part, h, free in zip(np.split(vals, ends[:-1]), hs, frees)]


@dataclass
class NewtonState:
    theta: np.ndarray
    deviance: float
    hessian: np.ndarray
    converged: bool


def minimise(batch_eval, starts: list[np.ndarray], frees: list[list[int]], iterations: int = 40,
             tol: float = 1e-7, batch_derivatives=None) -> list[NewtonState]:
    """Damped Newton minimisation of several problems at once; ``batch_eval`` evaluates a list of points.

    Each round costs one evaluation pass for the derivatives at every current point, from ``batch_derivatives`` or else a
    finite-difference stencil. Only where a Newton step has raised the deviance, a second pass searches the way back for a
    shorter one. A problem has converged when a full Newton step could lower its deviance by next to nothing, whatever made
    the search stop.
    """
    thetas = [np.array(s, float) for s in starts]
    done = [False] * len(thetas)
    state: list[NewtonState | None] = [None] * len(thetas)
    steps: dict[int, tuple[np.ndarray, bool]] = {}
    for _ in range(iterations):
        active = [i for i in range(len(thetas)) if not done[i]]
        if not active:
            break
        current = [thetas[i] for i in active]
        if batch_derivatives:
            found = [(f0, grad[frees[i]], hess[np.ix_(frees[i], frees[i])] if len(frees[i]) < len(grad) else hess)
                     for i, (f0, grad, hess) in zip(active, batch_derivatives(np.array(current)))]
        else:
            found = _differences(batch_eval, current, [frees[i] for i in active])
        raised = []
        for i, (f0, grad, hess) in zip(active, found):
            before = state[i]
            if before and not f0 <= before.deviance:
                raised.append(i)
                continue
            state[i] = NewtonState(thetas[i].copy(), f0, hess, False)
            if not (np.isfinite(grad).all() and np.isfinite(hess).all()):
                done[i] = True
                continue
            lam = 0.0
            while True:
                try:
                    mat = hess + lam * np.eye(len(grad))
                    np.linalg.cholesky(mat)
                    break
                except np.linalg.LinAlgError:
                    lam = max(2 * lam, 1e-6 * (1 + np.abs(np.diag(hess)).max()))
            direction = -np.linalg.solve(mat, grad)
            gain = float(-grad @ direction)
            settled = gain <= 1e-6 + 1e-12 * abs(f0)
            direction *= min(1.0, LONGEST_STEP / max(np.max(np.abs(direction)), 1e-300))
            small = before and np.max(np.abs(thetas[i] - before.theta)) < tol * (1 + np.max(np.abs(thetas[i])))
            if small or (before and before.deviance - f0 < 1e-10):
                done[i], state[i].converged = True, settled
                continue
            steps[i] = direction, settled
            thetas[i][frees[i]] += direction
            if gain <= 1e-8 + 1e-13 * abs(f0):  # the last step gains half of this, too little to look at
                done[i], state[i] = True, NewtonState(thetas[i].copy(), f0 - gain / 2, hess, settled)
        if not raised:
            continue
        shares = 0.5 ** np.arange(1, 9)
        trials = []
        for i in raised:
            for share in shares:
                trials.append(state[i].theta.copy())
                trials[-1][frees[i]] += share * steps[i][0]
        vals = np.nan_to_num(batch_eval(np.array(trials)), nan=np.inf)
        for i, block, points in zip(raised, np.split(vals, len(raised)), np.split(np.array(trials), len(raised))):
            best, before = int(np.argmin(block)), state[i]
            thetas[i] = points[best].copy()
            if not before.deviance - block[best] > 1e-10 + 1e-13 * abs(before.deviance):
                done[i], before.converged = True, steps[i][1]
    return state


@dataclass
class GlmmFit:
    beta: np.ndarray
    std_error: np.ndarray
    sigma: float
    deviance: float
    converged: bool
    n_used: int
    n_groups: int


def fit(data: GlmmData, beta0: np.ndarray, sigma0: float = 1.0, iterations: int = 40) -> tuple[GlmmFit, NewtonState]:
    """Maximise the Laplace likelihood over (beta, sigma); standard errors from the inverse Hessian."""
    start = np.concatenate([np.asarray(beta0, float), [sigma0]])
    q = len(start)
    st = minimise(lambda pts: deviances(data, pts), [start], [list(range(q))], iterations,
                  batch_derivatives=lambda pts: derivatives(data, pts))[0]
    _, _, hessian = derivatives(data, np.array([st.theta]))[0]  # the state's own is from before the last step
    if np.isfinite(hessian).all():
        st.hessian = hessian
    cov = 2.0 * np.linalg.pinv(st.hessian)
    se = np.sqrt(np.maximum(np.diag(cov)[:-1], 0.0))
    return GlmmFit(st.theta[:-1], se, abs(st.theta[-1]), st.deviance, st.converged, data.n_used,
                   data.n_groups), st
