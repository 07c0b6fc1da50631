"""Laplace-approximated mixed models on data made up for the test with known effects."""

import math

import numpy as np
import pytest

from cohortlab.models import glmm


def _direct_deviance(groups, beta, sigma, family):
    """Laplace deviance with each group's mode found by golden-section search on its own log density."""
    total = 0.0
    for x, y, n, off in groups:
        def logdens(u):
            eta = x @ beta + off + sigma * u
            ll = (y * eta - n * np.logaddexp(0, eta)) if family == glmm.BINOMIAL else (y * eta - np.exp(eta))
            return ll.sum() - u * u / 2
        a, b = -20.0, 20.0
        r = (math.sqrt(5) - 1) / 2
        for _ in range(200):
            c, d = b - r * (b - a), a + r * (b - a)
            if logdens(c) > logdens(d):
                b = d
            else:
                a = c
        u = (a + b) / 2
        eta = x @ beta + off + sigma * u
        if family == glmm.BINOMIAL:
            p = 1 / (1 + np.exp(-eta))
            w = (n * p * (1 - p)).sum()
        else:
            w = np.exp(eta).sum()
        total += -2 * (logdens(u) + u * u / 2) + u * u + math.log1p(sigma * sigma * w)
    return total


def _made_up(family, seed=4, groups=30):
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        u = rng.normal() * 0.8
        for _ in range(int(rng.integers(3, 25))):
            x1 = float(rng.normal())
            eta = -0.5 + 0.9 * x1 + u
            if family == glmm.BINOMIAL:
                rows.append((f"a{g}", x1, float(rng.random() < 1 / (1 + math.exp(-eta))), 1.0))
            else:
                d = float(rng.uniform(0.5, 3))
                rows.append((f"a{g}", x1, float(rng.poisson(d * math.exp(eta))), d))
    return rows


def _groups(rows):
    out = {}
    for g, x1, y, d in rows:
        out.setdefault(g, []).append((x1, y, d))
    res = []
    for vals in out.values():
        x = np.array([[1.0, v[0]] for v in vals])
        res.append((x, np.array([v[1] for v in vals]), np.ones(len(vals)), np.log(np.array([v[2] for v in vals]))))
    return res


@pytest.mark.parametrize("family", [glmm.BINOMIAL, glmm.POISSON])
def test_deviance_matches_direct_laplace(spark, family):
    rows = _made_up(family)
    df = spark.createDataFrame(rows, "g string, x1 double, y double, d double")
    data = glmm.prepare(df, "g", ["x1"], "y", family, exposure="d" if family == glmm.POISSON else None)
    points = np.array([[-0.5, 0.9, 0.8], [0.1, 0.3, 0.2], [-1.0, 1.2, 1.5]])
    got = glmm.deviances(data, points)
    groups = _groups(rows)
    if family == glmm.BINOMIAL:
        groups = [(x, y, n, np.zeros(len(y))) for x, y, n, _ in groups]
    want = [_direct_deviance(groups, p[:-1], p[-1], family) for p in points]
    assert np.allclose(got, want, rtol=1e-9, atol=1e-6)
    data.collapsed.unpersist()


@pytest.mark.parametrize("family", [glmm.BINOMIAL, glmm.POISSON])
def test_fit_is_a_minimum_and_does_not_depend_on_partitioning(spark, family):
    rows = _made_up(family, seed=9, groups=40)
    df = spark.createDataFrame(rows, "g string, x1 double, y double, d double")
    exposure = "d" if family == glmm.POISSON else None
    fits = []
    for parts in (2, 7):
        data = glmm.prepare(df, "g", ["x1"], "y", family, exposure=exposure, partitions=parts)
        fitted, _ = glmm.fit(data, np.zeros(2), 0.5)
        data.collapsed.unpersist()
        fits.append(fitted)
    a, b = fits
    assert a.converged and b.converged
    assert np.allclose(a.beta, b.beta, atol=1e-6) and abs(a.sigma - b.sigma) < 1e-6
    groups = _groups(rows)
    if family == glmm.BINOMIAL:
        groups = [(x, y, n, np.zeros(len(y))) for x, y, n, _ in groups]
    best = _direct_deviance(groups, a.beta, a.sigma, family)
    for i in range(3):
        for step in (-0.02, 0.02):
            theta = np.concatenate([a.beta, [a.sigma]])
            theta[i] += step
            assert _direct_deviance(groups, theta[:2], theta[2], family) >= best - 1e-6
    assert 0.4 < a.beta[1] < 1.4 and a.sigma > 0.2


@pytest.mark.parametrize("family", [glmm.BINOMIAL, glmm.POISSON])
def test_derivatives_match_finite_differences(spark, family):
    df = spark.createDataFrame(_made_up(family), "g string, x1 double, y double, d double")
    data = glmm.prepare(df, "g", ["x1"], "y", family, exposure="d" if family == glmm.POISSON else None)
    points = [np.array([-0.5, 0.9, 0.8]), np.array([0.1, 0.3, -0.4]), np.array([-1.0, 1.2, 0.0])]
    wanted = glmm._differences(lambda p: glmm.deviances(data, p), points, [[0, 1, 2]] * 3)
    for got, want in zip(glmm.derivatives(data, np.array(points)), wanted, strict=True):
        for a, b in zip(got, want, strict=True):
            assert np.allclose(a, b, rtol=1e-5, atol=1e-3)
    data.collapsed.unpersist()
