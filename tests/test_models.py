"""Least squares and mixed models on the balanced block design built here."""

import math

import numpy as np
import pytest

from cohortlab.models.mixed import reml_by_group_size
from cohortlab.plans.area_models import random_intercept_lmm
from cohortlab.models.blocks import (additive_coefficients, cell_patterns, reml_nested_patterns, solve_additive,
                                     within_block_sums)
from cohortlab.plans.field_trial import Trial, model_fits, variance_components

# A balanced 4 x 3 x 2 block design: yields of two plots per patch and treatment.
DESIGN = {
    "b1": {"A": (10, 12), "B": (15, 17), "C": (11, 14)},
    "b2": {"A": (14, 15), "B": (24, 22), "C": (15, 18)},
    "b3": {"A": (20, 23), "B": (25, 27), "C": (27, 26)},
    "b4": {"A": (9, 8), "B": (18, 15), "C": (10, 13)},
}


SCHEMA = "patch string, treatment string, yield double"


def _frame(spark, design):
    rows = [(b, t, float(v)) for b, ts in design.items() for t, vs in ts.items() for v in vs]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def trial(spark):
    return Trial(_frame(spark, DESIGN))


def test_residual_sums(trial):
    fits = model_fits(trial)
    assert fits["treatment"][2] == pytest.approx(650.25)
    assert fits["additive"][2] == pytest.approx(63.25)
    assert fits["interaction"][2] == pytest.approx(32.0)
    assert fits["interaction"][1] == 12
    assert fits["additive"][1] == 6


def test_likelihood_ratios(trial):
    rss = {m: v[2] for m, v in model_fits(trial).items()}
    assert 24 * math.log(rss["treatment"] / rss["additive"]) == pytest.approx(55.926283, abs=1e-6)
    assert 24 * math.log(rss["treatment"] / rss["interaction"]) == pytest.approx(72.278904, abs=1e-6)
    assert 24 * math.log(rss["additive"] / rss["interaction"]) == pytest.approx(16.352621, abs=1e-6)


def test_variance_components(trial):
    out = {r[0]: r for r in variance_components(trial)}
    assert out["block"][1] == pytest.approx(32.611111, abs=1e-6)
    assert out["interaction"][1] == pytest.approx(2.604167, abs=1e-6)
    assert out["residual"][1] == pytest.approx(2.666667, abs=1e-6)
    assert out["block"][2] == pytest.approx(31.743056, abs=1e-6)
    assert out["interaction"][2] == pytest.approx(1.270833, abs=1e-6)
    assert sum(r[3] for r in out.values()) == pytest.approx(1.0)


def _unbalanced(seed=3):
    """Random yields with unequal cells, one empty cell and a patch with a single plot."""
    rng = np.random.default_rng(seed)
    design = {}
    for b in range(9):
        design[f"p{b}"] = {t: tuple(float(v) for v in rng.normal(10 + b + 2 * i, 1.5, int(rng.integers(1, 5))))
                           for i, t in enumerate(["bare", "film", "straw"])}
    del design["p3"]["film"]
    design["p8"] = {"straw": (12.5,)}
    return design


def _dense_additive(design):
    patches = sorted(design)
    levels = sorted({t for ts in design.values() for t in ts})
    rows, y = [], []
    for b, ts in design.items():
        for t, vs in ts.items():
            for v in vs:
                rows.append([1.0] + [float(b == p) for p in patches[1:]] + [float(t == lv) for lv in levels[1:]])
                y.append(v)
    x, y = np.array(rows), np.array(y)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    r = y - x @ beta
    s2 = r @ r / (len(y) - x.shape[1])
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * s2)
    names = ["(Intercept)"] + [f"patch{p}" for p in patches[1:]] + [f"treatment{lv}" for lv in levels[1:]]
    return dict(zip(names, zip(beta, se))), float(r @ r)


def test_additive_fit_matches_dense_least_squares(spark):
    design = _unbalanced()
    trial = Trial(_frame(spark, design))
    want, rss = _dense_additive(design)
    assert model_fits(trial)["additive"][2] == pytest.approx(rss, rel=1e-9)
    fit = solve_additive(within_block_sums(trial.profiles, trial.k), trial.levels)
    got = {r.term: r for r in additive_coefficients(trial.profiles, fit).collect()}
    assert set(got) == set(want)
    for term, (est, se) in want.items():
        assert got[term].estimate == pytest.approx(est, abs=1e-8), term
        assert got[term].std_error == pytest.approx(se, abs=1e-8), term


def _dense_nested_criterion(design, g1, g2):
    levels = sorted({t for ts in design.values() for t in ts})
    xs, y, blk, cell = [], [], [], []
    for b, ts in design.items():
        for t, vs in ts.items():
            for v in vs:
                xs.append([1.0] + [float(t == lv) for lv in levels[1:]])
                y.append(v)
                blk.append(b)
                cell.append((b, t))
    x, y = np.array(xs), np.array(y)
    same_b = np.array([[a == c for c in blk] for a in blk], float)
    same_c = np.array([[a == c for c in cell] for a in cell], float)
    v = np.eye(len(y)) + g1 * same_b + g2 * same_c
    vi = np.linalg.inv(v)
    a = x.T @ vi @ x
    beta = np.linalg.solve(a, x.T @ vi @ y)
    r = y - x @ beta
    p = x.shape[1]
    s2 = r @ vi @ r / (len(y) - p)
    return np.linalg.slogdet(v)[1] + np.linalg.slogdet(a)[1] + (len(y) - p) * (1 + np.log(2 * np.pi * s2)), beta


def test_nested_reml_on_patterns_matches_dense_criterion(spark):
    design = _unbalanced(11)
    trial = Trial(_frame(spark, design))
    sums = within_block_sums(trial.profiles, trial.k)
    patterns = cell_patterns(trial.rows, "patch", "treatment", "yield", trial.levels, sums["grand_mean"])
    x_levels = np.eye(trial.k)
    x_levels[:, 0] = 1.0
    fit = reml_nested_patterns(patterns, x_levels, sums["ss"], int(sums["N"]))
    g1, g2 = fit.ratios
    crit, beta = _dense_nested_criterion(design, g1, g2)
    assert fit.criterion == pytest.approx(crit, abs=1e-7)
    assert np.allclose(fit.beta + np.r_[sums["grand_mean"], 0.0, 0.0], beta, atol=1e-7)
    for f1, f2 in ((0.9, 1.0), (1.1, 1.0), (1.0, 0.9), (1.0, 1.1)):
        assert _dense_nested_criterion(design, max(g1, 1e-6) * f1, max(g2, 1e-6) * f2)[0] >= crit - 1e-7


def test_nested_reml_matches_published_fit(spark, tmp_path):
    from cohortlab.plans import field_trial
    folder = tmp_path / "trial"
    folder.mkdir()
    _frame(spark, DESIGN).write.parquet(str(folder / "plots.parquet"))
    out = {r.term: r for r in field_trial.nested_block_lmm(spark, str(folder)).collect()}
    assert out["(Intercept)"].estimate == pytest.approx(13.875, abs=1e-6)
    assert out["treatmentB"].estimate == pytest.approx(6.5, abs=1e-6)
    assert out["treatmentC"].estimate == pytest.approx(2.875, abs=1e-6)
    assert out["reml_criterion"].estimate == pytest.approx(103.334491, abs=1e-5)
    assert out["sd_patch"].estimate ** 2 == pytest.approx(31.743056, rel=1e-5)


def test_random_intercept_reml_matches_dense_fit():
    rng = np.random.default_rng(5)
    groups = [(rng.normal() * 1.5, int(rng.integers(2, 9))) for _ in range(25)]
    x_rows, y, g_of = [], [], []
    for gi, (u, m) in enumerate(groups):
        for _ in range(m):
            x = float(rng.integers(0, 2))
            x_rows.append([1.0, x])
            y.append(2.0 + 0.7 * x + u + rng.normal())
            g_of.append(gi)
    X, y, g_of = np.array(x_rows), np.array(y), np.array(g_of)
    Z = np.column_stack([X, y])
    sums = np.array([Z[g_of == gi].sum(axis=0) for gi in range(len(groups))])
    sizes_per_group = np.bincount(g_of)
    sizes = np.unique(sizes_per_group)
    outer = np.array([sum(np.outer(s, s) for s, k in zip(sums, sizes_per_group) if k == n) for n in sizes])
    counts = np.array([(sizes_per_group == n).sum() for n in sizes], float)
    centred = Z - (sums / sizes_per_group[:, None])[g_of]
    fit = reml_by_group_size(centred.T @ centred, sizes.astype(float), counts, outer, len(y))

    def dense(lam):
        V = np.eye(len(y)) + lam * (g_of[:, None] == g_of[None, :])
        Vi = np.linalg.inv(V)
        A = X.T @ Vi @ X
        b = np.linalg.solve(A, X.T @ Vi @ y)
        r = y - X @ b
        s2 = r @ Vi @ r / (len(y) - 2)
        return np.linalg.slogdet(V)[1] + np.linalg.slogdet(A)[1] + (len(y) - 2) * (1 + np.log(2 * np.pi * s2)), b
    crit, beta = dense(fit.ratios[0])
    assert fit.criterion == pytest.approx(crit, abs=1e-8)
    assert np.allclose(fit.beta, beta, atol=1e-8)
    assert all(dense(fit.ratios[0] * f)[0] >= crit - 1e-9 for f in (0.9, 1.1))


@pytest.mark.parametrize("within", [20_000.0, 100.0, 10.0, 1.0, 0.001])
def test_random_intercept_finds_any_variance_ratio(spark, within):
    rng = np.random.default_rng(8)
    level = np.repeat(70_000 + rng.normal(size=200) * 20_000, 10)  # made-up incomes of 200 areas
    noise = rng.normal(size=2000) * within
    rows = spark.createDataFrame([(k // 10, float(k % 2), float(v)) for k, v in enumerate(level + noise)], "area int, x double, y double")
    fit, n, groups, degenerate, _, scale = random_intercept_lmm(rows, "y", ["x"], "area")
    assert (n, groups, degenerate, fit.converged) == (2000, 200, False, True)
    # in a balanced design with x balanced in every group, REML equals the variance analysis
    cells = (level + noise).reshape(200, 5, 2)
    slope = (cells[:, :, 1] - cells[:, :, 0]).mean()
    left = cells - slope * np.array([0, 1])
    mean_square = ((left - left.mean((1, 2), keepdims=True)) ** 2).sum() / (2000 - 200 - 1)
    between = left.mean((1, 2)).var(ddof=1) - mean_square / 10
    sigma = np.sqrt(fit.sigma2) * scale
    assert sigma == pytest.approx(np.sqrt(mean_square), rel=1e-4)
    assert sigma * np.sqrt(fit.ratios[0]) == pytest.approx(np.sqrt(between), rel=1e-4)


@pytest.mark.parametrize("design", [DESIGN, _unbalanced(11)], ids=["balanced", "unbalanced"])
def test_nested_reml_on_spark_matches_driver_fit(spark, tmp_path, design):
    from cohortlab.plans import field_trial
    folder = tmp_path / "trial"
    folder.mkdir()
    _frame(spark, design).write.parquet(str(folder / "plots.parquet"))
    on_driver = {r.term: r for r in field_trial.nested_block_lmm(spark, str(folder)).collect()}
    on_spark = {r.term: r for r in field_trial.nested_block_lmm(spark, str(folder), driver_patterns=0).collect()}
    assert set(on_driver) == set(on_spark)
    assert on_spark["reml_criterion"].estimate == pytest.approx(on_driver["reml_criterion"].estimate, abs=1e-7)
    for term, r in on_driver.items():
        assert on_spark[term].estimate == pytest.approx(r.estimate, rel=1e-4, abs=1e-4), term
