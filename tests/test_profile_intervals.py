"""Profile intervals of a Poisson mixed model against a dense profile. All counts are made up."""

import math

import numpy as np
import pytest

from cohortlab.models import glmm
from cohortlab.plans.glmm_models import CHI2_1_95, profile_intervals


def model(between: float, rate_of_second: float, seed: int = 2):
    """Deviance of points (intercept, level, sd) over made-up counts of 12 groups with two levels."""
    rng = np.random.default_rng(seed)
    g = np.repeat(np.arange(12), 2)
    level = np.tile([0.0, 1.0], 12)
    exposure = rng.uniform(5, 40, 24)
    y = rng.poisson(exposure * np.where(level == 1, rate_of_second, 0.3) * np.exp(np.repeat(rng.normal(size=12), 2) * between)).astype(float)
    x = np.column_stack([np.ones(24), level])
    one = lambda point: glmm._group_deviance(x, g, 12, y, np.ones(24), np.log(exposure), point[:-1], abs(point[-1]), glmm.POISSON)
    return lambda points: np.array([one(np.asarray(p)) for p in points])


def fitted(evaluate):
    return glmm.minimise(evaluate, [np.array([-1.0, 0.0, 0.5])], [[0, 1, 2]])[0]


@pytest.mark.parametrize("between, reaches_zero", [(0.8, False), (0.0, True)])
def test_bounds_lie_where_a_dense_profile_crosses_the_cutoff(between, reaches_zero):
    evaluate = model(between, 0.6)
    state = fitted(evaluate)
    intervals = profile_intervals(evaluate, state, ["a", "b", "sd"])
    assert (intervals["sd"][0] == 0.0) == reaches_zero
    for j, name in enumerate(["a", "b", "sd"]):
        for side, bound in zip((-1, 1), intervals[name]):
            free = [i for i in range(3) if i != j]
            # walk a dense grid outwards, each point fitted from the last one
            theta, grid = state.theta.copy(), np.linspace(abs(state.theta[j]) if j == 2 else state.theta[j], bound + side * 0.05 * (bound != 0), 41)
            rises = []
            for value in grid:
                theta[j] = value
                theta = glmm.minimise(evaluate, [theta], [free])[0].theta.copy()
                rises.append(evaluate([theta])[0] - state.deviance)
            if bound == 0.0:
                assert rises[-1] <= CHI2_1_95 + 1e-6
            else:
                crossing = np.interp(CHI2_1_95, rises, grid)
                assert bound == pytest.approx(crossing, abs=2e-3)


def test_only_unreachable_bounds_are_missing():
    evaluate = model(0.5, 0.0)  # the second level never counts anything, so its rate may be as small as one likes
    intervals = profile_intervals(evaluate, fitted(evaluate), ["a", "b", "sd"])
    assert intervals["b"][0] is None and math.isfinite(intervals["b"][1]) and intervals["b"][1] < 0
    assert all(math.isfinite(v) for name in ("a", "sd") for v in intervals[name])


def test_all_bounds_take_few_passes_over_the_data():
    evaluate, passes = model(0.8, 0.6), []

    def counted(points):
        passes.append(len(points))
        return evaluate(points)

    profile_intervals(counted, fitted(evaluate), ["a", "b", "sd"])
    assert len(passes) <= 40
