"""Fits and random halvings on small rows made up for the tests."""

import numpy as np
import pytest

from cohortlab.models.glmm import minimise
from cohortlab.plans.customers import age_fit


def _fit(spark, rows):
    customers = spark.createDataFrame(rows, "new_customer int, age_shifted double")
    return {r["term"]: r for r in age_fit(customers).collect()}


def test_age_fit_with_an_empty_segment_keeps_two_degrees_of_freedom(spark):
    rows = _fit(spark, [(0, 1.0), (0, 2.0), (0, 6.0), (0, None)])
    assert rows["(Intercept)"].estimate == pytest.approx(3.0)
    assert rows["(Intercept)"].residual_variance == pytest.approx(14.0)
    assert rows["new_customer1"].estimate is None and rows["new_customer1"].p_value is None


def test_age_fit_of_one_customer_per_segment_has_estimates_only(spark):
    rows = _fit(spark, [(0, 4.0), (1, 9.0)])
    assert rows["(Intercept)"].estimate == pytest.approx(4.0)
    assert rows["new_customer1"].estimate == pytest.approx(5.0)
    assert rows["new_customer1"].std_error is None and rows["new_customer1"].residual_variance is None


def test_search_that_stops_on_a_slope_has_not_converged():
    bowl = minimise(lambda points: ((points - 3) ** 2).sum(1), [np.zeros(2)], [[0, 1]])[0]
    assert bowl.converged and np.allclose(bowl.theta, 3, atol=1e-4)
    # values near the start slope down, but every step of the line search leads up
    trap = lambda points: np.where(np.abs(points[:, 0]) < 2e-4, points[:, 0] + 1e-3 * points[:, 0] ** 2, 10.0)
    assert not minimise(trap, [np.zeros(1)], [[0]])[0].converged
