"""Random intercepts and prospect scores against a direct search in every area."""

import math
from collections import defaultdict

import numpy as np
import pytest

from cohortlab.models import glmm
from cohortlab.plans import glmm_models
from cohortlab.sources.tables import read_table


@pytest.mark.parametrize("family", [glmm.BINOMIAL, glmm.POISSON])
def test_group_modes_solve_their_equation_from_any_start(family):
    # made-up groups, among them very large, one-sided and empty-handed ones
    weight = np.array([1.0, 50.0, 1e7, 3.0, 3.0, 1e6])
    ysum = np.array([1.0, 0.0, 5e6, 3.0, 0.0, 1e6])
    for sigma in (0.0, 0.3, 5.0, 60.0):
        for eta in (-30.0, 0.0, 12.0):
            eta0, g = np.full(6, eta), np.arange(6)
            u = glmm.group_modes(eta0, g, 6, ysum, weight, sigma, family)
            for k in range(6):
                def rise(v):
                    x = eta + sigma * v
                    mean = weight[k] / (1 + math.exp(-x)) if family == glmm.BINOMIAL and x > -700 else 0.0 if family == glmm.BINOMIAL else math.exp(min(x, 700))
                    return sigma * (ysum[k] - mean) - v
                low, high = min(0.0, rise(0.0)), max(0.0, rise(0.0))
                for _ in range(2000):
                    middle = (low + high) / 2
                    low, high = (middle, high) if rise(middle) > 0 else (low, middle)
                assert u[k] == pytest.approx((low + high) / 2, rel=1e-6, abs=1e-9)


def test_prospects_equal_a_direct_search_per_area(spark, sf001):
    terms = {r.term: r.estimate for r in glmm_models.new_customer_glmm(spark, sf001).collect()}
    used = glmm_models.used_customers(read_table(spark, sf001, "customers")).collect()
    areas = defaultdict(list)
    for c in used:
        fixed = terms["(Intercept)"] + sum(terms[name] * c[name] for name in glmm_models.NEW_CUSTOMER_TERMS)
        areas[c.csduid].append((fixed, c.new_customer, c.cust_id))
    want = {}
    for members in areas.values():
        # the log density of an intercept v is concave: halve an interval by its slope
        slope = lambda v: sum(y - 1 / (1 + math.exp(-fixed - v)) for fixed, y, _ in members) - v / terms["sd_csduid"] ** 2
        low, high = -50.0, 50.0
        for _ in range(100):
            middle = (low + high) / 2
            low, high = (middle, high) if slope(middle) > 0 else (low, middle)
        want.update({cust_id: 1 / (1 + math.exp(-fixed - low)) for fixed, y, cust_id in members if y == 0})
    got = {r.cust_id: r.probability for r in glmm_models.new_line_prospects(spark, sf001).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_prospects_without_new_customers(spark, sf001, tmp_path):
    read_table(spark, sf001, "customers").where("line = 'Run'").write.parquet(f"{tmp_path}/customers.parquet")
    rows = glmm_models.new_line_prospects(spark, str(tmp_path)).collect()
    assert rows and all(r.probability is None for r in rows)
