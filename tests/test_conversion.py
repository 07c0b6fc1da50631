"""Funnel conversion shares and their two-proportion tests."""

import math
import os

import pytest

from cohortlab.operators.funnel import ORDERS, orders_reaching
from cohortlab.plans import waitpage
from cohortlab.plans.waitpage_spec import DRIVER_FUNNELS, USER_FUNNELS, WAITPAGE_TEST


def test_orders_reaching_counts_distinct_cohort_orders(spark):
    # made-up funnel matches and cohort orders for the test
    matches = spark.createDataFrame([
        ("f", "s1", "o1", 3), ("f", "s1", "o1", 1), ("f", "s1", "o2", 1), ("f", "s2", "o9", 1),
        ("f", "s2", "o3", 2)], "funnel string, step string, order_key string, events long")
    keys = spark.createDataFrame([
        ("ctl", "o1", 1), ("ctl", "o1", 2), ("var", "o2", 3), ("var", "o3", 4), ("ctl", "o3", 5)],
        "group_name string, order_key string, cohort_user long")
    got = sorted(tuple(r) for r in orders_reaching(matches, keys).collect())
    assert got == [("f", "s1", "ctl", 1), ("f", "s1", "var", 1), ("f", "s2", "ctl", 1), ("f", "s2", "var", 1)]


def test_conversion_z_matches_hand_computation(spark):
    reach = spark.createDataFrame([("f", "s", "ctl", 200, 30), ("f", "s", "var", 180, 45),
                                   ("f", "t", "ctl", 200, 0), ("f", "t", "var", 180, 0)],
                                  "funnel string, step string, group_name string, orders long, reached long")
    rows = {(r.step, r.group_name): r for r in waitpage.conversion_against_control(reach, "ctl").collect()}
    p = 75 / 380
    z = (45 / 180 - 30 / 200) / math.sqrt(p * (1 - p) * (1 / 180 + 1 / 200))
    assert rows[("s", "var")].z == pytest.approx(z, rel=1e-12)
    assert rows[("s", "var")].p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-9)
    assert rows[("s", "ctl")].z is None and rows[("s", "ctl")].control_share == pytest.approx(0.15)
    assert rows[("t", "var")].z is None and rows[("t", "var")].share == 0.0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conversion_agrees_with_step_counts(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    conv = waitpage.funnel_conversion_rates(spark, data_dir).collect()
    steps = {(f.name, s) for f in USER_FUNNELS + DRIVER_FUNNELS for s in f.step_names}
    arms = {r.group_name for r in conv}
    assert {(r.funnel, r.step) for r in conv} == steps and WAITPAGE_TEST.control_arm in arms
    assert len(conv) == len(steps) * len(arms)
    assert all(0 <= r.reached <= r.orders for r in conv)
    counts = {(r.funnel, r.step, r.group_name): r.actors
              for r in waitpage.funnel_step_counts(spark, data_dir).collect()}
    by_orders = {f.name for f in USER_FUNNELS + DRIVER_FUNNELS if f.actors == ORDERS}
    for r in conv:
        if r.funnel in by_orders:
            assert r.reached == counts.get((r.funnel, r.step, r.group_name), 0)
