"""Patience curves, negotiations and order-level rate tests against reference SQL, plain Python and NumPy."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators.survival import survival_table
from cohortlab.plans import waitpage
from cohortlab.plans import waitpage_outcomes as outcomes
from cohortlab.plans import waitpage_outcomes_sql as sql
from tests.helpers import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, statement", [
    (outcomes.customer_patience_curves, sql.CUSTOMER_PATIENCE_CURVES_SQL),
    (outcomes.negotiation_outcomes, sql.NEGOTIATION_OUTCOMES_SQL)], ids=["patience", "negotiation"])
def test_matches_reference_sql(spark, duck_factory, data_root, folder, job, statement):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck_factory(data_dir), statement)


def test_survival_equals_a_computation_per_observation(spark):
    # made-up waits: ties of both kinds, a missing time, an unknown ending, and a group whose last one ends by the event
    rows = [("a", 5, True), ("a", 5, False), ("a", 5, True), ("a", 7, False), ("a", 9, None), ("a", 12, True), ("a", 12, False), ("a", None, True),
            ("b", 0, True), ("b", 3, False), ("b", 4, True), ("c", 1, False)]
    got = {(r.g, r.t): r for r in survival_table(spark.createDataFrame(rows, "g string, t int, hit boolean"), "g", "t", F.col("hit")).collect()}
    want = {}
    for g in "abc":
        seen, share = [(t, hit) for group, t, hit in rows if group == g and t is not None], 1.0
        for t in sorted({t for t, _ in seen}):
            risk, hits = sum(u >= t for u, _ in seen), sum(u == t and bool(hit) for u, hit in seen)
            share *= 1 - hits / risk
            want[g, t] = (risk, hits, sum(u == t for u, _ in seen) - hits, share)
    assert got.keys() == want.keys()
    for key, (risk, hits, cut, share) in want.items():
        assert (got[key].at_risk, got[key].events, got[key].censored) == (risk, hits, cut) and math.isclose(got[key].surviving, share, abs_tol=1e-12)


def test_ratio_tests_without_orders_or_control(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/order_snapshot.parquet").limit(0)
    # made-up users without any order
    users = spark.createDataFrame([("control", 1), ("variant_a", 2), ("variant_a", 3)], "group_name string, user_id long")
    rows = outcomes.ratio_tests(users, orders, outcomes.WAITPAGE_TEST).collect()
    assert len(rows) == 3 and all((r.users_arm, r.users_control, r.orders_arm, r.rate_arm, r.std_error, r.p_value) == (2, 1, 0, None, None, None) for r in rows)
    rows = outcomes.ratio_tests(users.where("group_name <> 'control'"), orders, outcomes.WAITPAGE_TEST).collect()
    assert len(rows) == 3 and all((r.users_control, r.orders_control, r.rate_control) == (0, 0, None) for r in rows)


def test_negotiated_orders_add_up_to_the_scorecard(spark, sf001):
    orders = {r[0]: r[1] for r in outcomes.negotiation_outcomes(spark, sf001).groupBy("group_name").agg(F.sum("orders")).collect()}
    assert orders == {r.group_name: r.order_num for r in waitpage.arm_scorecard(spark, sf001).collect()}
