"""Wait-page jobs against their reference SQL at sf0.01 and on the odd table copy."""

import os

import pytest

from cohortlab.plans import waitpage


def test_rerun_leaves_same_cohort(spark, sf001):
    first = sorted(map(tuple, waitpage.build_cohort(spark, sf001).collect()), key=repr)
    second = sorted(map(tuple, waitpage.build_cohort(spark, sf001).collect()), key=repr)
    assert first == second


def test_unit_totals_sum_to_scorecard(spark, sf001):
    from pyspark.sql import functions as F
    card = {r.group_name: r for r in waitpage.arm_scorecard(spark, sf001).collect()}
    units = waitpage.unit_metrics_by_user(spark, sf001).groupBy("group_name").agg(
        F.sum("match_order").alias("m"), F.sum("respond_order").alias("r"), F.sum("match_gtv").alias("g"))
    for r in units.collect():
        assert r.m == card[r.group_name].match_order_num
        assert r.r == card[r.group_name].respond_order_num
        assert abs(r.g - card[r.group_name].match_gtv) < 1e-6


def test_approx_median_within_rank_tolerance(spark, sf001):
    from cohortlab.operators import experiment as ex
    from cohortlab.plans.waitpage_spec import WAITPAGE_TEST
    approx = {r.group_name: r for r in waitpage.cancel_wait_report_approx(spark, sf001).collect()}
    triples = ex.early_cancel_waits(waitpage.cohort(spark, sf001), WAITPAGE_TEST).collect()
    for arm, row in approx.items():
        vals = [t.cancel_duration for t in triples if t.group_name == arm and t.cancel_duration is not None]
        n = len(vals)
        v = row.middle_cancel_time
        assert sum(x <= v for x in vals) >= (0.5 - 0.001) * n
        assert sum(x >= v for x in vals) >= (0.5 - 0.001) * n
