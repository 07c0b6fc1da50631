"""Relative lifts, shared users of concurrent tests and the readout against NumPy and plain Python."""

import os
from collections import defaultdict

import numpy as np
import pytest

from cohortlab.plans import waitpage, waitpage_effects as effects
from cohortlab.plans.waitpage_spec import WAITPAGE_TEST


def test_lifts_equal_numpy_and_ignore_units(spark, sf001):
    units = waitpage.unit_metrics_by_user(spark, sf001).toPandas()
    got = {(r.group_name, r.metric): r for r in effects.relative_lift_intervals(spark, sf001).collect()}
    assert len(got) == 10
    for (arm, metric), r in got.items():
        a, c = (units[units.group_name == g][metric].astype(float).to_numpy() for g in (arm, "control"))
        error = np.sqrt(a.var(ddof=1) / len(a) / c.mean() ** 2 + a.mean() ** 2 * c.var(ddof=1) / len(c) / c.mean() ** 4)
        assert (r.n_arm, r.n_control) == (len(a), len(c))
        assert [r.lift, r.std_error, r.upper - r.lower] == pytest.approx([a.mean() / c.mean() - 1, error, 2 * 1.959964 * error])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_users_equal_a_count_by_hand(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    arms = defaultdict(lambda: defaultdict(set))
    for r in spark.read.parquet(os.path.join(data_dir, "assignments.parquet")).collect():
        if WAITPAGE_TEST.start <= r.dt <= WAITPAGE_TEST.end:
            arms[r.test_id][r.group_name].add(r.shunt_id)
    want = {}
    for other in arms.keys() - {WAITPAGE_TEST.test_id}:
        own = arms[WAITPAGE_TEST.test_id]
        table = {(g, h): len(own[g] & arms[other][h]) for g in own for h in arms[other]}
        row, column = defaultdict(int), defaultdict(int)
        for (g, h), n in table.items():
            row[g], column[h] = row[g] + n, column[h] + n
        cells = {k: n for k, n in table.items() if row[k[0]] and column[k[1]]}
        expected = {(g, h): row[g] * column[h] / sum(row.values()) for g, h in cells}
        chi = sum((n - expected[k]) ** 2 / expected[k] for k, n in cells.items())
        want |= {(other, *k): (n, expected[k], chi) for k, n in cells.items()}
    got = {(r.other_test, r.group_name, r.other_group): r for r in effects.concurrent_test_check(spark, data_dir).collect()}
    assert got.keys() == want.keys() and got
    for k, r in got.items():
        assert (r.users, r.expected, r.chi_square) == pytest.approx(want[k]) and (r.p_value is None or 0 <= r.p_value <= 1)


def test_step_down_correction_equals_a_loop(spark):
    values = [0.01, 0.04, 0.04, None, 0.03, 0.5, 0.9, 0.0001]
    got = effects.holm_adjusted(spark.createDataFrame([(v,) for v in values], "p_value double")).collect()
    known, highest, want = sorted(v for v in values if v is not None), 0.0, {None: None}
    for k, v in enumerate(known):
        highest = max(highest, min(1.0, (len(known) - k) * v))
        want.setdefault(v, highest)
    assert len(got) == len(values) and all(r.adjusted_p == pytest.approx(want[r.p_value]) for r in got)
