"""Order histories against reference SQL, and histories kept day by day against a loop over made-up records."""

import datetime
import os
import random

import pytest

from cohortlab.operators.history import add_snapshot, read_history, start_history
from cohortlab.plans.order_history import ORDER_HISTORY_SQL, order_history
from tests.helpers import assert_same, rows_of

DAY = datetime.date(2026, 1, 1)


def day(k):
    return DAY + datetime.timedelta(days=k)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_history_matches_reference_sql(spark, duck_factory, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(order_history(spark, data_dir), duck_factory(data_dir), ORDER_HISTORY_SQL)


@pytest.fixture(scope="module")
def records():
    # made-up records: states that return, NULLs, missing days and repeated rows
    pick = random.Random(2)
    rows = [(k, day(d), pick.choice(["new", "done", None]), pick.choice([1, None])) for k in range(40) for d in range(5) if pick.random() < 0.8]
    return rows + rows[:30]


def by_hand(rows):
    periods = []
    for key, start, *state in sorted(rows, key=lambda r: (r[0], r[1], *[(v is not None, v or 0) for v in r[2:]])):
        last = periods[-1] if periods and periods[-1][0] == key else None
        if last and last[5:] == state:
            last[4] += 1
            continue
        if last:
            last[3] = start
        periods.append([key, last[1] + 1 if last else 1, start, None, 1, *state])
    return sorted(map(tuple, periods), key=lambda r: r[:2])


def test_days_one_by_one_equal_all_at_once(spark, records, tmp_path):
    table = spark.createDataFrame(records, "id long, dt date, state string, flag int")
    read = lambda folder: sorted((tuple(r) for r in read_history(spark, folder).select("id", "version", "valid_from", "valid_to", "snapshots", "state", "flag").collect()),
                                 key=lambda r: r[:2])
    whole, daily = str(tmp_path / "whole"), str(tmp_path / "daily")
    start_history(table, whole, "id", day(4))
    start_history(table, daily, "id", day(0))
    for k in range(1, 5):
        add_snapshot(table, daily, "id", day(k))
        assert read(daily) == by_hand([r for r in records if r[1] <= day(k)])
    assert read(whole) == read(daily)
    add_snapshot(table, daily, "id", day(4))
    assert read(whole) == read(daily)
    with pytest.raises(ValueError):
        add_snapshot(table, daily, "id", day(2))


def test_a_day_that_stopped_part_way_leaves_the_history_before_it(spark, records, tmp_path):
    table, folder = spark.createDataFrame(records, "id long, dt date, state string, flag int"), str(tmp_path / "stopped")
    start_history(table, folder, "id", day(3))
    before = rows_of(read_history(spark, folder))
    # the made-up interruption: the ended periods of the next day are there, its open ones are not
    read_history(spark, folder).write.parquet(f"{folder}/closed/through={day(4)}")
    assert rows_of(read_history(spark, folder)) == before
    add_snapshot(table, folder, "id", day(4))
    assert sum(r.snapshots for r in read_history(spark, folder).collect()) == len(records)
