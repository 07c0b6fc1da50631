"""The history of every order over its daily snapshots."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.history import PERIOD, add_snapshot, merge_periods, read_history, start_history
from cohortlab.plans.waitpage import JOB
from cohortlab.session import output_path
from cohortlab.sources.tables import read_table

_STATE = ("order_uuid, order_display_id, user_id, create_time, is_respond, is_match, is_tips_order, is_final_order, total_amt, order_gmv, "
          "cancel_ab_cnt, respond_ab_cnt, cancel_type, order_status, cancel_duration, is_bus_ib, is_bus_lc, app_revision, client_type")

#: The same history for DuckDB over a view named ``order_snapshot``.
ORDER_HISTORY_SQL = f"""
WITH states AS (SELECT order_id, dt, row({_STATE}) AS state, {_STATE} FROM order_snapshot),
changes AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(state) OVER w IS NOT DISTINCT FROM state THEN 0 ELSE 1 END AS opens
  FROM states WINDOW w AS (PARTITION BY order_id ORDER BY dt, {_STATE.replace(",", " NULLS FIRST,")} NULLS FIRST)),
numbered AS (
  SELECT *, CAST(sum(opens) OVER (PARTITION BY order_id ORDER BY dt, {_STATE.replace(",", " NULLS FIRST,")} NULLS FIRST
    ROWS UNBOUNDED PRECEDING) AS INTEGER) AS version FROM changes),
periods AS (SELECT order_id, version, min(dt) AS valid_from, count(*) AS snapshots, {_STATE} FROM numbered GROUP BY ALL)
SELECT order_id, version, valid_from, lead(valid_from) OVER (PARTITION BY order_id ORDER BY version) AS valid_to, snapshots, {_STATE} FROM periods
"""


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of every order and the days it held.

    All days but the last start the history and the last one is added to it, as a daily run would. Each call builds a new
    folder; daily runs keep one and call ``add_snapshot`` with the new day.
    """
    orders = read_table(spark, data_dir, "order_snapshot")
    last = orders.agg(F.max("dt")).first()[0]
    before = orders.where(F.col("dt") < F.lit(last)).agg(F.max("dt")).first()[0]
    state = [c for c in orders.columns if c not in ("order_id", "dt")]
    if before is None:
        rows = orders.withColumnRenamed("dt", "valid_from").withColumns({"version": F.lit(0), "snapshots": F.lit(1).cast("long")})
        return merge_periods(rows, "order_id").select("order_id", *PERIOD, *state)
    folder = f"{output_path(spark, JOB, data_dir, 'order_history')}/{uuid.uuid4().hex}"
    start_history(orders, folder, "order_id", before)
    add_snapshot(orders, folder, "order_id", last)
    return read_history(spark, folder).select("order_id", *PERIOD, *state)
