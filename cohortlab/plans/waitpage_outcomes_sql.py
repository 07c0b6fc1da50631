"""Reference SQL for the outcome jobs of the wait-page test, for DuckDB over views named like the input tables."""

from cohortlab.plans.waitpage_sql import BUILD_COHORT_SQL

CUSTOMER_PATIENCE_CURVES_SQL = f"""
WITH ended AS (
  SELECT group_name, order_id,
    CASE WHEN any_value(is_respond) = 1 THEN min(respond_duration) ELSE any_value(cancel_duration) END AS seconds,
    bool_or(is_respond = 0 AND order_status = 3 AND coalesce(cancel_type IN (31, 32), false)) AS gave_up
  FROM ({BUILD_COHORT_SQL}) c WHERE order_id IS NOT NULL GROUP BY ALL),
counted AS (
  SELECT group_name, seconds, count(*) FILTER (gave_up) AS cancelled, count(*) FILTER (NOT gave_up) AS cut_off
  FROM ended WHERE seconds IS NOT NULL GROUP BY ALL),
risk AS (
  SELECT a.group_name, a.seconds, CAST(sum(b.cancelled + b.cut_off) AS BIGINT) AS at_risk, a.cancelled, a.cut_off
  FROM counted a JOIN counted b ON a.group_name = b.group_name AND b.seconds >= a.seconds GROUP BY ALL)
SELECT *, product(1 - cancelled / at_risk) OVER (PARTITION BY group_name ORDER BY seconds) AS still_waiting FROM risk
"""

NEGOTIATION_OUTCOMES_SQL = f"""
WITH held AS (SELECT DISTINCT group_name, order_id, order_uuid, order_display_id, is_match, order_gmv_yuan
              FROM ({BUILD_COHORT_SQL}) c WHERE order_id IS NOT NULL),
offers AS (
  SELECT h.group_name, h.order_id, any_value(h.is_match) AS is_match, any_value(h.order_gmv_yuan) AS gmv,
    (SELECT min(datetime) FROM user_events e WHERE e.dt BETWEEN DATE '2026-03-02' AND DATE '2026-03-15' AND event = 'waitACK_report_click'
       AND attribute['module_name'] IN ('raise', 'raise_again') AND attribute['order_uuid'] = h.order_uuid) AS asked,
    (SELECT min(datetime) FROM driver_events e WHERE e.dt BETWEEN DATE '2026-03-02' AND DATE '2026-03-15' AND event = 'order_extra_price_popup_click'
       AND attribute['popup_name'] = 'bid' AND attribute['button_name'] = 'submit_bid' AND attribute['order_display_id'] = h.order_display_id) AS bid
  FROM held h GROUP BY ALL)
SELECT group_name, CASE WHEN asked IS NULL AND bid IS NULL THEN 'none' WHEN asked = bid THEN 'tie'
                        WHEN coalesce(asked < bid, bid IS NULL) THEN 'customer' ELSE 'driver' END AS first_offer,
  count(*), count(*) FILTER (o.is_match = 1), count(*) FILTER (o.is_match = 1) / count(*), coalesce(sum(gmv) FILTER (o.is_match = 1), 0.0),
  avg((epoch_us(least(asked, bid)) - epoch_us(s.create_time)) / 1e6)
FROM offers o JOIN order_snapshot s ON s.order_id = o.order_id AND s.dt = DATE '2026-03-15'
GROUP BY ALL
"""
