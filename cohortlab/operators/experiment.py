"""Cohort construction and order-level reports of an A/B test.

The cohort is one row per distinct (arm, user, order, detail record, bid) combination, so an
order can span many rows. Reports therefore reduce to order grain before they sum money or
count events; summing the cohort directly would multiply revenue by the number of bids.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.expressions import meets_minimum, ratio, seconds_between, version_code
from cohortlab.sources.tables import scan_date_range, scan_snapshot


@dataclass(frozen=True)
class ExperimentSpec:
    """Parameters of one A/B test: which assignments, orders and events belong to it."""

    test_id: int
    start: _dt.date
    end: _dt.date
    snapshot: _dt.date
    minimums: dict = field(default_factory=dict)
    user_events: tuple = ()
    driver_events: tuple = ()
    early_cancel_types: tuple = (31, 32)
    cancelled_status: int = 3
    bid_wait_seconds: int = 60
    control_arm: str = "control"

    def window_start_ts(self) -> Column:
        return F.lit(self.start.isoformat() + " 00:00:00").cast("timestamp_ntz")

    def window_end_ts(self) -> Column:
        return F.lit((self.end + _dt.timedelta(days=1)).isoformat() + " 00:00:00").cast("timestamp_ntz")

    def created_in_window(self, column: str = "create_time") -> Column:
        """Creation date in the window, written as a timestamp range so Parquet can skip row groups."""
        c = F.col(column)
        return (c >= self.window_start_ts()) & (c < self.window_end_ts())


# ---------------------------------------------------------------- inputs

def eligible_assignments(assignments: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Distinct (arm, user, client, version code) rows that pass window, test id and version gate."""
    rows = scan_date_range(assignments, spec.start, spec.end).where(F.col("test_id") == spec.test_id)
    coded = rows.select("group_name", "shunt_id", "client_id",
                        version_code("app_version").alias("version_code"))
    return coded.where(meets_minimum("version_code", "client_id", spec.minimums)).distinct()


QUARANTINE_REASON = {
    "null_client": "client_id is NULL",
    "unknown_client": "client_id has no version minimum",
    "bad_version": "app_version does not give a version code",
    "below_minimum": "version code under the client's minimum",
}


def quarantine_assignments(assignments: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Window rows of the test that fail the version gate, each with the first reason that applies."""
    rows = scan_date_range(assignments, spec.start, spec.end).where(F.col("test_id") == spec.test_id)
    code = version_code("app_version")
    client = F.col("client_id")
    reason = (F.when(client.isNull(), "null_client")
              .when(~client.isin(list(spec.minimums)), "unknown_client")
              .when(code.isNull(), "bad_version")
              .when(~meets_minimum(code, client, spec.minimums), "below_minimum"))
    return (rows.select("group_name", "shunt_id", "test_id", "app_version", "client_id", "dt",
                        reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def snapshot_orders(orders: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Snapshot-day orders created in the window that pass the business-line and revision filters."""
    day = scan_snapshot(orders, spec.snapshot)
    return day.where(spec.created_in_window()
                     & (F.col("is_bus_ib") == 1) & (F.col("is_bus_lc") == 1)
                     & meets_minimum("app_revision", "client_type", spec.minimums))


def _detail_records(details: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Distinct detail columns the cohort carries, one set per distinct record of an order."""
    day = scan_snapshot(details, spec.snapshot).where(spec.created_in_window() & (F.col("is_bus_lc") == 1))
    type_code = F.when((F.col("is_a_of_ab_order") == 0) & (F.col("order_subset") == 2), 2).otherwise(1)
    return day.select(
        F.col("order_id").alias("detail_order_id"),
        type_code.alias("detail_type"),
        "is_cancel", "is_prepay",
        seconds_between("pre_pay_time", "cancel_time").alias("cancel_pay_duration"),
        "respond_duration", "order_subset",
    ).distinct()


def _bid_records(bids: DataFrame, spec: ExperimentSpec) -> DataFrame:
    return (scan_snapshot(bids, spec.snapshot)
            .select(F.col("order_uuid").alias("bid_order_uuid"), "apply_status", "driver_id", "result_status")
            .distinct())


COHORT_COLUMNS = [
    "group_name", "user_id", "order_id", "is_respond", "is_match", "total_amt_yuan", "order_gmv_yuan",
    "cancel_ab_cnt", "respond_ab_cnt", "is_tips_order", "cancel_type", "order_status", "dt",
    "is_final_order", "order_display_id", "order_uuid", "cancel_duration", "is_a_of_ab_order",
    "is_cancel", "is_prepay", "cancel_pay_duration", "respond_duration", "order_subset",
    "apply_status", "driver_id", "result_status",
]

ORDER_SIDE_COLUMNS = COHORT_COLUMNS[1:]


def order_facts(orders: DataFrame, details: DataFrame, bids: DataFrame | None, spec: ExperimentSpec) -> DataFrame:
    """Qualifying orders with their detail records and bids, before users are attached.

    Joining orders to details and bids first keeps NULL keys out of both joins: every
    order row has its ids, so no partition collects the users without orders.
    Orders are unique per snapshot day, and details and bids are de-duplicated on the
    columns the cohort keeps, so the result is already distinct. Without ``bids`` the bid columns are left out.
    """
    o = snapshot_orders(orders, spec)
    joined = o.join(_detail_records(details, spec), o.order_id == F.col("detail_order_id"), "left")
    if bids is not None:
        joined = joined.join(_bid_records(bids, spec), o.order_uuid == F.col("bid_order_uuid"), "left")
    return joined.select(
        "user_id", "order_id", "is_respond", "is_match",
        (F.col("total_amt") / 100.0).alias("total_amt_yuan"),
        (F.col("order_gmv") / 100.0).alias("order_gmv_yuan"),
        "cancel_ab_cnt", "respond_ab_cnt", "is_tips_order", "cancel_type", "order_status",
        F.to_date("create_time").alias("dt"),
        "is_final_order", "order_display_id", "order_uuid", "cancel_duration",
        F.coalesce(F.col("detail_type"), F.lit(1)).alias("is_a_of_ab_order"),
        "is_cancel", "is_prepay", "cancel_pay_duration", "respond_duration", "order_subset",
        *([] if bids is None else ["apply_status", "driver_id", "result_status"]),
    )


def arm_users(assignments: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Distinct (arm, user) pairs of the test; a user logged in two arms belongs to both."""
    return (eligible_assignments(assignments, spec)
            .select("group_name", F.col("shunt_id").alias("user_id")).distinct())


def cohort_with_orders(users: DataFrame, facts: DataFrame) -> DataFrame:
    """Cohort rows of users who have qualifying orders (inner join on the user id).

    An inner join lets adaptive execution split a user with a very large number of orders
    across tasks, which an outer join could not do for its right side.
    """
    return users.join(facts, "user_id", "inner").select("group_name", *facts.columns)


def cohort_without_orders(users: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per (arm, user) without a qualifying order: order columns NULL, order type 1."""
    ordering = facts.select("user_id").distinct()
    lonely = users.join(ordering, "user_id", "left_anti")
    schema = {f.name: f.dataType for f in facts.schema.fields}
    filler = {c: F.lit(None).cast(schema[c]) for c in ORDER_SIDE_COLUMNS[1:]}
    filler["is_a_of_ab_order"] = F.lit(1).cast(schema["is_a_of_ab_order"])
    return lonely.select("group_name", "user_id", *[v.alias(k) for k, v in filler.items()])


ORDER_LEVEL_COLUMNS = [
    "group_name", "user_id", "order_id", "is_respond", "is_match", "total_amt_yuan", "order_gmv_yuan",
    "cancel_ab_cnt", "respond_ab_cnt", "is_tips_order", "cancel_type", "order_status", "dt", "is_final_order",
    "order_display_id", "order_uuid", "cancel_duration",
]


def order_level_cohort(users: DataFrame, orders: DataFrame, spec: ExperimentSpec,
                       with_orderless_users: bool = True) -> DataFrame:
    """The cohort's order-level columns at (arm, order) grain, without the detail and bid joins.

    Detail records and bids only repeat an order's row, so every report that first reduces
    the cohort to distinct order-level rows gets the same rows from users joined to orders
    alone. Orders are unique per snapshot day and users are distinct per arm, so the join
    is already one row per (arm, order) and needs no de-duplication. With
    ``with_orderless_users`` each (arm, user) without an order adds one row of NULLs.
    """
    o = snapshot_orders(orders, spec).select(
        "user_id", "order_id", "is_respond", "is_match",
        (F.col("total_amt") / 100.0).alias("total_amt_yuan"),
        (F.col("order_gmv") / 100.0).alias("order_gmv_yuan"),
        "cancel_ab_cnt", "respond_ab_cnt", "is_tips_order", "cancel_type", "order_status",
        F.to_date("create_time").alias("dt"), "is_final_order", "order_display_id", "order_uuid",
        "cancel_duration")
    rows = users.join(o, "user_id", "inner").select(*ORDER_LEVEL_COLUMNS)
    if not with_orderless_users:
        return rows
    lonely = users.join(o.select("user_id").distinct(), "user_id", "left_anti")
    schema = {f.name: f.dataType for f in o.schema.fields}
    return rows.unionByName(lonely.select(
        "group_name", "user_id", *[F.lit(None).cast(schema[c]).alias(c) for c in ORDER_LEVEL_COLUMNS[2:]]))


def build_cohort(assignments: DataFrame, orders: DataFrame, details: DataFrame, bids: DataFrame,
                 spec: ExperimentSpec) -> DataFrame:
    """The experiment cohort: assigned users left-joined to their orders, details and bids, distinct rows."""
    users = arm_users(assignments, spec)
    facts = order_facts(orders, details, bids, spec)
    return cohort_with_orders(users, facts).unionByName(cohort_without_orders(users, facts))


# ---------------------------------------------------------------- order-level reports

def is_early_cancel(spec: ExperimentSpec) -> Column:
    """Cancelled by the customer before any driver responded."""
    return (F.col("cancel_type").isin(list(spec.early_cancel_types))
            & (F.col("order_status") == spec.cancelled_status) & (F.col("is_respond") == 0))


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


ORDER_GRAIN = ["group_name", "user_id", "order_id", "is_respond", "is_match", "is_tips_order",
               "cancel_type", "order_status", "cancel_ab_cnt", "respond_ab_cnt", "order_gmv_yuan", "dt"]


def order_grain(cohort: DataFrame) -> DataFrame:
    """One row per (arm, order): the order-level columns of the cohort, de-duplicated.

    The order columns come from a single snapshot row, so they are constant per order and
    the distinct rows are exactly the (arm, order) pairs. A user without orders keeps one
    row with a NULL order, so arms without any order still appear in reports.
    """
    return cohort.select(*ORDER_GRAIN).distinct()


def _user_totals(orders: DataFrame, spec: ExperimentSpec, by: list[str]) -> DataFrame:
    """Per (by..., user) totals at order grain; partial aggregation combines them before the shuffle."""
    return orders.groupBy(*by, "user_id").agg(
        F.count("order_id").alias("orders"),
        F.sum(_flag(F.col("is_respond") == 1)).alias("respond_orders"),
        F.sum(_flag(F.col("is_match") == 1)).alias("match_orders"),
        F.sum(_flag(is_early_cancel(spec))).alias("early_cancel_orders"),
        F.sum(_flag(F.col("is_tips_order") == 1)).alias("tips_orders"),
        F.sum(F.when(F.col("is_match") == 1, F.col("order_gmv_yuan")).otherwise(0.0)).alias("match_gtv"),
        F.sum(F.when(F.col("is_respond") == 1, F.col("cancel_ab_cnt"))).alias("cancel_cnt"),
        F.sum(F.when(F.col("is_respond") == 1, F.col("respond_ab_cnt"))).alias("respond_cnt"),
    )


def scorecard(cohort: DataFrame, spec: ExperimentSpec, by: tuple[str, ...] = ("group_name",),
              at_order_grain: bool = False) -> DataFrame:
    """Headline metrics per arm (or per arm and another key such as the order day).

    Orders and users are distinct counts. Two aggregation levels, (arm, user) then arm,
    replace the several distinct aggregates of a direct formulation, which Spark would
    otherwise evaluate by expanding every row once per distinct expression. Pass
    ``at_order_grain`` when the input already has one row per (arm, order).
    """
    by = list(by)
    orders = cohort.select(*ORDER_GRAIN) if at_order_grain else order_grain(cohort)
    per_user = _user_totals(orders, spec, by)
    agg = per_user.groupBy(*by).agg(
        F.sum(_flag(F.col("orders") > 0)).cast("bigint").alias("order_user_num"),
        F.sum("orders").cast("bigint").alias("order_num"),
        F.sum("respond_orders").cast("bigint").alias("respond_order_num"),
        F.sum("match_orders").cast("bigint").alias("match_order_num"),
        F.sum("early_cancel_orders").cast("bigint").alias("early_cancel_num"),
        F.sum(_flag(F.col("tips_orders") > 0)).cast("bigint").alias("tips_user_num"),
        F.sum("tips_orders").cast("bigint").alias("tips_order_num"),
        F.sum("match_gtv").alias("match_gtv"),
        F.sum("cancel_cnt").alias("cancel_cnt"),
        F.sum("respond_cnt").alias("respond_cnt"),
    )
    return agg.select(
        *by, "order_user_num", "order_num", "respond_order_num", "match_order_num",
        ratio("respond_order_num", "order_num").alias("respond_rate"),
        ratio("match_order_num", "order_num").alias("match_rate"),
        ratio("early_cancel_num", "order_num").alias("cancelled_rate"),
        "tips_user_num", "tips_order_num",
        ratio("tips_order_num", "order_num").alias("tips_rate"),
        F.coalesce(F.col("match_gtv"), F.lit(0.0)).alias("match_gtv"),
        ratio("cancel_cnt", "respond_cnt").alias("cancel_rate"),
    )


def order_totals(orders: DataFrame, spec: ExperimentSpec, by: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Totals of qualifying snapshot orders per ``by`` key (the user, or the user and order day).

    Orders are unique per snapshot day, so counting rows counts orders. Partial aggregation
    combines each user's orders before the shuffle, however many orders one user has.
    """
    o = snapshot_orders(orders, spec).withColumns({
        "order_gmv_yuan": F.col("order_gmv") / 100.0, "dt": F.to_date("create_time")})
    return _user_totals(o, spec, [c for c in by if c != "user_id"])


def _arm_rates(agg: DataFrame, by: list[str]) -> DataFrame:
    return agg.select(
        *by, "order_user_num", "order_num", "respond_order_num", "match_order_num",
        ratio("respond_order_num", "order_num").alias("respond_rate"),
        ratio("match_order_num", "order_num").alias("match_rate"),
        ratio("early_cancel_num", "order_num").alias("cancelled_rate"),
        "tips_user_num", "tips_order_num",
        ratio("tips_order_num", "order_num").alias("tips_rate"),
        F.coalesce(F.col("match_gtv"), F.lit(0.0)).alias("match_gtv"),
        ratio("cancel_cnt", "respond_cnt").alias("cancel_rate"),
    )


def _sum_users(per_user: DataFrame, by: list[str]) -> DataFrame:
    return per_user.groupBy(*by).agg(
        F.coalesce(F.sum(_flag(F.col("orders") > 0)), F.lit(0)).cast("bigint").alias("order_user_num"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("order_num"),
        F.coalesce(F.sum("respond_orders"), F.lit(0)).cast("bigint").alias("respond_order_num"),
        F.coalesce(F.sum("match_orders"), F.lit(0)).cast("bigint").alias("match_order_num"),
        F.coalesce(F.sum("early_cancel_orders"), F.lit(0)).cast("bigint").alias("early_cancel_num"),
        F.coalesce(F.sum(_flag(F.col("tips_orders") > 0)), F.lit(0)).cast("bigint").alias("tips_user_num"),
        F.coalesce(F.sum("tips_orders"), F.lit(0)).cast("bigint").alias("tips_order_num"),
        F.sum("match_gtv").alias("match_gtv"),
        F.sum("cancel_cnt").alias("cancel_cnt"),
        F.sum("respond_cnt").alias("respond_cnt"),
    )


def scorecard_from_users(users: DataFrame, orders: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """The scorecard as (arm, user) pairs left-joined to per-user order totals.

    Both join sides hold at most one row per user and arm, so the join neither multiplies
    rows nor concentrates a heavy user in one task; users without orders add zeros.
    """
    per_user = users.join(order_totals(orders, spec), "user_id", "left")
    return _arm_rates(_sum_users(per_user, ["group_name"]), ["group_name"])


def daily_scorecard_from_users(users: DataFrame, orders: DataFrame, spec: ExperimentSpec) -> DataFrame:
    per_day = users.join(order_totals(orders, spec, ("user_id", "dt")), "user_id", "inner")
    out = _arm_rates(_sum_users(per_day, ["group_name", "dt"]), ["group_name", "dt"])
    return out.select("group_name", "dt", "order_user_num", "order_num", "respond_order_num",
                      "match_order_num", "respond_rate", "match_rate", "cancelled_rate", "match_gtv")


def unit_metrics_from_users(users: DataFrame, orders: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Per (arm, user) totals for significance tests; users without orders get zeros."""
    per_user = users.join(order_totals(orders, spec), "user_id", "left")
    zero = {"match_orders": 0, "match_gtv": 0.0, "respond_orders": 0, "early_cancel_orders": 0, "cancel_cnt": 0}
    filled = per_user.fillna(zero)
    return filled.select(
        "group_name", "user_id",
        F.col("match_orders").cast("bigint").alias("match_order"), F.col("match_gtv").cast("double"),
        F.col("respond_orders").cast("bigint").alias("respond_order"),
        F.col("early_cancel_orders").cast("bigint").alias("cancelled_order"),
        F.col("cancel_cnt").cast("bigint").alias("cancel_order"))


def daily_scorecard(cohort: DataFrame, spec: ExperimentSpec, at_order_grain: bool = False) -> DataFrame:
    """Scorecard per arm and order creation day."""
    full = scorecard(cohort.where(F.col("order_id").isNotNull()), spec, by=("group_name", "dt"),
                     at_order_grain=at_order_grain)
    return full.select("group_name", "dt", "order_user_num", "order_num", "respond_order_num",
                       "match_order_num", "respond_rate", "match_rate", "cancelled_rate", "match_gtv")


def with_bid_wait(cohort: DataFrame) -> DataFrame:
    """Adds ``wait``: the duration that decides whether drivers had time to bid.

    Type-2 orders use the prepay-to-cancel time when prepaid and the cancel wait when not;
    type-1 orders use the cancel wait. A type-2 order with another prepay value has none.
    """
    t2 = F.col("is_a_of_ab_order") == 2
    return cohort.withColumn(
        "wait",
        F.when(t2 & (F.col("is_prepay") == 1), F.col("cancel_pay_duration"))
        .when(t2 & (F.col("is_prepay") == 0), F.col("cancel_duration"))
        .when(F.col("is_a_of_ab_order") == 1, F.col("cancel_duration")),
    ).withColumn(
        "wait_rule_applies",
        (t2 & F.col("is_prepay").isin(0, 1)) | (F.col("is_a_of_ab_order") == 1),
    )


def bid_eligible(cohort: DataFrame, seconds: int) -> DataFrame:
    """Cohort rows whose order waited long enough for drivers to bid."""
    w = with_bid_wait(cohort)
    cond = F.coalesce(F.col("wait_rule_applies")
                      & ((F.col("wait") >= seconds) | (F.col("respond_duration") >= seconds)), F.lit(False))
    return w.where(cond).drop("wait_rule_applies")


def bid_eligible_orders(cohort: DataFrame, spec: ExperimentSpec) -> DataFrame:
    return (bid_eligible(cohort, spec.bid_wait_seconds).where(F.col("order_id").isNotNull())
            .select("group_name", "order_id", "wait").distinct())


def bid_report(cohort: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Bidding metrics per arm over bid-eligible orders, reduced to order grain first."""
    rows = bid_eligible(cohort, spec.bid_wait_seconds).where(F.col("order_id").isNotNull())
    per_order = rows.groupBy("group_name", "order_id", "order_uuid").agg(
        F.max(_flag(F.col("apply_status") == 1)).alias("applied"),
        F.max(_flag(F.col("result_status") == 1)).alias("accepted"),
        F.max(_flag((F.col("result_status") == 1) & (F.col("is_match") == 1))).alias("accepted_matched"),
        F.max(_flag(F.col("is_respond") == 1)).alias("responded"),
        F.max(_flag(F.col("is_match") == 1)).alias("matched"),
        F.count_distinct(F.when(F.col("apply_status") == 1, F.col("driver_id"))).alias("drivers"),
    )
    agg = per_order.groupBy("group_name").agg(
        F.count("order_id").alias("chujia_num"),
        F.sum("applied").cast("bigint").alias("apply_num"),
        F.sum("accepted").cast("bigint").alias("result_num"),
        F.sum("accepted_matched").cast("bigint").alias("match_result_num"),
        F.sum("responded").alias("responded"),
        F.sum("matched").alias("matched"),
        F.sum("drivers").cast("bigint").alias("driver_sum"),
    )
    return agg.select("group_name", "chujia_num", "apply_num", "result_num", "match_result_num",
                      ratio("responded", "chujia_num").alias("driver_respond_rate"),
                      ratio("matched", "chujia_num").alias("driver_match_rate"),
                      "driver_sum")


def early_cancel_waits(cohort: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Distinct (order, arm, wait) triples of orders cancelled before any response."""
    return cohort.where(is_early_cancel(spec)).select("order_id", "group_name", "cancel_duration").distinct()


def unit_metrics(cohort: DataFrame, spec: ExperimentSpec, unit: str = "user_id") -> DataFrame:
    """Per arm and unit (the assigned user, or the order) totals for significance tests.

    Distinct order-level rows are taken first, so bids and detail records do not inflate
    the totals. Every unit of the cohort appears, with zeros when it has no orders.
    """
    cols = ["group_name", unit, "order_id", "is_match", "is_respond", "cancel_type", "order_status",
            "cancel_ab_cnt", "respond_ab_cnt", "order_gmv_yuan"]
    rows = cohort.select(*dict.fromkeys(cols)).distinct()
    return rows.groupBy("group_name", unit).agg(
        F.sum(_flag(F.col("is_match") == 1)).cast("bigint").alias("match_order"),
        F.coalesce(F.sum(F.when(F.col("is_match") == 1, F.col("order_gmv_yuan"))), F.lit(0.0)).alias("match_gtv"),
        F.sum(_flag(F.col("is_respond") == 1)).cast("bigint").alias("respond_order"),
        F.sum(_flag(is_early_cancel(spec))).cast("bigint").alias("cancelled_order"),
        F.coalesce(F.sum(F.when(F.col("is_respond") == 1, F.col("cancel_ab_cnt"))), F.lit(0))
        .cast("bigint").alias("cancel_order"),
    )
