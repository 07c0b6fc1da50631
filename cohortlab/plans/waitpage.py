"""Jobs of the wait-page price test: cohort, staged events, order reports and funnels.

Every job reads the raw tables of ``data_dir`` and builds on the same lazy cohort plan, so
Catalyst prunes columns and pushes the day filters into each scan. Jobs whose output is a
table (cohort, staged events, quarantined rows) write it under the session's table root,
replacing the previous contents, and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.operators import experiment as ex
from cohortlab.operators.funnel import attribute_to_arms, match_steps, orders_reaching, pivot_funnel
from cohortlab.functions.distributions import normal_two_sided_p
from cohortlab.operators.quantiles import approx_quantiles, exact_quantiles
from cohortlab.operators.stats import two_proportion_z
from cohortlab.plans.waitpage_spec import (
    BID_ACCEPTANCE,
    DRIVER_BID,
    DRIVER_FUNNELS,
    LEGACY_TIP,
    ORDER_EDIT,
    USER_FUNNELS,
    USER_RAISE,
    WAITPAGE_TEST,
)
from cohortlab.session import output_path
from cohortlab.sources.tables import overwrite_table, read_table, scan_date_range

JOB = "waitpage"


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def cohort(spark: SparkSession, data_dir: str, spec: ex.ExperimentSpec = WAITPAGE_TEST) -> DataFrame:
    """The cohort as a lazy plan over the raw tables."""
    a, o, d, b = _tables(spark, data_dir, "assignments", "order_snapshot", "order_detail", "driver_bids")
    return ex.build_cohort(a, o, d, b, spec)


def _orders_cohort(spark: SparkSession, data_dir: str, spec: ex.ExperimentSpec) -> DataFrame:
    """Cohort rows that carry an order, with detail and bid columns; for the bidding reports."""
    a, o, d, b = _tables(spark, data_dir, "assignments", "order_snapshot", "order_detail", "driver_bids")
    return ex.cohort_with_orders(ex.arm_users(a, spec), ex.order_facts(o, d, b, spec))


def order_cohort(spark: SparkSession, data_dir: str, spec: ex.ExperimentSpec = WAITPAGE_TEST,
                 with_orderless_users: bool = True) -> DataFrame:
    """Order-level cohort rows at (arm, order) grain; equal to the distinct order columns of the cohort."""
    a, o = _tables(spark, data_dir, "assignments", "order_snapshot")
    return ex.order_level_cohort(ex.arm_users(a, spec), o, spec, with_orderless_users)


# ---------------------------------------------------------------- inputs and staging

def eligible_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and arms that qualify by window, test id and client version gate."""
    return ex.eligible_assignments(read_table(spark, data_dir, "assignments"), WAITPAGE_TEST)


def snapshot_orders_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot-day orders created in the window that pass the business-line and revision filters."""
    return ex.snapshot_orders(read_table(spark, data_dir, "order_snapshot"), WAITPAGE_TEST)


def build_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort and write it as a table, replacing the previous contents."""
    return overwrite_table(cohort(spark, data_dir), output_path(spark, JOB, data_dir, "cohort"))


def staged_user_events(spark: SparkSession, data_dir: str, spec: ex.ExperimentSpec = WAITPAGE_TEST) -> DataFrame:
    """Funnel events of the window's receive days: event date, user, event and property map."""
    events = scan_date_range(read_table(spark, data_dir, "user_events"), spec.start, spec.end)
    return (events.where(F.col("event").isin(list(spec.user_events)))
            .select(F.to_date("datetime").alias("event_date"), "user_id", "event", "attribute"))


def staged_driver_events(spark: SparkSession, data_dir: str, spec: ex.ExperimentSpec = WAITPAGE_TEST) -> DataFrame:
    """Bid-funnel driver events of the window's receive days, with full timestamps."""
    events = scan_date_range(read_table(spark, data_dir, "driver_events"), spec.start, spec.end)
    return (events.where(F.col("event").isin(list(spec.driver_events)))
            .select("datetime", "driver_id", "event", "attribute"))


def stage_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return overwrite_table(staged_user_events(spark, data_dir), output_path(spark, JOB, data_dir, "user_events"))


def stage_driver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return overwrite_table(staged_driver_events(spark, data_dir),
                           output_path(spark, JOB, data_dir, "driver_events"))


# ---------------------------------------------------------------- order reports

def arm_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline metrics per arm: users, orders, response, match, early-cancel and tip rates, revenue."""
    a, o = _tables(spark, data_dir, "assignments", "order_snapshot")
    return ex.scorecard_from_users(ex.arm_users(a, WAITPAGE_TEST), o, WAITPAGE_TEST)


def daily_arm_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard per arm and order creation day."""
    a, o = _tables(spark, data_dir, "assignments", "order_snapshot")
    return ex.daily_scorecard_from_users(ex.arm_users(a, WAITPAGE_TEST), o, WAITPAGE_TEST)


def bid_eligible_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort orders that waited long enough for drivers to bid, with that wait."""
    a, o, d = _tables(spark, data_dir, "assignments", "order_snapshot", "order_detail")
    waits = ex.cohort_with_orders(ex.arm_users(a, WAITPAGE_TEST), ex.order_facts(o, d, None, WAITPAGE_TEST))
    return ex.bid_eligible_orders(waits, WAITPAGE_TEST)


def bid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver bidding metrics per arm over bid-eligible orders."""
    return ex.bid_report(_orders_cohort(spark, data_dir, WAITPAGE_TEST), WAITPAGE_TEST)


def cancel_wait_from_triples(triples: DataFrame, exact: bool) -> DataFrame:
    """Count, median and mean wait per arm over distinct (order, arm, wait) triples."""
    counts = triples.groupBy("group_name").agg(
        F.count_distinct("order_id").alias("cancel_order_cnt"),
        F.avg("cancel_duration").alias("avg_cancel_time"))
    quantile = exact_quantiles if exact else approx_quantiles
    median = quantile(triples, ["group_name"], "cancel_duration", {"middle_cancel_time": 0.5})
    return (counts.join(median.select("group_name", "middle_cancel_time"), "group_name", "left")
            .select("group_name", "cancel_order_cnt", "middle_cancel_time", "avg_cancel_time"))


def _cancel_wait(spark: SparkSession, data_dir: str, exact: bool) -> DataFrame:
    triples = ex.early_cancel_waits(order_cohort(spark, data_dir, with_orderless_users=False), WAITPAGE_TEST)
    return cancel_wait_from_triples(triples, exact)


def cancel_wait_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders cancelled before any response per arm, with the exact median and mean wait."""
    return _cancel_wait(spark, data_dir, exact=True)


def cancel_wait_report_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``cancel_wait_report`` with an approximate median that needs no sort of an arm's waits."""
    return _cancel_wait(spark, data_dir, exact=False)


def unit_metrics_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arm and assigned user: matched orders and revenue, responded orders, cancellations."""
    a, o = _tables(spark, data_dir, "assignments", "order_snapshot")
    return ex.unit_metrics_from_users(ex.arm_users(a, WAITPAGE_TEST), o, WAITPAGE_TEST)


def unit_metrics_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same totals per arm and order; users without orders give one NULL-order row per arm."""
    return ex.unit_metrics(order_cohort(spark, data_dir), WAITPAGE_TEST, "order_id")


# ---------------------------------------------------------------- funnels

def _cohort_order_keys(c: DataFrame, key: str) -> DataFrame:
    return (c.where(F.col(key).isNotNull())
            .select("group_name", F.col(key).alias("order_key"), F.col("user_id").alias("cohort_user"))
            .distinct())


def funnels_over(c: DataFrame, user_events: DataFrame | None, driver_events: DataFrame | None,
                 user_funnels=USER_FUNNELS, driver_funnels=DRIVER_FUNNELS) -> DataFrame:
    """Long table (funnel, step, group_name, event_count, actors) from a cohort and staged events.

    One pass over each event log serves all of its funnels.
    """
    parts = []
    if user_funnels and user_events is not None:
        m = match_steps(user_events, user_funnels, F.try_element_at("attribute", F.lit("order_uuid")), "user_id")
        parts.append(attribute_to_arms(m, _cohort_order_keys(c, "order_uuid"), user_funnels))
    if driver_funnels and driver_events is not None:
        m = match_steps(driver_events, driver_funnels, F.try_element_at("attribute", F.lit("order_display_id")),
                        "driver_id")
        parts.append(attribute_to_arms(m, _cohort_order_keys(c, "order_display_id"), driver_funnels))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def funnel_long(spark: SparkSession, data_dir: str, user_funnels=USER_FUNNELS,
                driver_funnels=DRIVER_FUNNELS, spec: ex.ExperimentSpec = WAITPAGE_TEST) -> DataFrame:
    """Funnel long table straight from the raw tables of ``data_dir``."""
    c = order_cohort(spark, data_dir, spec, with_orderless_users=False)
    ue = staged_user_events(spark, data_dir, spec) if user_funnels else None
    de = staged_driver_events(spark, data_dir, spec) if driver_funnels else None
    return funnels_over(c, ue, de, user_funnels, driver_funnels)


def funnel_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All funnel steps in one long table: per step and arm, the count and distinct actors."""
    return funnel_long(spark, data_dir)


def _reach_by_arm(c: DataFrame, events: DataFrame, funnels, order_key, actor: str, key: str) -> DataFrame:
    """Every step of ``funnels`` for every arm: cohort orders keyed by ``key`` and those reaching the step."""
    keys = _cohort_order_keys(c, key)
    reached = orders_reaching(match_steps(events, funnels, order_key, actor), keys)
    steps = F.array(*[F.struct(F.lit(f.name).alias("funnel"), F.lit(st).alias("step"))
                      for f in funnels for st in f.step_names])
    base = keys.groupBy("group_name").agg(F.count_distinct("order_key").alias("orders"))
    grid = base.select("group_name", "orders", F.explode(steps).alias("_s")).select(
        F.col("_s.funnel").alias("funnel"), F.col("_s.step").alias("step"), "group_name", "orders")
    return (grid.join(reached, ["funnel", "step", "group_name"], "left")
            .withColumn("reached", F.coalesce(F.col("reached"), F.lit(0)).cast("bigint")))


def conversion_against_control(reach: DataFrame, control: str) -> DataFrame:
    """Share of orders reaching each step per arm, with a pooled two-proportion z-test against control.

    A window over (funnel, step) holds one row per arm; control's own rows carry NULL tests.
    """
    w = Window.partitionBy("funnel", "step")
    is_ctl = F.col("group_name") == control
    out = reach.select(
        "funnel", "step", "group_name", F.col("orders").cast("bigint"), "reached",
        F.max(F.when(is_ctl, F.col("orders"))).over(w).cast("bigint").alias("control_orders"),
        F.max(F.when(is_ctl, F.col("reached"))).over(w).cast("bigint").alias("control_reached"))
    share = F.col("reached") / F.col("orders")
    ctl_share = F.col("control_reached") / F.col("control_orders")
    z = F.when(~is_ctl, two_proportion_z(F.col("reached"), F.col("orders"),
                                         F.col("control_reached"), F.col("control_orders")))
    return out.select("funnel", "step", "group_name", "orders", "reached", share.alias("share"),
                      "control_orders", "control_reached", ctl_share.alias("control_share"),
                      F.when(~is_ctl, share - ctl_share).alias("diff"), z.alias("z"),
                      normal_two_sided_p(z).alias("p_value"))


def funnel_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per funnel step and arm, the share of cohort orders reaching the step, tested against control.

    Customer funnels count orders by their order id and the driver funnel by the display id the
    drivers see; every arm lists every step, with zero orders where none reached it.
    """
    c = order_cohort(spark, data_dir, WAITPAGE_TEST, with_orderless_users=False)
    ue = staged_user_events(spark, data_dir, WAITPAGE_TEST)
    de = staged_driver_events(spark, data_dir, WAITPAGE_TEST)
    user = _reach_by_arm(c, ue, USER_FUNNELS, F.try_element_at("attribute", F.lit("order_uuid")),
                         "user_id", "order_uuid")
    driver = _reach_by_arm(c, de, DRIVER_FUNNELS, F.try_element_at("attribute", F.lit("order_display_id")),
                           "driver_id", "order_display_id")
    return conversion_against_control(user.unionByName(driver), WAITPAGE_TEST.control_arm)


def user_raise_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_funnel(funnel_long(spark, data_dir, (USER_RAISE,), ()), USER_RAISE)


def legacy_tip_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_funnel(funnel_long(spark, data_dir, (LEGACY_TIP,), ()), LEGACY_TIP)


def driver_bid_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_funnel(funnel_long(spark, data_dir, (), (DRIVER_BID,)), DRIVER_BID)


def bid_acceptance_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_funnel(funnel_long(spark, data_dir, (BID_ACCEPTANCE,), ()), BID_ACCEPTANCE)


def order_edit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_funnel(funnel_long(spark, data_dir, (ORDER_EDIT,), ()), ORDER_EDIT)
