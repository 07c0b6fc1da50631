"""How orders of the wait-page test end: patience of customers, price negotiations, and order-level rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.distributions import normal_two_sided_p
from cohortlab.functions.expressions import prop, ratio
from cohortlab.operators import experiment as ex
from cohortlab.operators.survival import survival_table
from cohortlab.plans.waitpage_spec import DRIVER_BID, USER_RAISE, WAITPAGE_TEST
from cohortlab.sources.tables import read_table, scan_date_range

#: Order-level rates and the per-user totals that they count.
RATES = {"respond_rate": "respond_orders", "match_rate": "match_orders", "cancelled_rate": "early_cancel_orders"}
RAISE_CLICK = next(step for step in USER_RAISE.steps if step.name == "raise_click")
BID_SUBMIT = next(step for step in DRIVER_BID.steps if step.name == "bid_submit")


def order_ends(orders: DataFrame, details: DataFrame, spec: ex.ExperimentSpec) -> DataFrame:
    """One row per qualifying order: user_id, order_id, the ``seconds`` that it waited, and whether the customer ``cancelled``.

    An order with a response ends at its first one, any other when it is cancelled. Detail records are reduced to
    one row per order before anything is joined to users.
    """
    facts = ex.order_facts(orders, details, None, spec)
    waited = F.when(F.col("is_respond") == 1, F.min("respond_duration")).otherwise(F.col("cancel_duration"))
    return (facts.withColumn("cancelled", F.coalesce(ex.is_early_cancel(spec), F.lit(False)))
            .groupBy("user_id", "order_id", "is_respond", "cancel_duration", "cancelled").agg(waited.alias("seconds"))
            .select("user_id", "order_id", F.col("seconds").cast("bigint"), "cancelled"))


def customer_patience_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arm and second, the share of customers still willing to wait; answered orders are cut off, not dropped."""
    users = ex.arm_users(read_table(spark, data_dir, "assignments"), WAITPAGE_TEST)
    ends = order_ends(read_table(spark, data_dir, "order_snapshot"), read_table(spark, data_dir, "order_detail"), WAITPAGE_TEST)
    return survival_table(users.join(ends, "user_id"), "group_name", "seconds", F.col("cancelled"),
                          "cancelled", "cut_off", "still_waiting")


def ratio_tests(users: DataFrame, orders: DataFrame, spec: ex.ExperimentSpec) -> DataFrame:
    """Each arm's order-level rates against control, with the user as the unit that was randomised.

    Orders of one user are not independent, so a rate's variance comes from the users' deviations
    ``x - rate * n`` (the delta method for a ratio of sums). Users are reduced to their totals once; the arms' rates
    are then joined back to them, a row per arm and metric.
    """
    totals = users.join(ex.order_totals(orders, spec), "user_id", "left").select(
        "group_name", F.coalesce("orders", F.lit(0)).alias("n"),
        F.explode(F.create_map(*[c for rate, count in RATES.items() for c in (F.lit(rate), F.coalesce(count, F.lit(0)))])).alias("metric", "x"))
    rates = totals.groupBy("group_name", "metric").agg(F.count(F.lit(1)).alias("users"), F.sum("n").alias("orders"), F.sum("x").alias("hits"))
    rates = rates.withColumn("rate", ratio("hits", "orders"))
    deviation = F.col("x") - F.col("rate") * F.col("n")
    spread = (totals.join(rates.select("group_name", "metric", "rate"), ["group_name", "metric"])
              .groupBy("group_name", "metric").agg(F.sum(deviation * deviation).alias("squares")))
    users_n, orders_n = F.col("users").cast("double"), F.col("orders").cast("double")
    variance = F.when((F.col("users") > 1) & (F.col("orders") > 0), users_n / (users_n - 1) * F.col("squares") / (orders_n * orders_n))
    arms = rates.join(spread, ["group_name", "metric"]).withColumn("variance", variance)

    control = arms.where(F.col("group_name") == spec.control_arm).select(
        "metric", *[F.col(c).alias(f"{c}_control") for c in ("users", "orders", "rate", "variance")])
    both = arms.where(F.col("group_name") != spec.control_arm).join(control, "metric", "left")
    tested = both.select(
        "group_name", "metric", F.col("users").alias("users_arm"), F.coalesce("users_control", F.lit(0)).alias("users_control"),
        F.col("orders").alias("orders_arm"), F.coalesce("orders_control", F.lit(0)).alias("orders_control"),
        F.col("rate").alias("rate_arm"), "rate_control", (F.col("rate") - F.col("rate_control")).alias("diff"),
        F.sqrt(F.col("variance") + F.col("variance_control")).alias("std_error"))
    return (tested.withColumn("z", F.when(F.col("std_error") > 0, F.col("diff") / F.col("std_error")))
            .withColumn("p_value", normal_two_sided_p(F.col("z"))))


def ratio_metric_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response, match and early-cancel rates of each arm tested against control, users being the units."""
    users = ex.arm_users(read_table(spark, data_dir, "assignments"), WAITPAGE_TEST)
    return ratio_tests(users, read_table(spark, data_dir, "order_snapshot"), WAITPAGE_TEST)


def first_offers(events: DataFrame, offers: Column, key: str, name: str, spec: ex.ExperimentSpec) -> DataFrame:
    """The earliest offer of each order in one event log, by the order id ``key`` that its events carry."""
    kept = scan_date_range(events, spec.start, spec.end).where(offers)
    return (kept.select(prop("attribute", key).alias(key), "datetime").where(F.col(key).isNotNull())
            .groupBy(key).agg(F.min("datetime").alias(name)))


def negotiation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arm, orders by who made the first price offer: how many, how soon, how often matched, and for how much.

    Each log is reduced to one row per order before it meets the orders, and each order meets its users last.
    """
    spec, read = WAITPAGE_TEST, lambda name: read_table(spark, data_dir, name)
    customer = first_offers(read("user_events"), RAISE_CLICK.column("event", "attribute"), "order_uuid", "customer_at", spec)
    driver = first_offers(read("driver_events"), BID_SUBMIT.column("event", "attribute"), "order_display_id", "driver_at", spec)
    orders = ex.snapshot_orders(read("order_snapshot"), spec).select(
        "user_id", "order_id", "order_uuid", "order_display_id", "create_time", "is_match", "order_gmv")
    first = (F.when(F.col("customer_at").isNull() & F.col("driver_at").isNull(), "none")
             .when(F.col("driver_at").isNull() | (F.col("customer_at") < F.col("driver_at")), "customer")
             .when(F.col("customer_at").isNull() | (F.col("driver_at") < F.col("customer_at")), "driver").otherwise("tie"))
    micros = lambda time: F.unix_micros(time.cast("timestamp"))
    offered = (orders.join(customer, "order_uuid", "left").join(driver, "order_display_id", "left")
               .select("user_id", "is_match", "order_gmv", first.alias("first_offer"),
                       (micros(F.least("customer_at", "driver_at")) - micros(F.col("create_time"))).alias("wait")))
    matched = F.col("is_match") == 1
    users = ex.arm_users(read("assignments"), spec)
    return (users.join(offered, "user_id").groupBy("group_name", "first_offer")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(matched).alias("match_orders"),
                 F.coalesce(F.sum(F.when(matched, F.col("order_gmv"))) / 100, F.lit(0.0)).alias("match_gtv"),
                 (F.avg("wait") / 1e6).alias("mean_wait"))
            .select("group_name", "first_offer", "orders", "match_orders", ratio("match_orders", "orders").alias("match_rate"),
                    "match_gtv", "mean_wait"))
