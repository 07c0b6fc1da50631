"""How large the effects of the wait-page test are, whether other tests disturb it, and its final readout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.distributions import chi2_upper
from cohortlab.operators import experiment as ex
from cohortlab.plans import waitpage
from cohortlab.plans.waitpage_outcomes import ratio_tests
from cohortlab.plans.waitpage_quality import arm_moments, assignment_balance_check, multi_arm_users, welch_against_control
from cohortlab.plans.waitpage_spec import WAITPAGE_TEST
from cohortlab.session import output_path
from cohortlab.sources.tables import overwrite_table, read_table, scan_date_range

#: Normal quantile of a two-sided 95% interval.
Z_95 = 1.959964


def relative_lifts(units: DataFrame, control: str = WAITPAGE_TEST.control_arm) -> DataFrame:
    """Relative lift of each arm's mean over control's for every per-user metric, with a 95% interval.

    The standard error is that of a ratio of two independent means (delta method). The lift is NULL if control has no
    users or a mean of zero, the interval also if either side has fewer than two users.
    """
    arms = arm_moments(units, control)
    base, n, n_control = F.col("mean_control"), F.col("n"), F.col("n_control")
    relative = F.col("mean") / base
    spread = F.sqrt(F.col("var") / n / base ** 2 + relative ** 2 * F.col("var_control") / n_control / base ** 2)
    return (arms.select("group_name", "metric", n.alias("n_arm"), "n_control", F.col("mean").alias("mean_arm"), "mean_control",
                        F.when(base != 0, relative - 1).alias("lift"),
                        F.when((base != 0) & (n >= 2) & (n_control >= 2), spread).alias("std_error"))
            .withColumns({"lower": F.col("lift") - Z_95 * F.col("std_error"), "upper": F.col("lift") + Z_95 * F.col("std_error")}))


def relative_lift_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arm and per-user metric, the relative lift over control with its 95% interval."""
    return relative_lifts(waitpage.unit_metrics_by_user(spark, data_dir))


def shared_user_tables(assignments: DataFrame, spec: ex.ExperimentSpec) -> DataFrame:
    """For each other test with shared users, how the users of the test's arms spread over its arms.

    One row per cell, empty ones included, with a chi-square test of independence. Log rows are reduced to distinct users
    and arms before tests are joined, so a user who is logged all day costs one row.
    """
    logged = scan_date_range(assignments, spec.start, spec.end).select("test_id", "shunt_id", "group_name").distinct()
    own = logged.where(F.col("test_id") == spec.test_id).select("shunt_id", "group_name")
    others = logged.where(F.col("test_id") != spec.test_id).select(
        "shunt_id", F.col("test_id").alias("other_test"), F.col("group_name").alias("other_group"))
    cells = own.join(others, "shunt_id").groupBy("other_test", "group_name", "other_group").agg(F.count(F.lit(1)).alias("users"))
    total = lambda *by: F.sum("users").over(Window.partitionBy("other_test", *by))
    rows = cells.groupBy("other_test", "group_name").agg(F.sum("users").alias("row_users"))
    columns = cells.groupBy("other_test", "other_group").agg(F.sum("users").alias("column_users"))
    grid = (rows.join(columns, "other_test").join(cells, ["other_test", "group_name", "other_group"], "left").fillna(0, ["users"])
            .withColumn("expected", F.col("row_users") * F.col("column_users") / total()))
    of_test = Window.partitionBy("other_test")
    size = lambda column: F.size(F.collect_set(column).over(of_test))
    tested = grid.withColumns({"chi_square": F.sum((F.col("users") - F.col("expected")) ** 2 / F.col("expected")).over(of_test),
                               "freedom": (size("group_name") - 1) * (size("other_group") - 1)})
    return tested.select("other_test", "group_name", "other_group", "users", "expected", "chi_square",
                         F.when(F.col("freedom") > 0, chi2_upper(F.col("chi_square"), F.col("freedom"))).alias("p_value"))


def concurrent_test_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the arms' users are spread alike over the arms of every test that ran at the same time."""
    return shared_user_tables(read_table(spark, data_dir, "assignments"), WAITPAGE_TEST)


def holm_adjusted(tests: DataFrame, p_value: str = "p_value") -> DataFrame:
    """Add adjusted_p, which holds the chance of any false finding among all rows (Holm's step-down correction).

    For the few comparisons of one test: all rows meet in one window. A NULL p-value stays out and has none.
    """
    p, known = F.col(p_value), Window.partitionBy(F.col(p_value).isNull())
    ascending = known.orderBy(p_value)
    left = F.count(p).over(known) - F.row_number().over(ascending) + 1
    stepped = tests.withColumn("_step", F.when(p.isNotNull(), F.least(F.lit(1.0), left * p)))
    return stepped.withColumn("adjusted_p", F.max("_step").over(ascending)).drop("_step")


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the test: every metric of every arm against control, with one correction for all comparisons.

    Users seen in several arms are set aside first. Writes them, the assignment check, both test reports and the readout
    as tables, each replaced whole.
    """
    spec, written = WAITPAGE_TEST, lambda df, name: overwrite_table(df, output_path(spark, waitpage.JOB, data_dir, f"readout_{name}"))
    aside = written(multi_arm_users(spark, data_dir), "users_set_aside")
    balance = written(assignment_balance_check(spark, data_dir), "assignment_check").agg(F.max("p_value")).first()[0]
    users = ex.arm_users(read_table(spark, data_dir, "assignments"), spec).join(aside.select(F.col("shunt_id").alias("user_id")), "user_id", "left_anti")
    orders = read_table(spark, data_dir, "order_snapshot")
    means = written(welch_against_control(ex.unit_metrics_from_users(users, orders, spec)), "metric_tests")
    rates = written(ratio_tests(users, orders, spec), "rate_tests")
    columns = ["group_name", "metric", "diff", "p_value"]
    tests = holm_adjusted(means.select(*columns).union(rates.select(*columns)))
    verdict = F.when((F.col("adjusted_p") <= 0.05) & (F.col("diff") > 0), "higher").when((F.col("adjusted_p") <= 0.05) & (F.col("diff") < 0), "lower").otherwise("unclear")
    return written(tests.select(*columns, "adjusted_p", verdict.alias("verdict"), F.lit(balance).cast("double").alias("balance_p")), "summary")
