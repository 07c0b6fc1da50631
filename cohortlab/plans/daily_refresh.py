"""Daily entry point of the wait-page test: rebuild every table, then return the scorecard.

Each output is written whole with Spark's overwrite mode to its own folder under
``<table root>/daily_refresh/<input key>/``; files become visible only when a write job
commits. Reports read the freshly written cohort and staged events, so the expensive joins
run once. A run that stops part-way is repaired by running again: every table is replaced
whole and nothing is appended, so no table can hold rows of two runs or twice the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import experiment as ex
from cohortlab.operators.funnel import pivot_funnel
from cohortlab.plans import waitpage
from cohortlab.plans.waitpage_spec import ALL_FUNNELS, WAITPAGE_TEST
from cohortlab.session import output_path
from cohortlab.sources.tables import overwrite_table

JOB = "daily_refresh"


def daily_experiment_refresh(spark: SparkSession, data_dir: str,
                             spec: ex.ExperimentSpec = WAITPAGE_TEST) -> DataFrame:
    def path(name: str) -> str:
        return output_path(spark, JOB, data_dir, name)

    cohort = overwrite_table(waitpage.cohort(spark, data_dir, spec), path("cohort"))
    user_events = overwrite_table(waitpage.staged_user_events(spark, data_dir, spec), path("user_events"))
    driver_events = overwrite_table(waitpage.staged_driver_events(spark, data_dir, spec), path("driver_events"))

    with_orders = cohort.where(cohort.order_id.isNotNull())
    overwrite_table(ex.bid_report(with_orders, spec), path("bid_report"))
    triples = ex.early_cancel_waits(with_orders, spec)
    overwrite_table(waitpage.cancel_wait_from_triples(triples, exact=True), path("cancel_wait_report"))
    overwrite_table(ex.unit_metrics(cohort, spec, "user_id"), path("unit_metrics_by_user"))
    long = overwrite_table(waitpage.funnels_over(with_orders, user_events, driver_events),
                           path("funnel_step_counts"))
    for funnel in ALL_FUNNELS:
        overwrite_table(pivot_funnel(long, funnel), path(funnel.name))
    return overwrite_table(ex.scorecard(cohort, spec), path("arm_scorecard"))
