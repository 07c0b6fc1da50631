"""The customer study from its raw sources: signups, devices, postcodes and census areas."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import enrich
from cohortlab.plans import customers
from cohortlab.plans.glmm_models import new_customer_glmm
from cohortlab.session import output_path
from cohortlab.sources.tables import overwrite_table, read_table, table_path

JOB = "new_customer_study"
#: Day on which ages are counted.
REFERENCE_DAY = _dt.date(2026, 3, 31)
#: Reports on new against old customers, by the name of the table that each is written to.
REPORTS = {
    "segment_profile": customers.segment_profile,
    "sex_by_segment_crosstab": customers.sex_by_segment_crosstab,
    "segment_histograms": customers.segment_histograms,
    "segment_box_stats": customers.segment_box_stats,
    "age_ols_by_segment": customers.age_ols_by_segment,
    "new_customer_glmm": new_customer_glmm,
}


def enrich_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per signup with its device, area, income, population, age and skin tone; what isn't found is NULL."""
    signups, devices, postcodes, areas = (read_table(spark, data_dir, name) for name in ("signups", "devices", "postcodes", "areas"))
    return enrich.enrich_customers(signups, devices, postcodes, areas, REFERENCE_DAY)


def new_customer_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched customer table and every report on it, each replaced whole, and return the segment profile.

    The reports read the written table, so the joins run once.
    """
    study = output_path(spark, JOB, data_dir, "tables")
    overwrite_table(enrich_customers(spark, data_dir), table_path(study, "customers"))
    written = {name: overwrite_table(report(spark, study), table_path(study, name)) for name, report in REPORTS.items()}
    return written["segment_profile"]
