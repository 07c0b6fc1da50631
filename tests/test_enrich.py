"""Customer enrichment on small hand-built sources."""

import datetime
import os

import duckdb
import pytest

from cohortlab.operators.enrich import enrich_customers
from cohortlab.plans import customer_sources, customers_sql
from cohortlab.session import output_path
from cohortlab.sources.tables import read_table
from tests.helpers import assert_same, rows_of

RAW = "cust_id string, sex string, dev_id string, postcode string, birth_date date, emoji string"
DEVICES = "dev_id string, device_name string, line string, released date"
POSTCODES = "postcode string, csduid string"
CENSUS = "csduid string, hhld_median_inc double, population bigint"

D = datetime.date


def test_enrich_keeps_every_customer_and_dedups_sources(spark):
    # made-up customers, devices, postcodes and areas for the test
    raw = spark.createDataFrame([
        ("c1", "Male", "d1", " a 1", D(1990, 1, 1), "\U0001F44B\U0001F3FD"),
        ("c2", "Female", "d2", "A2", D(2000, 1, 2), "\U0001F44B"),
        ("c3", None, "d9", "Z9", D(1980, 1, 16), None),
        ("c3", None, "d9", "Z9", D(1980, 1, 16), None),  # repeated raw row stays repeated
        ("c4", "Intersex", None, None, None, "\U0001F44D\U0001F3FF\U0001F3FB"),
    ], RAW)
    devices = spark.createDataFrame([
        ("d1", "Run 7", "Run", D(2020, 9, 15)),
        ("d1", "Run 7", "Run", D(2020, 9, 15)),  # repeated register row
        ("d2", "Active", None, D(2021, 3, 1)),  # line left empty by the register
        (None, "Ghost", "Ghost", D(2019, 1, 1)),
    ], DEVICES)
    postcodes = spark.createDataFrame([("A1", "10"), ("A2", "10"), ("A1", "10"), ("A 2", "9000")], POSTCODES)
    census = spark.createDataFrame([("10", 50000.0, 400), ("11", 1.0, 1)], CENSUS)
    out = enrich_customers(raw, devices, postcodes, census, "2026-01-01")
    got = sorted(tuple(r) for r in out.collect())
    assert got == sorted([
        ("c1", "Male", "d1", "Run 7", "Run", D(2020, 9, 15), "10", 50000.0, 400, 36.0, "medium"),
        ("c2", "Female", "d2", "Active", None, D(2021, 3, 1), "10", 50000.0, 400, 25.0, "default"),
        ("c3", None, "d9", None, None, None, None, None, None, 45.0, None),
        ("c3", None, "d9", None, None, None, None, None, None, 45.0, None),
        ("c4", "Intersex", None, None, None, None, None, None, None, None, "dark"),
    ], key=repr), got


def test_conflicting_source_rows_resolve_the_same_way_each_run(spark):
    # made-up customer and device register rows for the test
    raw = spark.createDataFrame([("c1", "Male", "d1", None, None, None)], RAW)
    devices = spark.createDataFrame([("d1", "Trail 2", "Trail", D(2022, 1, 1)),
                                     ("d1", "Summit", "Summit", D(2023, 1, 1))], DEVICES)
    postcodes = spark.createDataFrame([], POSTCODES)
    census = spark.createDataFrame([], CENSUS)
    rows = enrich_customers(raw, devices, postcodes, census, "2026-01-01").collect()
    assert [(r.device_name, r.line) for r in rows] == [("Summit", "Summit")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_enrichment_matches_reference_sql(spark, data_root, folder):
    data_dir, con = os.path.join(data_root, folder), duckdb.connect()
    for name in ("signups", "devices", "postcodes", "areas"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    assert_same(customer_sources.enrich_customers(spark, data_dir), con, customers_sql.ENRICH_CUSTOMERS_SQL)
    con.execute(f"CREATE VIEW customers AS {customers_sql.ENRICH_CUSTOMERS_SQL}")
    if folder == "odd":
        assert_same(customer_sources.new_customer_study(spark, data_dir), con, customers_sql.SEGMENT_PROFILE_SQL)


def test_a_second_study_leaves_the_same_tables(spark, sf001):
    study = output_path(spark, customer_sources.JOB, sf001, "tables")
    held = []
    for _ in range(2):
        customer_sources.new_customer_study(spark, sf001)
        held.append({name: rows_of(read_table(spark, study, name), 5) for name in ("customers", *customer_sources.REPORTS)})
    assert held[0] == held[1] and all(held[0].values())
