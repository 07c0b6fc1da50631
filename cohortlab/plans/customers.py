"""Wearable-device customer study: recoding, segment profiles, sleep-flag rates and distributions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from cohortlab.functions.distributions import t_two_sided_p
from cohortlab.functions.expressions import ratio, recode_binary
from cohortlab.models.linear import ols
from cohortlab.operators.describe import box_stats, centered_histogram, stack_offsets
from cohortlab.sources.tables import read_table

# Product lines that count as new, and the youngest customer age used as the age origin.
NEW_LINES = ("Active", "Advance")
AGE_ORIGIN = 17.0
MEASURES = ("age", "hhld_median_inc", "population")


def recode(customers: DataFrame, new_lines=NEW_LINES, age_origin: float = AGE_ORIGIN) -> DataFrame:
    """Adds ``new_customer`` (0 for a NULL line), ``sex_male`` (NULL stays NULL) and ``age_shifted``."""
    return customers.withColumns({
        "new_customer": recode_binary("line", new_lines),
        "sex_male": recode_binary("sex", ["Male"], keep_null=True),
        "age_shifted": F.col("age") - F.lit(age_origin),
    })


def prepare_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers recoded for the study: new-line flag, sex as 0/1 and age shifted by 17."""
    c = recode(read_table(spark, data_dir, "customers"))
    return c.select("cust_id", "new_customer", "sex_male", "age_shifted", "csduid", "hhld_median_inc",
                    "population", "skin_tone")


def _measures_long(spark: SparkSession, data_dir: str) -> DataFrame:
    c = recode(read_table(spark, data_dir, "customers"))
    pairs = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in MEASURES)
    return c.selectExpr("new_customer", f"stack({len(MEASURES)}, {pairs}) AS (measure, value)")


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and sample variance of age, income and population per segment, and the mean gap."""
    stats = _measures_long(spark, data_dir).groupBy("measure", "new_customer").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.var_samp("value").alias("variance"))
    gaps = stats.groupBy("measure").agg(
        (F.max(F.when(F.col("new_customer") == 1, F.col("mean")))
         - F.max(F.when(F.col("new_customer") == 0, F.col("mean")))).alias("mean_gap"))
    return stats.join(gaps, "measure", "inner").select(
        "measure", F.col("new_customer").cast("int"), "n", "mean", "variance", "mean_gap")


def sex_by_segment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by segment and coded sex with totals; ``all`` also counts customers of unknown sex."""
    c = recode(read_table(spark, data_dir, "customers"))
    new = F.col("new_customer") == 1
    row = lambda name, chosen: F.struct(
        F.lit(name).alias("segment"), F.count_if(chosen & (F.col("sex_male") == 0)).alias("female"),
        F.count_if(chosen & (F.col("sex_male") == 1)).alias("male"), F.count_if(chosen).alias("all"))
    rows = c.agg(F.array(row("new", new), row("old", ~new), row("total", F.lit(True))).alias("rows"))
    return rows.select(F.inline("rows"))


def sessions_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sleep sessions left-joined to their customers, with flags per minute of sleep."""
    s = read_table(spark, data_dir, "sleep_sessions")
    c = read_table(spark, data_dir, "customers").select("cust_id", "skin_tone", "csduid")
    joined = s.join(c, "cust_id", "left")
    rate = F.when(F.col("duration") != 0, ratio("flags", "duration"))
    return joined.withColumn("flag_per_duration", rate)


def flag_rate_by_skin_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of flags per minute (a mean of ratios) per skin tone; NULL tone includes unknown customers."""
    j = sessions_with_customers(spark, data_dir)
    return j.groupBy("skin_tone").agg(
        F.count(F.lit(1)).alias("sessions"), F.count("flag_per_duration").alias("rated"),
        F.avg("flag_per_duration").alias("mean_flag_per_duration"))


def flag_rate_histogram_by_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histogram of flags per minute stacked by skin tone, with each tone's offset in its bin."""
    j = sessions_with_customers(spark, data_dir)
    hist = centered_histogram(j, "flag_per_duration", [], ["skin_tone"], bins=30)
    return stack_offsets(hist, ["bin"], "skin_tone").select(
        "bin", "skin_tone", "xmin", "xmax", "count", "offset")


def segment_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histograms of age, income and population per segment, edges shared by both segments."""
    hist = centered_histogram(_measures_long(spark, data_dir), "value", ["measure"], ["new_customer"], bins=30)
    return hist.select("measure", F.col("new_customer").cast("int"), "bin", "xmin", "xmax", "count")


def segment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, whiskers and outlier counts of each measure per segment."""
    out = box_stats(_measures_long(spark, data_dir), "value", ["measure", "new_customer"], exact=True)
    return out.withColumn("new_customer", F.col("new_customer").cast("int"))


def segment_box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers with approximate quartiles, for segments too large to sort."""
    out = box_stats(_measures_long(spark, data_dir), "value", ["measure", "new_customer"], exact=False)
    return out.withColumn("new_customer", F.col("new_customer").cast("int"))


COEFFICIENT_SCHEMA = StructType([
    StructField("term", StringType(), False), StructField("estimate", DoubleType(), True),
    StructField("std_error", DoubleType(), True), StructField("df_resid", LongType(), True),
    StructField("residual_variance", DoubleType(), True),
])


def coefficient_table(spark: SparkSession, fit, names: list[str] | None = None) -> DataFrame:
    """Coefficient rows of a fit with t statistics, two-sided p-values and the residual variance.

    Every term takes a degree of freedom, also one that cannot be estimated. Estimates stand without a
    standard error when no degrees of freedom are left.
    """
    df = fit.n_used - len(fit.terms)
    widen = math.sqrt(fit.df_resid / df) if df > 0 else math.nan
    known = lambda value: None if math.isnan(value) else float(value)
    rows = [(name, known(est), known(se * widen), df, fit.rss / df if df > 0 else None)
            for name, est, se in zip(names or fit.terms, fit.estimate, fit.std_error)]
    tbl = spark.createDataFrame(rows, COEFFICIENT_SCHEMA)
    t = F.when(F.col("std_error") > 0, F.col("estimate") / F.col("std_error"))
    return tbl.withColumn("t_value", t).withColumn("p_value", t_two_sided_p(F.col("t_value"), F.col("df_resid")))


def age_ols_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of shifted age on the new-customer flag: coefficients and residual variance."""
    return age_fit(recode(read_table(spark, data_dir, "customers")))


def age_fit(customers: DataFrame) -> DataFrame:
    """The fit of ``age_ols_by_segment`` over rows with new_customer and age_shifted; without an age a row is left out."""
    c, spark = customers.where(F.col("age_shifted").isNotNull()), customers.sparkSession
    fit = ols(c, "age_shifted", ["new_customer"])
    tbl = coefficient_table(spark, fit, ["(Intercept)", "new_customer1"])
    return tbl.select("term", "estimate", "std_error", "t_value", "p_value", "residual_variance",
                      F.lit(fit.n_used).cast("bigint").alias("n_used"))


