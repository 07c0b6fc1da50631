"""Mixed models of the customer study with a random intercept per census area."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from cohortlab.models.mixed import reml_by_group_size
from cohortlab.plans.customers import recode
from cohortlab.sources.tables import read_table

LMM_SCHEMA = StructType([
    StructField("term", StringType(), False), StructField("estimate", DoubleType(), True),
    StructField("std_error", DoubleType(), True), StructField("t_value", DoubleType(), True),
    StructField("n_used", LongType(), False), StructField("n_areas", LongType(), False),
    StructField("degenerate", BooleanType(), False),
])


def random_intercept_lmm(rows: DataFrame, y: str, xs: list[str], group: str):
    """REML fit of ``y`` on an intercept and ``xs`` with a random intercept per ``group``.

    Returns (fit or None, n_used, n_groups, degenerate, y_mean, y_scale). The response is
    centred and scaled on a first pass; per group Spark sums the design columns, then sums the
    outer products of those group sums per group size, so the driver receives one small
    matrix per distinct group size. ``degenerate`` is true when the response never varies
    within a group, in which case no fit is attempted.
    """
    data = rows.select(F.col(group).alias("_g"), F.col(y).cast("double").alias("_y"),
                       *[F.col(x).cast("double").alias(x) for x in xs]).dropna()
    first = data.agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("m"), F.stddev_pop("_y").alias("s"),
                     F.count_distinct("_g").alias("groups")).first()
    n, groups = int(first["n"]), int(first["groups"])
    spread = (data.groupBy("_g").agg((F.max("_y") - F.min("_y")).alias("r"))
              .agg(F.max("r")).first()[0]) if n else None
    degenerate = n == 0 or spread is None or spread == 0
    if degenerate:
        return None, n, groups, True, None, None
    mean, scale = float(first["m"]), float(first["s"]) or 1.0
    cols = ["_one"] + xs + ["_yc"]
    z = data.select("_g", F.lit(1.0).alias("_one"), *xs, ((F.col("_y") - mean) / scale).alias("_yc"))
    k = len(cols)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    # deviations from group means are summed by a stable one-pass aggregate, never as a difference of large sums
    sums = z.groupBy("_g").agg(F.count(F.lit(1)).alias("size"), *[F.sum(c).alias(f"s{i}") for i, c in enumerate(cols)],
                               *[F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}") for i, j in pairs])
    by_size = sums.groupBy("size").agg(
        F.count(F.lit(1)).alias("groups"),
        *[F.sum(F.col(f"s{i}") * F.col(f"s{j}")).alias(f"o{i}_{j}") for i, j in pairs],
        *[F.sum(F.col(f"c{i}_{j}") * F.col("size")).alias(f"w{i}_{j}") for i, j in pairs]).collect()
    sizes = np.array([r["size"] for r in by_size], float)
    counts = np.array([r["groups"] for r in by_size], float)
    within, outer = np.zeros((k, k)), np.zeros((len(by_size), k, k))
    for i, j in pairs:
        within[i, j] = within[j, i] = math.fsum(r[f"w{i}_{j}"] for r in by_size)
        outer[:, i, j] = outer[:, j, i] = [r[f"o{i}_{j}"] for r in by_size]
    fit = reml_by_group_size(within, sizes, counts, outer, n)
    return fit, n, groups, False, mean, scale


def _area_lmm(spark: SparkSession, data_dir: str, response: str) -> DataFrame:
    c = recode(read_table(spark, data_dir, "customers")).where(
        F.col(response).isNotNull() & F.col("csduid").isNotNull())
    fit, n, groups, degenerate, mean, scale = random_intercept_lmm(c, response, ["new_customer"], "csduid")
    terms = ["(Intercept)", "new_customer1", "sd_csduid", "sd_residual"]
    if degenerate:
        rows = [(t, None, None, None, n, groups, True) for t in terms]
    else:
        beta = fit.beta * scale
        beta[0] += mean
        se = fit.std_error * scale
        sigma = math.sqrt(fit.sigma2) * scale
        rows = [("(Intercept)", float(beta[0]), float(se[0]), float(beta[0] / se[0]), n, groups, False),
                ("new_customer1", float(beta[1]), float(se[1]), float(beta[1] / se[1]) if se[1] > 0 else None,
                 n, groups, False),
                ("sd_csduid", sigma * math.sqrt(fit.ratios[0]), None, None, n, groups, False),
                ("sd_residual", sigma, None, None, n, groups, False)]
    return spark.createDataFrame(rows, LMM_SCHEMA)


def income_lmm_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area median income on the new-customer flag with a random area intercept (REML)."""
    return _area_lmm(spark, data_dir, "hhld_median_inc")


def population_lmm_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area population on the new-customer flag with a random area intercept (REML)."""
    return _area_lmm(spark, data_dir, "population")
