"""Block-design field trial (``plots``: patch, treatment, yield): least squares, variance analysis, REML.

Spark reduces the plots to one profile row per patch (plot count, mean and squared deviations
per treatment). Every fit is exact from sums over those profiles, so the driver holds sums over
patches and one row per pattern of cell sizes, never a row per patch or per plot; the per-patch
coefficients stay a DataFrame.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from cohortlab.functions.distributions import chi2_upper
from cohortlab.models.blocks import (additive_coefficients, block_profiles, one_way_rss, pattern_arrays,
                                     pattern_table, reml_nested_on_spark, reml_nested_patterns, solve_additive,
                                     treatment_levels, valid_plots, within_block_sums)
from cohortlab.session import output_path
from cohortlab.sources.tables import overwrite_table, read_table

MODELS = ("treatment", "additive", "interaction")

FIT_SCHEMA = StructType([
    StructField("model", StringType(), False), StructField("n_used", LongType(), False),
    StructField("rank", LongType(), False), StructField("rss", DoubleType(), True),
    StructField("residual_variance", DoubleType(), True),
])


class Trial:
    """The valid plots of a trial, its treatment levels and its per-patch profiles."""

    def __init__(self, plots: DataFrame):
        self.rows = valid_plots(plots, "patch", "treatment", "yield")
        self.levels = treatment_levels(self.rows, "treatment")
        self.profiles = block_profiles(self.rows, "patch", "treatment", "yield", self.levels)

    @property
    def k(self) -> int:
        return len(self.levels)


def _trial(spark: SparkSession, data_dir: str) -> Trial:
    return Trial(read_table(spark, data_dir, "plots"))


def model_fits(trial: Trial) -> dict:
    """(n_used, rank, rss) of the treatment-only, additive and interaction fits."""
    n1, k1, rss1 = one_way_rss(trial.rows, "treatment", "yield")
    sums = within_block_sums(trial.profiles, trial.k)
    add = solve_additive(sums, trial.levels)
    return {"treatment": (n1, k1, rss1), "additive": (add.n_used, add.rank, add.rss),
            "interaction": (add.n_used, int(sums["cells"] or 0), float(sums["ss"] or 0.0))}


def block_model_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual sums and variances of the treatment-only, additive and interaction least-squares fits."""
    fits = model_fits(_trial(spark, data_dir))
    rows = [(m, n, r, rss, rss / (n - r) if n > r else None) for m, (n, r, rss) in fits.items()]
    return spark.createDataFrame(rows, FIT_SCHEMA)


def block_ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of yield ~ patch + treatment, one row per patch beyond the first."""
    trial = _trial(spark, data_dir)
    fit = solve_additive(within_block_sums(trial.profiles, trial.k), trial.levels)
    return additive_coefficients(trial.profiles, fit)


def block_likelihood_ratio_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood-ratio tests between the three nested fits, ``n ln(rss_small / rss_large)`` on the rank gap."""
    fits = model_fits(_trial(spark, data_dir))
    rows = []
    for small, large in (("treatment", "additive"), ("treatment", "interaction"), ("additive", "interaction")):
        (n, ra, a), (_, rb, b) = fits[small], fits[large]
        stat = n * math.log(a / b) if a > 0 and b > 0 else None
        rows.append((small, large, stat, rb - ra))
    schema = StructType([StructField("smaller", StringType(), False), StructField("larger", StringType(), False),
                         StructField("statistic", DoubleType(), True), StructField("df", LongType(), False)])
    tbl = spark.createDataFrame(rows, schema)
    return tbl.withColumn("p_value", chi2_upper(F.col("statistic"), F.col("df")))


def variance_components(trial: Trial) -> list[tuple]:
    """Raw residual variances (patch means, additive fit to cell means, within cells) and components."""
    sums = within_block_sums(trial.profiles, trial.k)
    raw_block = sums["block_mean_var"]
    raw_int = solve_additive(within_block_sums(trial.profiles, trial.k, unit=True), trial.levels).sigma2
    raw_int = None if math.isnan(raw_int) else raw_int
    plots, cells = int(round(sums["N"] or 0)), int(sums["cells"] or 0)
    raw_res = float(sums["ss"]) / (plots - cells) if plots > cells else None
    complete = cells == int(sums["B"]) * trial.k
    balanced = (complete and sums["min_n"] == sums["max_n"]
                and None not in (raw_block, raw_int, raw_res))
    out = []
    if balanced:
        n = float(sums["min_n"])
        comps = {"residual": raw_res, "interaction": raw_int - raw_res / n,
                 "block": raw_block - raw_int / trial.k}
        clamped = {k: v < 0 for k, v in comps.items()}
        comps = {k: max(v, 0.0) for k, v in comps.items()}
        total = sum(comps.values())
        for src, raw in (("block", raw_block), ("interaction", raw_int), ("residual", raw_res)):
            out.append((src, raw, comps[src], comps[src] / total if total > 0 else None, clamped[src]))
    else:
        for src, raw in (("block", raw_block), ("interaction", raw_int), ("residual", raw_res)):
            out.append((src, raw, None, None, None))
    return out


def block_variance_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw block, interaction and residual variances, with proper components and shares when balanced."""
    schema = StructType([
        StructField("source", StringType(), False), StructField("raw_variance", DoubleType(), True),
        StructField("component", DoubleType(), True), StructField("share", DoubleType(), True),
        StructField("clamped", BooleanType(), True)])
    return spark.createDataFrame(variance_components(_trial(spark, data_dir)), schema)


# Patterns of cell sizes the driver takes whole; designs with more are fitted with the patterns on Spark.
DRIVER_PATTERNS = 100_000


def nested_block_lmm(spark: SparkSession, data_dir: str, driver_patterns: int = DRIVER_PATTERNS) -> DataFrame:
    """REML fit of yield on treatment with random intercepts for patch and for treatment within patch.

    At most ``driver_patterns`` + 1 pattern rows reach the driver; beyond that the pattern table
    is written once and the criterion is evaluated on Spark, a lattice of ratios per pass.
    """
    trial = _trial(spark, data_dir)
    sums = within_block_sums(trial.profiles, trial.k)
    gm = float(sums["grand_mean"])
    table = pattern_table(trial.rows, "patch", "treatment", "yield", trial.levels, gm)
    x_levels = np.eye(trial.k)
    x_levels[:, 0] = 1.0
    names = ["(Intercept)"] + [f"treatment{lv}" for lv in trial.levels[1:]]
    ss, n = float(sums["ss"]), int(round(sums["N"]))
    head = table.limit(driver_patterns + 1).collect()
    if len(head) <= driver_patterns:
        fit = reml_nested_patterns(pattern_arrays(head, trial.k), x_levels, ss, n)
    else:
        written = overwrite_table(table, output_path(spark, "field_trial", data_dir, "cell_patterns"))
        fit = reml_nested_on_spark(written, trial.k, x_levels, ss, n)
    beta = fit.beta.copy()
    beta[0] += gm
    rows = [(nm, float(b), float(se), float(b / se) if se > 0 else None)
            for nm, b, se in zip(names, beta, fit.std_error)]
    g1, g2 = fit.ratios
    rows += [("sd_patch", math.sqrt(g1 * fit.sigma2), None, None),
             ("sd_patch_treatment", math.sqrt(g2 * fit.sigma2), None, None),
             ("sd_residual", math.sqrt(fit.sigma2), None, None),
             ("reml_criterion", fit.criterion, None, None)]
    schema = StructType([StructField("term", StringType(), False), StructField("estimate", DoubleType(), True),
                         StructField("std_error", DoubleType(), True), StructField("t_value", DoubleType(), True)])
    return spark.createDataFrame(rows, schema)
