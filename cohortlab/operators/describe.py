"""Distribution summaries: shared-edge histograms, stacked offsets and box-plot numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.quantiles import approx_quantiles, exact_quantiles

EDGE_TOLERANCE = 1e-9


def centered_histogram(df: DataFrame, value: str, range_by: Sequence[str], facets: Sequence[str],
                       bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins whose centres run from the minimum to the maximum.

    Width is ``(hi - lo) / (bins - 1)`` and bin ``k`` covers ``(lo + (k - 1.5) w, lo + (k - 0.5) w]``,
    the first bin also holding its lower edge. ``lo`` and ``hi`` are taken per ``range_by`` group
    and shared by its ``facets``. Every bin of every facet with a value is returned, empty bins
    with count 0. A constant group gets a single bin.
    """
    range_by, facets = list(range_by), list(facets)
    if not range_by:
        whole = centered_histogram(df.withColumn("_all", F.lit(1)), value, ["_all"], facets, bins)
        return whole.drop("_all")
    vals = df.where(F.col(value).isNotNull()).select(*range_by, *facets, F.col(value).cast("double").alias("_x"))
    ranges = vals.groupBy(*range_by).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins - 1)
    nbins = F.when(F.col("_hi") > F.col("_lo"), F.lit(bins)).otherwise(F.lit(1))
    ranges = ranges.select(*range_by, "_lo", "_hi", width.alias("_w"), nbins.alias("_nb"))
    joined = vals.join(ranges, range_by, "inner")
    raw = F.ceil((F.col("_x") - F.col("_lo")) / F.col("_w") + F.lit(0.5 - EDGE_TOLERANCE))
    k = F.when(F.col("_nb") == 1, F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.col("_nb")))
    counts = joined.groupBy(*range_by, *facets, k.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("_c"))
    present = vals.select(*range_by, *facets).distinct().join(ranges, range_by, "inner")
    grid = present.select(*range_by, *facets, "_lo", "_w", "_nb",
                          F.explode(F.sequence(F.lit(1), F.col("_nb"))).alias("bin"))
    keys = range_by + facets + ["bin"]
    out = grid.join(counts, [grid[c].eqNullSafe(counts[c]) for c in keys], "left")
    xmin = F.when(F.col("_nb") == 1, F.col("_lo")).otherwise(F.col("_lo") + (grid["bin"] - 1.5) * F.col("_w"))
    xmax = F.when(F.col("_nb") == 1, F.col("_lo")).otherwise(F.col("_lo") + (grid["bin"] - 0.5) * F.col("_w"))
    return out.select(*[grid[c] for c in range_by + facets], grid["bin"].cast("int").alias("bin"),
                      xmin.alias("xmin"), xmax.alias("xmax"),
                      F.coalesce(F.col("_c"), F.lit(0)).cast("bigint").alias("count"))


def stack_offsets(hist: DataFrame, by: Sequence[str], fill: str) -> DataFrame:
    """Adds ``offset``: counts of the same bin over fill values sorted before this one (NULL last).

    The window partitions by bin, so it holds one row per fill value of a bin.
    """
    w = (Window.partitionBy(*by).orderBy(F.col(fill).asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, -1))
    return hist.withColumn("offset", F.coalesce(F.sum("count").over(w), F.lit(0)).cast("bigint"))


def box_stats(df: DataFrame, value: str, by: Sequence[str], exact: bool = True) -> DataFrame:
    """Quartiles, whiskers and outlier counts per group.

    Whiskers are the most extreme values within 1.5 IQR of the box. Quartiles come from
    ``exact_quantiles`` (linear interpolation) or ``approx_quantiles``; the whiskers and
    outliers are then counted exactly against the returned quartiles in one more pass.
    """
    by = list(by)
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    q = (exact_quantiles if exact else approx_quantiles)(df, by, value, probs)
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(*by, "n", "q1", "median", "q3",
                      (F.col("q1") - 1.5 * iqr).alias("_lf"), (F.col("q3") + 1.5 * iqr).alias("_uf"))
    vals = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_x"))
    joined = vals.join(fences, by, "inner")
    outside = (F.col("_x") < F.col("_lf")) | (F.col("_x") > F.col("_uf"))
    whiskers = joined.groupBy(*by).agg(
        F.min(F.when(F.col("_x") >= F.col("_lf"), F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(F.col("_x") <= F.col("_uf"), F.col("_x"))).alias("upper_whisker"),
        F.sum(F.when(outside, 1).otherwise(0)).cast("bigint").alias("outliers"))
    return fences.join(whiskers, by, "inner").select(
        *by, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")
