"""Exact and approximate quantiles per group without holding a group in one buffer.

``exact_quantiles`` first brackets each requested order statistic with two approximate
percentiles, counts the values below the bracket, and sorts only the distinct values inside
it. With a relative sketch error of 1e-5 and a bracket of +/-0.2% of ranks, the sorted part
is a small fraction of a large group. Groups of at most ``1 / band`` values are small enough
to be taken whole, which also covers the rank rounding of small groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: dict[str, float],
                     accuracy: int = 10000) -> DataFrame:
    """Per group: ``n`` and one approximate quantile column per entry of ``probs``.

    Each quantile is an observed value whose rank is within ``n / accuracy`` of the target.
    """
    names = list(probs)
    q = F.percentile_approx(F.col(value), [float(probs[k]) for k in names], accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(*by).agg(F.count(value).alias("n"), q.alias("_q"))
    return agg.select(*by, "n", *[F.col("_q")[i].cast("double").alias(k) for i, k in enumerate(names)])


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: dict[str, float],
                    band: float = 0.002, accuracy: int = 100000) -> DataFrame:
    """Per group: ``n`` and exact quantiles with linear interpolation (position p (n - 1) from 0).

    For each requested level, the rows below its bracket collapse into one row keyed by
    negative infinity, the rows inside it are counted per distinct value, and one running
    sum over that short sorted list gives every value's rank.
    """
    by = list(by)
    names = list(probs)
    vals = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    small = int(math.ceil(1.0 / band))
    stats = vals.groupBy(*by).agg(
        F.count("_v").alias("n"),
        F.percentile_approx("_v", [max(probs[k] - band, 0.0) for k in names], accuracy).alias("_lo"),
        F.percentile_approx("_v", [min(probs[k] + band, 1.0) for k in names], accuracy).alias("_hi"),
    )
    joined = vals.join(stats, by, "inner")
    whole = F.col("n") <= small
    keyed = []
    for i in range(len(names)):
        below = ~whole & (F.col("_v") < F.col("_lo")[i])
        inside = whole | F.col("_v").between(F.col("_lo")[i], F.col("_hi")[i])
        keyed.append(F.when(below, F.struct(F.lit(i).alias("k"), F.lit(float("-inf")).alias("v")))
                     .when(inside, F.struct(F.lit(i).alias("k"), F.col("_v").alias("v"))))
    entries = F.filter(F.array(*keyed), lambda x: x.isNotNull())
    freq = (joined.select(*by, "n", F.explode(entries).alias("_e"))
            .groupBy(*by, F.col("_e.k").alias("_k"), F.col("_e.v").alias("_x"))
            .agg(F.count(F.lit(1)).alias("_c"), F.first("n").alias("n")))
    w = Window.partitionBy(*by, "_k").orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = freq.withColumn("_end", F.sum("_c").over(w))
    levels = F.element_at(F.array(*[F.lit(float(probs[k])) for k in names]), F.col("_k") + 1)
    h = levels * (F.col("n") - 1)
    located = ranked.select(*by, "n", "_k", "_x", "_end", F.floor(h).alias("_h1"), F.ceil(h).alias("_h2"),
                            (h - F.floor(h)).alias("_frac"))
    aggs = [F.first("n").alias("n")]
    for i, k in enumerate(names):
        this = F.col("_k") == i
        aggs += [F.min(F.when(this & (F.col("_end") > F.col("_h1")), F.col("_x"))).alias(f"_a{i}"),
                 F.min(F.when(this & (F.col("_end") > F.col("_h2")), F.col("_x"))).alias(f"_b{i}"),
                 F.max(F.when(this, F.col("_frac"))).alias(f"_f{i}")]
    picked = located.groupBy(*by).agg(*aggs)
    return picked.select(*by, "n", *[
        (F.col(f"_a{i}") + F.col(f"_f{i}") * (F.col(f"_b{i}") - F.col(f"_a{i}"))).alias(k)
        for i, k in enumerate(names)])
