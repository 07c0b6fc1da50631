"""Two-way block designs (block + treatment) by least squares and REML, without a dense design.

Spark reduces the plots to cells (block, treatment) and the cells to one profile row per block:
for every treatment level the block's plot count and mean yield, plus its squared deviations
from the cell means. Every model below is a set of sums over these profiles:

* The additive model absorbs the block effects by centring within blocks, so the treatment
  effects solve a system with one row per non-baseline treatment (Frisch-Waugh-Lovell). Block
  coefficients and their standard errors then follow per block by block inversion of X'X, as
  columns of the block table; the driver only holds sums over blocks.
* The REML fit with random block and cell intercepts depends on a block only through its
  pattern of cell sizes and its cell means, so Spark pre-sums cell means and their products per
  pattern. A block design has few patterns (a balanced one has one); the number of distinct
  cell sizes in any design is at most sqrt(2 x plots).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.distributions import t_two_sided_p
from cohortlab.models.linear import solve_normal_equations
from cohortlab.models.mixed import MixedFit, nelder_mead


def valid_plots(plots: DataFrame, block: str, treat: str, y: str) -> DataFrame:
    """Plots with a block, a treatment and a yield; the others cannot enter any of the models."""
    return plots.where(F.col(block).isNotNull() & F.col(treat).isNotNull() & F.col(y).isNotNull())


def treatment_levels(rows: DataFrame, treat: str) -> list[str]:
    """Sorted treatment levels; the first is the baseline. A design factor has a handful of levels."""
    return [r[0] for r in rows.select(treat).distinct().orderBy(treat).collect()]


def block_profiles(rows: DataFrame, block: str, treat: str, y: str, levels: list[str]) -> DataFrame:
    """One row per block: ``n`` and ``mean`` arrays by treatment level (0 where a cell is empty), ``ss``.

    ``ss`` sums the squared deviations of the block's plots from their cell means; ``cells``,
    ``min_n`` and ``max_n`` describe the block's non-empty cells.
    """
    cells = rows.groupBy(block, treat).agg(
        F.count(F.lit(1)).cast("double").alias("_n"), F.avg(y).alias("_m"),
        (F.coalesce(F.var_pop(y), F.lit(0.0)) * F.count(F.lit(1))).alias("_ss"))

    def by_level(c: str) -> Column:
        return F.array(*[F.coalesce(F.max(F.when(F.col(treat) == lv, F.col(c))), F.lit(0.0)) for lv in levels])

    return cells.groupBy(F.col(block).alias("block")).agg(
        by_level("_n").alias("n"), by_level("_m").alias("mean"), F.sum("_ss").alias("ss"),
        F.count(F.lit(1)).alias("cells"), F.min("_n").alias("min_n"), F.max("_n").alias("max_n"))


def _weights(unit: bool, k: int) -> list[Column]:
    if unit:
        return [F.when(F.col("n")[i] > 0, F.lit(1.0)).otherwise(F.lit(0.0)) for i in range(k)]
    return [F.col("n")[i] for i in range(k)]


def _block_mean(w: list[Column], k: int) -> Column:
    return sum((w[i] * F.col("mean")[i] for i in range(k)), F.lit(0.0)) / sum(w[1:], w[0])


def within_block_sums(profiles: DataFrame, k: int, unit: bool = False) -> dict:
    """Sums for the within-block system of the additive model, in one aggregate over the blocks.

    Also returns the design totals: ``N`` observations, ``B`` blocks, non-empty ``cells``,
    pooled within-cell ``ss``, the cell-size range, the sample variance of the block means and
    the grand mean. With ``unit`` every non-empty cell counts once with its mean as the
    observation (the additive model fitted to cell means).
    """
    w = _weights(unit, k)
    wb = sum(w[1:], w[0])
    ybar = _block_mean(w, k)
    dev = [F.col("mean")[i] - ybar for i in range(k)]
    own = F.lit(0.0) if unit else F.col("ss")
    aggs = [F.sum(wb).alias("N"), F.count(F.lit(1)).alias("B"),
            F.sum(own + sum((w[i] * dev[i] * dev[i] for i in range(k)), F.lit(0.0))).alias("yty")]
    aggs += [F.sum(w[i]).alias(f"d{i}") for i in range(1, k)]
    aggs += [F.sum(w[i] * w[j] / wb).alias(f"c{i}_{j}") for i in range(1, k) for j in range(i, k)]
    aggs += [F.sum(w[i] * dev[i]).alias(f"x{i}") for i in range(1, k)]
    aggs += [F.sum("cells").alias("cells"), F.sum("ss").alias("ss"), F.min("min_n").alias("min_n"),
             F.max("max_n").alias("max_n"), F.var_samp(ybar).alias("block_mean_var"),
             (F.sum(wb * ybar) / F.sum(wb)).alias("grand_mean")]
    return profiles.agg(*aggs).first().asDict()


@dataclass
class AdditiveFit:
    levels: list
    effects: np.ndarray      # treatment effects of the non-baseline levels (NaN when aliased)
    std_error: np.ndarray
    keep: list               # indices of the estimable effects
    inv: np.ndarray          # inverse of the within-block system over the estimable effects
    n_used: int
    blocks: int
    rss: float

    @property
    def rank(self) -> int:
        return self.blocks + len(self.keep)

    @property
    def df_resid(self) -> int:
        return self.n_used - self.rank

    @property
    def sigma2(self) -> float:
        return self.rss / self.df_resid if self.df_resid > 0 else math.nan


def solve_additive(sums: dict, levels: list) -> AdditiveFit:
    """Treatment effects of the additive model from ``within_block_sums``."""
    k = len(levels)
    n_used, blocks = int(round(sums["N"] or 0)), int(sums["B"])
    s = np.zeros((k - 1, k - 1))
    for i in range(1, k):
        for j in range(i, k):
            s[i - 1, j - 1] = s[j - 1, i - 1] = -sums[f"c{i}_{j}"]
        s[i - 1, i - 1] += sums[f"d{i}"]
    xty = np.array([sums[f"x{i}"] for i in range(1, k)], float)
    fit = solve_normal_equations(s, xty, float(sums["yty"]), n_used - blocks,
                                 [f"treatment{lv}" for lv in levels[1:]])
    keep = [i for i in range(k - 1) if not math.isnan(fit.estimate[i])]
    inv = np.linalg.inv(s[np.ix_(keep, keep)]) if keep else np.zeros((0, 0))
    return AdditiveFit(levels, fit.estimate, fit.std_error, keep, inv, n_used, blocks, fit.rss)


def _shares(fit: AdditiveFit) -> list[Column]:
    k = len(fit.levels)
    total = sum((F.col("n")[i] for i in range(1, k)), F.col("n")[0])
    return [F.col("n")[i + 1] / total for i in fit.keep]


def additive_coefficients(profiles: DataFrame, fit: AdditiveFit) -> DataFrame:
    """Coefficient table of ``yield ~ block + treatment`` in treatment coding, one row per term.

    A block's own intercept is ``a_b = ybar_b - sum_t share_bt effect_t``; the intercept is
    ``a`` of the first block and every other block's coefficient is ``a_b - a_first``, with
    variance ``sigma2 (1 / n_b + 1 / n_first + d' S^-1 d)`` for ``d`` the gap of the blocks'
    treatment shares and ``S`` the within-block system.
    """
    k = len(fit.levels)
    spark = profiles.sparkSession
    tau = [float(fit.effects[i]) for i in fit.keep]
    n_b = sum((F.col("n")[i] for i in range(1, k)), F.col("n")[0])
    ybar = _block_mean(_weights(False, k), k)
    shares = _shares(fit)
    own = ybar - sum((sh * t for sh, t in zip(shares, tau)), F.lit(0.0))
    per_block = profiles.select("block", n_b.alias("_nb"), own.alias("_a"),
                                *[sh.alias(f"_s{j}") for j, sh in enumerate(shares)])
    first = per_block.orderBy("block").limit(1).first()
    sigma2 = fit.sigma2

    def quad(gaps: list[Column]) -> Column:
        terms = [F.lit(float(fit.inv[i, j])) * gaps[i] * gaps[j]
                 for i in range(len(gaps)) for j in range(len(gaps))]
        return sum(terms, F.lit(0.0))

    gaps = [F.col(f"_s{j}") - F.lit(float(first[f"_s{j}"])) for j in range(len(shares))]
    var = F.lit(sigma2) * (1.0 / F.col("_nb") + 1.0 / float(first["_nb"]) + quad(gaps))
    blocks = per_block.where(F.col("block") != first["block"]).select(
        F.concat(F.lit("patch"), F.col("block")).alias("term"),
        (F.col("_a") - F.lit(float(first["_a"]))).alias("estimate"),
        F.when(F.lit(not math.isnan(sigma2)), F.sqrt(var)).alias("std_error"))
    s1 = np.array([float(first[f"_s{j}"]) for j in range(len(shares))])
    icpt_var = sigma2 * (1.0 / float(first["_nb"]) + (float(s1 @ fit.inv @ s1) if shares else 0.0))
    head = [("(Intercept)", float(first["_a"]), icpt_var)]
    for i, lv in enumerate(fit.levels[1:]):
        est = fit.effects[i]
        head.append((f"treatment{lv}", None if math.isnan(est) else float(est),
                     None if math.isnan(est) else float(fit.std_error[i]) ** 2))
    fixed = spark.createDataFrame(
        [(t, e, None if v is None or math.isnan(v) else math.sqrt(v)) for t, e, v in head],
        "term string, estimate double, std_error double")
    out = fixed.unionByName(blocks)
    t = F.when(F.col("std_error") > 0, F.col("estimate") / F.col("std_error"))
    return out.select("term", "estimate", "std_error", t.alias("t_value"),
                      t_two_sided_p(t, F.lit(fit.df_resid)).alias("p_value"))


def one_way_rss(rows: DataFrame, treat: str, y: str) -> tuple[int, int, float]:
    """(plots, levels, residual sum of squares) of ``yield ~ treatment``: squared deviations from level means."""
    r = rows.groupBy(treat).agg(F.count(F.lit(1)).alias("n"), F.var_pop(y).alias("v")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("k"), F.sum(F.col("v") * F.col("n")).alias("rss")).first()
    return int(r["n"] or 0), int(r["k"] or 0), float(r["rss"] or 0.0)


def pattern_table(rows: DataFrame, block: str, treat: str, y: str, levels: list[str], centre: float) -> DataFrame:
    """Per pattern ``n`` of cell sizes: blocks (``count``), sums ``s<i>`` of centred cell means and products ``p<i>_<j>``."""
    k = len(levels)
    prof = block_profiles(rows, block, treat, y, levels)
    dev = [F.when(F.col("n")[i] > 0, F.col("mean")[i] - F.lit(centre)).otherwise(F.lit(0.0)) for i in range(k)]
    aggs = [F.count(F.lit(1)).alias("count")]
    aggs += [F.sum(dev[i]).alias(f"s{i}") for i in range(k)]
    aggs += [F.sum(dev[i] * dev[j]).alias(f"p{i}_{j}") for i in range(k) for j in range(i, k)]
    return prof.groupBy("n").agg(*aggs)


def pattern_arrays(records, k: int):
    """(count[K], sizes[K, k], sums[K, k], products[K, k, k]) from pattern rows (Rows or dicts)."""
    cnt, sizes, sums, prods = [], [], [], []
    for r in records:
        prod = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                prod[i, j] = prod[j, i] = r[f"p{i}_{j}"]
        cnt.append(float(r["count"]))
        sizes.append(np.asarray(r["n"], float))
        sums.append([r[f"s{i}"] for i in range(k)])
        prods.append(prod)
    return (np.array(cnt, float), np.array(sizes, float).reshape(-1, k), np.array(sums, float).reshape(-1, k),
            np.array(prods, float).reshape(-1, k, k))


def cell_patterns(rows: DataFrame, block: str, treat: str, y: str, levels: list[str], centre: float):
    """The pattern table collected as arrays (see ``pattern_arrays``)."""
    return pattern_arrays(pattern_table(rows, block, treat, y, levels, centre).collect(), len(levels))


def _fixed_part(arrays, x_levels: np.ndarray) -> np.ndarray:
    """Z'Z over the patterns, without the within-cell squared deviations."""
    cnt, sizes, sums, prods = arrays
    p = x_levels.shape[1]
    zz = np.zeros((p + 1, p + 1))
    zz[:p, :p] = np.einsum("k,kt,ti,tj->ij", cnt, sizes, x_levels, x_levels)
    zz[:p, p] = zz[p, :p] = np.einsum("kt,kt,ti->i", sizes, sums, x_levels)
    zz[p, p] = float(np.sum(sizes * np.einsum("ktt->kt", prods)))
    return zz


def _ratio_part(arrays, x_levels: np.ndarray, g1: float, g2: float) -> tuple[np.ndarray, float]:
    """What the random effects take off Z'Z at ratios (g1, g2), and their log-determinant terms.

    Both are sums over patterns, so partial sums over any split of the patterns add up.
    """
    cnt, sizes, sums, prods = arrays
    p = x_levels.shape[1]
    present = sizes > 0
    diag = np.einsum("ktt->kt", prods)
    d = np.where(present, 1.0 + sizes * g2, 1.0)
    a = np.where(present, g2 / d * sizes ** 2, 0.0)
    sub = np.zeros((p + 1, p + 1))
    sub[:p, :p] = np.einsum("k,kt,ti,tj->ij", cnt, a, x_levels, x_levels)
    sub[:p, p] = np.einsum("kt,kt,ti->i", a, sums, x_levels)
    sub[p, p] = float(np.sum(a * diag))
    c = np.where(present, sizes / d, 0.0)
    mb = c.sum(axis=1)
    wb = g1 / (1.0 + g1 * mb)
    ux = c @ x_levels
    sub[:p, :p] += np.einsum("k,k,ki,kj->ij", wb, cnt, ux, ux)
    uy = np.einsum("kt,kt->k", c, sums)
    sub[:p, p] += np.einsum("k,ki,k->i", wb, ux, uy)
    sub[p, p] += float(np.einsum("k,kt,ku,ktu->", wb, c, c, prods))
    sub[p, :p] = sub[:p, p]
    logs = float(np.sum(cnt[:, None] * np.log(d)) + np.sum(cnt * np.log1p(g1 * mb)))
    return sub, logs


def _criterion(zz: np.ndarray, sub: np.ndarray, logs: float, n: int):
    p = zz.shape[0] - 1
    m = zz - sub
    mxx, mxy, myy = m[:p, :p], m[:p, p], m[p, p]
    sign, logdet = np.linalg.slogdet(mxx)
    if sign <= 0:
        return None
    inv = np.linalg.inv(mxx)
    beta = inv @ mxy
    r2 = float(myy - mxy @ beta)
    if r2 <= 0:
        return None
    sigma2 = r2 / (n - p)
    return float(logs + logdet + (n - p) * (1 + math.log(2 * math.pi * sigma2))), beta, inv, sigma2


def _fit(best, g1: float, g2: float, converged: bool) -> MixedFit:
    crit_val, beta, inv, sigma2 = best
    return MixedFit(beta, np.sqrt(np.diag(inv) * sigma2), sigma2, (g1, g2), crit_val, converged)


def reml_nested_patterns(arrays, x_levels: np.ndarray, ss_total: float, n: int) -> MixedFit:
    """REML for random block and cell intercepts from collected pattern arrays.

    ``x_levels[t]`` is the fixed-effect design row of treatment ``t``. With cell ``c`` of size
    ``n_c`` and centred mean ``e_c``, ``s_c = n_c [x_c, e_c]``; see ``cohortlab.models.mixed``
    for the criterion. Each evaluation costs one pass over the patterns, not over the data.
    """
    p = x_levels.shape[1]
    zz = _fixed_part(arrays, x_levels)
    zz[p, p] += ss_total

    def parts(g1: float, g2: float):
        return _criterion(zz, *_ratio_part(arrays, x_levels, g1, g2), n)

    def f(theta):
        r = parts(theta[0] ** 2, theta[1] ** 2)
        return r[0] if r else math.inf

    best = None
    for start in ([1.0, 1.0], [0.3, 0.3], [3.0, 0.1], [0.1, 3.0]):
        x, val, ok = nelder_mead(f, start)
        if best is None or val < best[1]:
            best = (x, val, ok)
    theta, _, converged = best
    g1, g2 = float(theta[0] ** 2), float(theta[1] ** 2)
    return _fit(parts(g1, g2), g1, g2, converged)


def _evaluator(points: np.ndarray, k: int, x_levels: np.ndarray):
    """mapInPandas body: partial ratio terms of every point (index -1: the fixed part) per partition."""
    def run(batches):
        import pandas as pd
        for pdf in batches:
            if len(pdf) == 0:
                continue
            arrays = pattern_arrays(pdf.to_dict("records"), k)
            out_k, out_i, out_v = [], [], []
            fixed = _fixed_part(arrays, x_levels).ravel()
            out_k += [-1] * len(fixed)
            out_i += list(range(len(fixed)))
            out_v += list(fixed)
            for j, (t1, t2) in enumerate(points):
                sub, logs = _ratio_part(arrays, x_levels, t1 * t1, t2 * t2)
                vals = list(sub.ravel()) + [logs]
                out_k += [j] * len(vals)
                out_i += list(range(len(vals)))
                out_v += vals
            yield pd.DataFrame({"k": out_k, "i": out_i, "v": out_v})
    return run


def reml_nested_on_spark(table: DataFrame, k: int, x_levels: np.ndarray, ss_total: float, n: int,
                         grid: int = 9, tol: float = 1e-7, start_high: float = 10.0) -> MixedFit:
    """The same REML fit with the pattern table left on Spark, for designs with very many patterns.

    The square roots of the two ratios are searched on a ``grid`` x ``grid`` lattice that zooms
    in on the best point (widening first while the best lies on the upper edge); each lattice is
    one Spark pass whose partitions return partial sums of the ratio terms per point. The upper
    edge widens at most eight times (ratios up to about 6.5e11 with the default start).
    """
    p = x_levels.shape[1]
    side = p + 1

    def evaluate(points: np.ndarray):
        parts = table.mapInPandas(_evaluator(points, k, x_levels), "k int, i int, v double")
        sums = parts.groupBy("k", "i").agg(F.sum("v").alias("v")).collect()
        fixed = np.zeros(side * side)
        terms = np.zeros((len(points), side * side + 1))
        for r in sums:
            if r.k < 0:
                fixed[r.i] = r.v
            else:
                terms[r.k, r.i] = r.v
        zz = fixed.reshape(side, side)
        zz[p, p] += ss_total
        return [_criterion(zz, t[:-1].reshape(side, side), float(t[-1]), n) for t in terms]

    lo, hi = np.zeros(2), np.full(2, start_high)
    best_pt, best = None, None
    widened = 0
    for _ in range(200):
        axes = [np.linspace(lo[d], hi[d], grid) for d in range(2)]
        points = np.array([(a, b) for a in axes[0] for b in axes[1]])
        results = evaluate(points)
        vals = [r[0] if r else math.inf for r in results]
        j = int(np.argmin(vals))
        if best is None or vals[j] <= best[0]:
            best_pt, best = points[j], results[j]
        step = (hi - lo) / (grid - 1)
        at_edge = [best_pt[d] >= hi[d] - step[d] / 2 for d in range(2)]
        if any(at_edge) and widened < 8:
            hi = np.where(at_edge, hi * 4.0, hi)
            widened += 1
            continue
        if np.all(step < tol * np.maximum(1.0, best_pt)):
            break
        lo, hi = np.maximum(best_pt - step, 0.0), best_pt + step
    g1, g2 = float(best_pt[0] ** 2), float(best_pt[1] ** 2)
    return _fit(best, g1, g2, best is not None)
