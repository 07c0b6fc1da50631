"""Generalised mixed models of the customer study, with a random intercept per census area."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from cohortlab.functions.distributions import normal_two_sided_p
from cohortlab.models import glmm
from cohortlab.plans.customers import recode
from cohortlab.sources.tables import read_table

GLMM_SCHEMA = StructType([
    StructField("term", StringType(), False), StructField("estimate", DoubleType(), True),
    StructField("std_error", DoubleType(), True), StructField("n_used", LongType(), False),
    StructField("converged", BooleanType(), False),
])

NEW_CUSTOMER_TERMS = ["sex_male", "age_shifted", "hhld_median_inc"]

# Chi-square quantile with 1 degree of freedom at 0.95, the profile-likelihood cut-off.
CHI2_1_95 = 3.841459
# Distance to which interval bounds are searched: beyond it, exponentials leave the range of doubles.
FARTHEST = 600.0


def _standardise(rows: DataFrame, cols: list[str]) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    stats = rows.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    means = np.array([stats[f"m_{c}"] for c in cols], float)
    scales = np.array([stats[f"s_{c}"] or 1.0 for c in cols], float)
    scales[scales == 0] = 1.0
    out = rows.withColumns({c: (F.col(c) - F.lit(float(m))) / F.lit(float(s)) for c, m, s in zip(cols, means, scales)})
    return out, means, scales


def _unstandardise(beta: np.ndarray, cov: np.ndarray, means: np.ndarray, scales: np.ndarray):
    """Map intercept-first coefficients of standardised predictors back to the original scale."""
    k = len(beta)
    a = np.eye(k)
    a[1:, 1:] = np.diag(1.0 / scales)
    a[0, 1:] = -means / scales
    return a @ beta, a @ cov @ a.T


def _glmm_table(spark: SparkSession, names, beta, se, sigma, group_term, n_used, converged, extra=None):
    rows = [(n, float(b), float(s), n_used, converged) for n, b, s in zip(names, beta, se)]
    rows.append((group_term, float(sigma), None, n_used, converged))
    tbl = spark.createDataFrame(rows, GLMM_SCHEMA)
    z = F.when(F.col("std_error") > 0, F.col("estimate") / F.col("std_error"))
    tbl = tbl.withColumn("z_value", z).withColumn("p_value", normal_two_sided_p(F.col("z_value")))
    return tbl


def used_customers(customers: DataFrame) -> DataFrame:
    """Recoded customers without a NULL in any column of the new-customer model."""
    return recode(customers).select("cust_id", "csduid", "new_customer", *NEW_CUSTOMER_TERMS).dropna(
        subset=["csduid", "new_customer", *NEW_CUSTOMER_TERMS])


def _fit_new_customers(used: DataFrame):
    """Fit on standardised predictors; the caller unpersists the returned data's collapsed rows."""
    std, means, scales = _standardise(used, NEW_CUSTOMER_TERMS)
    data = glmm.prepare(std, "csduid", NEW_CUSTOMER_TERMS, "new_customer", glmm.BINOMIAL)
    rate = min(max(std.agg(F.avg("new_customer")).first()[0], 1e-6), 1 - 1e-6)
    start = np.zeros(len(NEW_CUSTOMER_TERMS) + 1)
    start[0] = math.log(rate / (1 - rate))
    fitted, state = glmm.fit(data, start, 0.5)
    cov = 2.0 * np.linalg.pinv(state.hessian)[:-1, :-1]
    beta, cov = _unstandardise(fitted.beta, cov, means, scales)
    return data, fitted, beta, np.sqrt(np.maximum(np.diag(cov), 0.0))


def new_customer_fit(customers: DataFrame) -> DataFrame:
    """The model of ``new_customer_glmm`` for any customer table."""
    data, fitted, beta, se = _fit_new_customers(used_customers(customers))
    data.collapsed.unpersist()
    out = _glmm_table(customers.sparkSession, ["(Intercept)"] + NEW_CUSTOMER_TERMS, beta, se, fitted.sigma, "sd_csduid",
                      fitted.n_used, fitted.converged)
    return out.select("term", "estimate", "std_error", "z_value", "p_value", "n_used", "converged")


def new_customer_glmm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic mixed model of being a new customer on sex, age and area income, random area intercept."""
    return new_customer_fit(read_table(spark, data_dir, "customers"))


def new_line_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every old-line customer's chance of being a new-line customer: cust_id, csduid and probability.

    The chance adds the area's most probable intercept to the model's estimates; the areas' intercepts are found where
    their rows lie and joined back to the customers. Without a finite optimum of the model every probability is NULL.
    """
    used = used_customers(read_table(spark, data_dir, "customers"))
    old = used.where("new_customer = 0")
    if used.select("new_customer").distinct().count() < 2:
        return old.select("cust_id", "csduid", F.lit(None).cast("double").alias("probability"))
    data, fitted, beta, _ = _fit_new_customers(used)
    data.collapsed.unpersist()  # the plan below collapses the rows once more when it runs
    areas = glmm.group_intercepts(data, np.append(fitted.beta, fitted.sigma))
    linear = F.lit(float(beta[0])) + F.col("intercept")
    for name, estimate in zip(NEW_CUSTOMER_TERMS, beta[1:]):
        linear = linear + F.col(name) * F.lit(float(estimate))
    probability = 1 / (1 + F.exp(-linear)) if fitted.converged else F.lit(None).cast("double")
    return old.join(areas, old["csduid"] == areas["_g"]).select("cust_id", "csduid", probability.alias("probability"))


def _flag_rows(spark: SparkSession, data_dir: str):
    s = read_table(spark, data_dir, "sleep_sessions")
    c = read_table(spark, data_dir, "customers").select("cust_id", "skin_tone", "csduid")
    joined = s.join(c, "cust_id", "left")
    ok = (F.col("flags").isNotNull() & F.col("skin_tone").isNotNull() & F.col("csduid").isNotNull()
          & F.col("duration").isNotNull() & (F.col("duration") > 0))
    counts = joined.agg(F.sum(F.when(ok, 1).otherwise(0)).alias("used"), F.count(F.lit(1)).alias("all")).first()
    used = joined.where(ok)
    levels = [r[0] for r in used.select("skin_tone").distinct().orderBy("skin_tone").collect()]
    dummies = {f"tone_{i}": (F.col("skin_tone") == lvl).cast("double") for i, lvl in enumerate(levels[1:])}
    return used.withColumns(dummies), levels, int(counts["used"] or 0), int((counts["all"] or 0) - (counts["used"] or 0))


def _flags_fit(spark: SparkSession, data_dir: str):
    rows, levels, n_used, n_dropped = _flag_rows(spark, data_dir)
    xs = [f"tone_{i}" for i in range(len(levels) - 1)]
    data = glmm.prepare(rows, "csduid", xs, "flags", glmm.POISSON, exposure="duration")
    tot = rows.agg(F.sum("flags"), F.sum("duration")).first()
    start = np.zeros(len(xs) + 1)
    start[0] = math.log(max(tot[0], 1e-9) / tot[1])
    fitted, state = glmm.fit(data, start, 0.5)
    names = ["(Intercept)"] + [f"skin_tone{lvl}" for lvl in levels[1:]]
    return data, fitted, state, names, n_used, n_dropped


def flags_poisson_glmm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson mixed model of sleep flags on skin tone, log duration as offset, random area intercept."""
    data, fitted, state, names, n_used, n_dropped = _flags_fit(spark, data_dir)
    data.collapsed.unpersist()
    out = _glmm_table(spark, names, fitted.beta, fitted.std_error, fitted.sigma, "sd_csduid", n_used,
                      fitted.converged)
    return out.select("term", "estimate", "std_error", "z_value", "p_value", "n_used",
                      F.lit(n_dropped).cast("bigint").alias("n_dropped"), "converged")


def _held_fits(evaluate, starts: list[np.ndarray], held: list[int], derivatives=None) -> list[glmm.NewtonState]:
    """Fit all parameters but the held one from each start, going on for as long as a fit that has not converged improves."""
    frees = [[i for i in range(len(start)) if i != j] for start, j in zip(starts, held)]
    states = glmm.minimise(evaluate, starts, frees, batch_derivatives=derivatives)
    while True:
        open_fits = [k for k, state in enumerate(states) if not state.converged]
        again = glmm.minimise(evaluate, [states[k].theta for k in open_fits], [frees[k] for k in open_fits],
                              batch_derivatives=derivatives) if open_fits else []
        better = [(k, new) for k, new in zip(open_fits, again) if new.converged or new.deviance < states[k].deviance - 1e-7]
        if not better:
            return states
        for k, new in better:
            states[k] = new


def profile_intervals(evaluate, state: glmm.NewtonState, names: list[str], cutoff: float = CHI2_1_95, derivatives=None) -> dict:
    """Profile-likelihood interval (lower, upper) of every parameter, all bounds searched together.

    ``evaluate`` gives the deviance at each of a list of points, and ``derivatives`` also its gradient and Hessian (without
    it they are taken from differences), so all bounds share the passes over the data. A search walks outwards from the
    estimate, from the second step on twice as far each time, until the deviance with the parameter held there and the others
    fitted has risen by ``cutoff``. It then narrows that bracket by interpolating the signed root of the rise, which is
    nearly linear, or by halving where that gains little. A bound is None only if the deviance has not
    risen enough at ``FARTHEST`` either; the last parameter is a standard deviation and stops at 0.
    """
    best, target = state.theta.copy(), math.sqrt(cutoff)
    best[-1] = abs(best[-1])
    covariance = 2.0 * np.linalg.pinv(state.hessian)
    if state.theta[-1] < 0:
        covariance[-1] *= -1
        covariance[:, -1] *= -1
    variances = np.maximum(np.diag(covariance), 1e-12)
    errors = np.sqrt(variances)
    deviation = len(best) - 1

    def limited(j: int, value: float) -> float:
        return float(np.clip(value, 0.0 if j == deviation else -FARTHEST, FARTHEST))

    searches = {(j, side): {"inside": (best[j], 0.0), "outside": None, "theta": best, "beyond": None,
                            "step": min(target * errors[j], 4.0), "halve": False}
                for j in range(len(best)) for side in (-1, 1)}
    bounds = {}
    while len(bounds) < len(searches):
        open_searches = {key: search for key, search in searches.items() if key not in bounds}
        starts = []
        for (j, side), search in open_searches.items():
            (inside, low), outside = search["inside"], search["outside"]
            if outside is None:
                value = limited(j, best[j] + side * search["step"])
            elif search["halve"] or not math.isfinite(outside[1]):
                value = (inside + outside[0]) / 2
            else:
                value = inside + (target - low) / (outside[1] - low) * (outside[0] - inside)
            # the other parameters start where the fits so far let them expect to end
            start = search["theta"].copy()
            if search["beyond"] is not None:
                start += (value - inside) / (outside[0] - inside) * (search["beyond"] - start)
            elif inside == best[j]:
                start += np.clip((value - inside) * covariance[:, j] / variances[j], -1.0, 1.0)
            start[j] = value
            starts.append(start)
        fits = _held_fits(evaluate, starts, [j for j, _ in open_searches], derivatives)
        for ((j, side), search), start, fit in zip(open_searches.items(), starts, fits):
            value, root = float(start[j]), math.sqrt(max(fit.deviance - state.deviance, 0.0))
            width = abs(search["outside"][0] - search["inside"][0]) if search["outside"] else math.inf
            first = search["inside"][0] == best[j]
            if root <= target:
                search["inside"], search["theta"] = (value, root), fit.theta
            else:
                search["outside"], search["beyond"] = (value, root), fit.theta
            if search["outside"] is None:
                # the first step often ends just before the bound, so the second goes little beyond it
                search["step"] *= min(2.0, 2 * target / root - 0.999) if first and root > 0 else 2.0
                if value == limited(j, side * math.inf):
                    bounds[j, side] = 0.0 if j == deviation and side < 0 else None
                continue
            left = abs(search["outside"][0] - search["inside"][0])
            search["halve"] = left > width / 2
            if abs(root - target) < 1e-5 or left < 1e-7 * max(1.0, abs(value)):
                bounds[j, side] = value
    return {name: (bounds[j, -1], bounds[j, 1]) for j, name in enumerate(names)}


def glmm_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% profile-likelihood intervals for every parameter of the sleep-flag Poisson mixed model."""
    data, fitted, state, names, _, _ = _flags_fit(spark, data_dir)
    try:
        intervals = profile_intervals(lambda points: glmm.deviances(data, points), state, names + ["sd_csduid"],
                                      derivatives=lambda points: glmm.derivatives(data, points))
    finally:
        data.collapsed.unpersist()
    order = ["sd_csduid"] + names
    def num(v):
        return None if v is None else float(v)

    rows = [(n, num(intervals[n][0]), num(intervals[n][1]), "profile") for n in order]
    schema = StructType([StructField("term", StringType(), False), StructField("lower", DoubleType(), True),
                         StructField("upper", DoubleType(), True), StructField("method", StringType(), False)])
    return spark.createDataFrame(rows, schema)
