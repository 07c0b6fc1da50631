"""Statistical operators on small inputs built here, with values computed independently."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.functions.distributions import chi2_upper, normal_two_sided_p, with_t_quantile
from cohortlab.operators.describe import box_stats
from cohortlab.operators.quantiles import approx_quantiles, exact_quantiles

# Made-up values: nine groups of different sizes, spread and mean.
GROUPS = {g: np.round(np.random.default_rng(g).normal(18 + g / 2, 2 + g % 4, 6 + 3 * g), 1) for g in range(1, 10)}


def two_sided_p(t: float, df: int) -> float:
    """Tail probability of Student's t by integrating its density."""
    x = np.linspace(0, abs(t), 200_001)
    density = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi) * (1 + x * x / df) ** (-(df + 1) / 2)
    return 1 - 2 * float(np.trapezoid(density, x))


@pytest.fixture(scope="module")
def grouped(spark):
    rows = [(g, float(v)) for g, vals in GROUPS.items() for v in vals]
    return spark.createDataFrame(rows, "g int, val double")


def test_exact_quartiles_and_box_match_numpy(grouped):
    box = box_stats(grouped.withColumn("all", F.lit(1)), "val", ["all"], exact=True).first()
    vals = np.concatenate(list(GROUPS.values()))
    q1, median, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
    inside = vals[(vals >= q1 - 1.5 * (q3 - q1)) & (vals <= q3 + 1.5 * (q3 - q1))]
    assert (box.q1, box.median, box.q3) == pytest.approx((q1, median, q3))
    assert (box.lower_whisker, box.upper_whisker, box.outliers) == (inside.min(), inside.max(), len(vals) - len(inside))


def test_exact_quantiles_match_numpy_on_large_groups(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(size=3000), np.full(2000, 0.25)])  # many ties in one group
    rows = [(int(i % 2), float(v)) for i, v in enumerate(vals)] + [(2, 1.0), (2, 2.0), (2, 3.0), (2, 10.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    probs = {"q1": 0.25, "med": 0.5, "q3": 0.75}
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    for g in (0, 1, 2):
        xs = np.array([v for gg, v in rows if gg == g])
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(float(np.quantile(xs, p)), abs=1e-12)
    assert got[2]["med"] == 2.5


def test_approx_quantiles_rank_guarantee(spark):
    rng = np.random.default_rng(3)
    xs = rng.exponential(size=20000)
    df = spark.createDataFrame([(0, float(x)) for x in xs], "g int, v double")
    q = approx_quantiles(df, ["g"], "v", {"m": 0.5}).first()["m"]
    n = len(xs)
    assert (xs <= q).sum() >= (0.5 - 0.001) * n and (xs >= q).sum() >= (0.5 - 0.001) * n


def test_tail_probabilities(spark):
    df = spark.createDataFrame([(1.243, 5.991464547, 2.0), (5.653, 3.841458821, 1.0)], "z double, x double, k double")
    rows = df.select(normal_two_sided_p(F.col("z")).alias("p"), chi2_upper(F.col("x"), F.col("k")).alias("q")).collect()
    assert rows[0].p == pytest.approx(0.2139, abs=5e-4)
    assert rows[1].p == pytest.approx(1.58e-08, rel=1e-2)
    assert rows[0].q == pytest.approx(0.05, abs=1e-8) and rows[1].q == pytest.approx(0.05, abs=1e-8)


def test_t_quantile(spark):
    df = spark.createDataFrame([(1,), (2,), (9,), (99,), (100000,)], "df long")
    out = {r.df: r.q for r in with_t_quantile(df, 0.975, "df", "q").collect()}
    assert out[1] == pytest.approx(12.7062047, abs=1e-6)
    assert out[2] == pytest.approx(4.30265273, abs=1e-7)
    assert out[9] == pytest.approx(2.26215716, abs=1e-7)
    assert out[99] == pytest.approx(1.98421695, abs=1e-7)
    assert out[100000] == pytest.approx(1.95998, abs=1e-4)
