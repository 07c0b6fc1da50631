"""Helpers for tables of embedding vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors that cluster centres are fitted on.
SAMPLE_VECTORS = 20_000


def usable_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is not null or zero, holds only finite numbers and has the table's most common length."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    rows = table.where(x.isNotNull() & finite & F.exists(x, lambda v: v != 0))
    common = rows.groupBy(F.size(x).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size(x) == (common["n"] if common else 0))


def matrix(column) -> np.ndarray:
    """Vectors of an Arrow or pandas column as rows of doubles."""
    return np.array([np.asarray(v, np.float64) for v in column]).reshape(len(column), -1)


def sample_matrix(table: DataFrame, key: str, rows: int = SAMPLE_VECTORS) -> np.ndarray:
    """Vectors of the ``rows`` rows with the smallest hashes of ``key``, the same in every run.

    Hashes are spread evenly, so a bound from the row count leaves little more than these rows to sort and send.
    """
    drawn, total = F.xxhash64(F.lit("centres"), key), table.count()
    share = 1.2 * (rows + 1000) / max(total, 1)
    near = table if share >= 1 else table.where(drawn < int(2**64 * share) - 2**63)
    chosen = near.orderBy(drawn, key).limit(rows).select("embedding").collect()
    return matrix([r.embedding for r in chosen])


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T, 0)


def cluster_centres(sample: np.ndarray, k: int, passes: int = 10) -> np.ndarray:
    """Centres of k clusters by Lloyd's algorithm; an empty cluster keeps its centre."""
    centres = sample[np.random.default_rng(7).permutation(len(sample))[:k]].copy()
    for _ in range(passes):
        nearest = squared_distances(sample, centres).argmin(1)
        order = np.argsort(nearest, kind="stable")
        held, first = np.unique(nearest[order], return_index=True)
        centres[held] = np.add.reduceat(sample[order], first) / np.bincount(nearest, minlength=len(centres))[held, None]
    return centres
