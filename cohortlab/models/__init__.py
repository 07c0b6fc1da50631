"""Least squares and mixed models whose passes over the rows are Spark aggregates.

Rows are reduced on the executors to sufficient statistics (cross-products, per-group or
per-cell sums, per-group-size sums of outer products); the driver only solves systems
sized by the number of coefficients and searches over the variance ratios.
"""

from cohortlab.models import blas as _blas  # pins the driver's BLAS to one thread on import

__all__ = ["_blas"]
