"""Keep the driver's BLAS single-threaded.

The models solve systems sized by the number of coefficients on the driver. Multithreaded
OpenBLAS can deadlock in a process that also hosts Spark's JVM thread pool, and these
systems are far too small to gain from threads, so BLAS is pinned to one thread.
"""

from __future__ import annotations

import ctypes
import glob
import os

import numpy as np

_SETTERS = ("scipy_openblas_set_num_threads64_", "scipy_openblas_set_num_threads",
            "openblas_set_num_threads64_", "openblas_set_num_threads")


def single_thread_blas() -> bool:
    """Set the OpenBLAS bundled with NumPy to one thread; returns whether a setter was found."""
    libdir = os.path.join(os.path.dirname(np.__file__), os.pardir, "numpy.libs")
    for path in sorted(glob.glob(os.path.join(libdir, "*openblas*.so*"))):
        try:
            lib = ctypes.CDLL(path)
        except OSError:
            continue
        for name in _SETTERS:
            setter = getattr(lib, name, None)
            if setter is not None:
                setter(1)
                return True
    return False


single_thread_blas()
