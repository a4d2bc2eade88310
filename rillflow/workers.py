"""Make Python code that runs inside Spark tasks independent of the worker's path.

Functions handed to ``mapInPandas``, ``applyInPandas``,
``applyInPandasWithState`` and Python data sources are pickled and shipped
to the executors.  Functions defined at module level are normally pickled
by reference, which needs this package installed on every executor.
Modules that hold task-side code register themselves here so their
functions travel by value with the job instead.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the named module's functions and classes by value."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
