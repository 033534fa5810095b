"""loglens: log statistics as Spark DataFrame jobs.

Functions that run in Python workers (the error-interval cursor, report
parsing helpers) live in this package. Registering the package for pickling
by value sends their code along with each task, so executors need no copy of
the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["settings"]
