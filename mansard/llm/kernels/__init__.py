"""Vectorized kernels that process one batch of texts within a task.

These modules are pickled by value and sent to the executors with each task, so they must not import
the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
