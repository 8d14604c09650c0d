"""Array kernels that run in Python workers on one bounded block of rows at a time.

These modules import nothing from the rest of the package and are pickled by value with each task,
so the package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
