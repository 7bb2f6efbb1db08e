"""Python helpers that run inside Spark tasks on the executors.

They are pickled by value with each task, so executors need PyArrow and NumPy but do not need this library installed.
For that reason, modules in this package must not import from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
