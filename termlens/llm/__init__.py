"""Text corpus preprocessing for language model training.

The rest of termlens does not depend on this package. Its code is pickled by value and shipped with
each job, so executors need NumPy, PyArrow, pandas and xxhash installed, but not termlens itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
