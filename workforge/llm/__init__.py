"""Operators that prepare text for training language models.

Functions of this package that run inside Spark tasks travel with the job, so the executors
need numpy, pyarrow and the other libraries, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
