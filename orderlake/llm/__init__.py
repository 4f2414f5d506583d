"""Operators for preparing text corpora and embeddings for model training.

The functions of this package that run inside tasks travel with each job, so executors need
the listed third-party packages but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
