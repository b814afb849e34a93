"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Python workers may run without this package installed, so the functions travel whole.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
