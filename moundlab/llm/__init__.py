"""Operators for preparing language-model training text: archives, quality, duplicates, personal data, mixing, tokens.

Functions that run inside tasks travel to the executors by value, so the package
needs to be installed only where a job is submitted.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
