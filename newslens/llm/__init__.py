"""Text preprocessing for language model training: filtering, deduplication, tokenization, search.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
