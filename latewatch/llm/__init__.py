"""Text preprocessing for language model training: cleaning, deduplication, scanning, sharding and packing.

Each operator is a module of DataFrame functions. ``jobs`` applies them to the tables in a directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
