"""Linear, tree and nearest-neighbour models: persistence, scoring, training and online learning."""

import sys

from pyspark import cloudpickle

# Pickle by value so tasks ship the little code they need and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
