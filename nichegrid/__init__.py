"""Species footprints, sea-temperature fields and thermal niches on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the NumPy helpers used in tasks can run on executors without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
