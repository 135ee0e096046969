"""Spark jobs for large collections of dated, attributed speeches.

``functions`` builds column expressions, ``operators`` provides DataFrame transformations, ``sources``
handles I/O, ``streaming`` updates results incrementally, and ``plans`` composes them into named jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Arrow UDFs by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
