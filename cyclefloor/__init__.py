"""Cycle dating, floors and gaps for large panels of time series, on Spark.

A *peak* of the business cycle is a low of the unemployment rate and a *trough* is a high. The
*floor* is a smooth curve through the peaks, and the *gap* is how far the rate lies above it.
"""

import sys

from pyspark import cloudpickle

from cyclefloor.operators.floor import estimate_floor, fit_floor
from cyclefloor.series import Series
from cyclefloor.sources.inputs import Inputs

# Pickle by value so the few functions that run in Python workers are serialized with their tasks
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Inputs", "Series", "estimate_floor", "fit_floor"]
