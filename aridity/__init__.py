"""aridity: drought indices and impact forecasting as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   – typed readers for the raw tables and text deliveries, and the sinks
  (payload documents, index tables, parameter store).
* ``functions`` – column expressions and Arrow kernels: special functions, geometry
  predicates, calendars, solar geometry, code clean-up.
* ``operators`` – DataFrame -> DataFrame building blocks (cleaning, time axis, indices,
  evapotranspiration, Palmer, spatial joins, triggers, indicators, verification).
* ``plans``     – the named jobs: each reads the tables under a root folder and
  composes operators into one lazy plan.
* ``streaming`` – the incremental outlook over a stream of forecast issues.
"""

import sys

__version__ = "0.1.0"

# Functions of this package that run inside Spark tasks (Arrow kernels, per-series
# recursions) are shipped by value, so executors need no installed copy of it.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass
