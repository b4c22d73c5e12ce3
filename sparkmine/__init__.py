"""sparkmine: data-mining jobs expressed as Spark DataFrame plans.

Subpackages:
  sources    typed readers, declared schemas, table and file sinks
  functions  column expressions and small statistical helpers
  operators  reusable DataFrame operators (profiling, neighbours, sampling,
             models, outliers, text, graphs, process logs, pixel tables)
  plans      the named jobs: each takes (spark, data_dir) and returns a DataFrame
  streaming  Structured Streaming jobs over the firewall log
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so pandas UDFs and
# applyInPandas callbacks run even where the package is not installed on executors.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
