"""mercurio: sales, customer and event analytics as Spark jobs.

The package is organised by what a module does:

* ``sources``    -- readers for the raw extracts (Parquet, CSV, JSON, workbooks, JDBC, API payloads)
* ``functions``  -- column expressions: money measures, text rules, distribution tails
* ``operators``  -- reusable DataFrame-to-DataFrame building blocks (latest version, ranks, quantiles)
* ``plans``      -- the jobs themselves, one function per report, load or test
* ``streaming``  -- Structured Streaming jobs over the event and subscription feeds
"""

__all__ = ["session"]

import sys as _sys

try:
    # Ship this package's functions to Python workers by value, so pandas UDFs
    # work on executors where the package is not installed.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, ValueError):
    pass
