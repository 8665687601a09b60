"""lodestat: Spark jobs that mirror a statistics file server, land population
documents from an HTTP API and report on the published series.

Every job is a DataFrame-in, DataFrame-out function; the caller owns the
SparkSession.  Subpackages:

* ``functions``  - column expressions (white-space trimming, number parsing,
  URL handling, HTML link extraction, response decoding)
* ``sources``    - readers and writers for tables, delimited text, JSON
  documents and the object store
* ``operators``  - reusable relational building blocks (cleaning, latest row
  per key, top row per group, versioned snapshots)
* ``plans``      - the batch jobs: series reports, observation curation,
  population documents, directory crawl and mirror sync
* ``streaming``  - the same jobs driven by Structured Streaming
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions and classes of this package that run inside Python workers
# (pandas UDFs, mapInPandas bodies, the store and transports) are pickled
# by value, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
