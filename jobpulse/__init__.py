"""jobpulse: job-posting analytics on Apache Spark.

The package turns landed listing-API pages into chunk files, publishes file rows
to a raw message topic, cleanses postings in a Structured Streaming job, loads a
date-partitioned serving table and answers salary questions over it.  Every step
is a DataFrame transformation so that batch and streaming share one definition
and Catalyst plans the work.

Sub-packages:

* ``functions`` - column expressions (JSON field text, salary rules, time formats)
* ``sources``   - readers for landed pages, chunk files and message topics
* ``operators`` - DataFrame -> DataFrame transformations and reports
* ``streaming`` - the posting stream, window counters and the serving load
* ``plans``     - whole jobs that chain the above (collect, publish, backfill)
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Spark tasks (pandas UDFs, per-file parsers) are
# shipped with their code, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
