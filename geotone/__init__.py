"""geotone: Spark jobs for a feed of geolocated news events.

The feed delivers one zipped tab-separated file every 15 minutes. The jobs
unpack and type the records, keep conflict events, place each event in a
country with a point-in-polygon join, merge them into a keyed event log and
publish country reports (daily summary, trailing tone, top articles, anomaly
scores).

Every operator is a DataFrame-in, DataFrame-out function; the ``plans``
package composes them into runnable jobs that read a folder of Parquet tables.
"""

__all__ = ["session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (the unzip step, sketches, per-country
# recurrences) are shipped by value, so executors need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
