"""airstate: aircraft state-vector analytics on Apache Spark.

Landed feed responses are decoded into a typed raw table partitioned by snapshot,
cleaned, graded against quality thresholds, published, and summarised with
built-in DataFrame and Spark SQL operations.

Subpackages:

* ``functions``  column expressions (unit conversion, validity tests, time, distance)
* ``sources``    readers for landed payloads, legacy snapshot files, threshold sets
* ``operators``  DataFrame -> DataFrame transformations and aggregates
* ``sinks``      partitioned table writers, report and CSV writers, publishing
* ``plans``      runnable jobs that take ``(spark, data_dir)`` and return a DataFrame
* ``streaming``  Structured Streaming versions of the ingest and rolling counters
"""

__version__ = "0.1.0"
