"""rivulet: sensor, price, text, rating and signal analytics as Spark DataFrame jobs.

Subpackages
-----------
sources    readers with declared schemas (tables, text, CSV, streams)
functions  Column-level helpers (text cleaning, JSON numbers, bit vectors, line protocol)
operators  DataFrame-to-DataFrame operators grouped by domain
streaming  Structured Streaming jobs and idempotent sinks
plans      end-to-end jobs of the form ``job(spark, root) -> DataFrame``
"""

__version__ = "0.1.0"
