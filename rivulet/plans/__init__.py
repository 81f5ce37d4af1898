"""End-to-end jobs: each takes ``(spark, root)`` where ``root`` is the folder of input tables.

Where a job's result can be stated in SQL, the module holds that SQL as a
constant next to the job (``*_SQL``); it runs on DuckDB over views named
after the input tables and is used by the tests as an independent check.
"""
