"""Ready-to-run jobs.

Each job takes ``(spark, data_dir)``, reads the datasets in that directory and returns a DataFrame.
Keyword arguments set its reference time and other options. Jobs that write do so under ``output``,
which defaults to a new directory inside ``spark.checkpoint.dir``. Rerunning a job with the same
``output`` resumes it. All jobs can share one ``output``: those that append to a feature log share
the store's log, and the others each use a subdirectory. A job that resumes from a stored copy of
its input raises ``SeedMismatchError`` if the input has changed since it was copied.

Each ``*_sql`` module defines reference queries in DuckDB SQL for the corresponding jobs. The tests
compare job results against these queries.
"""
