"""Predefined jobs over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The input directory is never modified. Jobs that write output use scratch space and return the data read back from it.
To persist the output, call the job in :mod:`cinefold.plans` or :mod:`cinefold.streaming` with a target path.
"""
