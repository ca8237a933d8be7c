"""Batch jobs, listed in each module's ``__all__``.

A job takes a Spark session and a directory of input tables and returns its main result. Jobs with an
``out_dir`` argument also write their tables there, or to a new directory under ``spark.checkpoint.dir``
if none is given. The ``*_sql`` modules provide independent reference implementations in DuckDB SQL
for the tests to compare against.
"""
