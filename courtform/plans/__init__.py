"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a read-only directory of input tables. Queries that write output take an optional
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules
provide reference implementations in plain DuckDB SQL, which the tests compare the queries against.
"""
