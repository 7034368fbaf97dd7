"""Predefined queries over a directory of shop extracts.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a new
directory under ``spark.checkpoint.dir``; the jobs in ``tillworks.plans`` take permanent paths.

The ``*_SQL`` constant next to a query is its reference implementation in DuckDB SQL, written for
clarity rather than scale. The tests compare each query's result against its reference SQL.
"""
