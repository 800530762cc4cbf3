"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries expressible in SQL are
followed by a ``<QUERY>_SQL`` constant with the DuckDB equivalent, and the tests compare the two.
Queries that publish files write them to a new directory under ``spark.checkpoint.dir``.
"""
