"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Any output it writes goes to a
new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB SQL,
which the tests use as a reference implementation.
"""
