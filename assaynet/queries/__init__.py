"""Predefined reports and jobs over a directory of laboratory tables.

Each function takes a SparkSession and the data directory, and returns a DataFrame. Any data a query
writes goes to a new directory under ``spark.checkpoint.dir``. Each module has a ``*_sql``
counterpart with equivalent DuckDB SQL, which the tests use as an independent reference.
"""
