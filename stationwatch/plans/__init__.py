"""Predefined pipelines over a dataset directory. Each plan takes (spark, data_dir) and returns a DataFrame.

A plan selects the tables and parameters and delegates to operators and jobs. It never modifies
the dataset. Any output is written to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules define the expected results of the corresponding plans in plain DuckDB SQL.
"""
