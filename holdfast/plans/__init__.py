"""Predefined queries: each takes a SparkSession and an input directory and returns a DataFrame.

Queries that also write files take `output`, which defaults to a path under the cluster's shared
directory. The `*_sql` modules provide reference implementations in plain DuckDB SQL for the tests.
"""
