"""Query entry points: each takes ``(spark, data_dir)`` plus keyword parameters with
defaults, reads the named tables from ``data_dir`` and returns a DataFrame.

SQL constants beside the queries state the same results in plain SQL over views
named after the tables; the tests compare each query against its SQL.
"""
