"""Predefined queries over a directory of datasets.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
path in the cluster's shared scratch directory, unless an optional argument overrides it.

The ``*_SQL`` constants are DuckDB reference queries over views named after the datasets. Each defines
a query's expected result, excluding anything that depends on training or random sampling. They favour
clarity over performance and never run on Spark: the tests compare each query's output against them.
"""
