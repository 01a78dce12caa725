"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

A query that runs a job or writes a table uses a new path in the cluster's shared directory.
To override the path, pass `output` or, for a job, `workspace`. A job resumes from where it last
stopped in that workspace.

Where a query can be expressed in plain SQL, it is accompanied by reference SQL in DuckDB's dialect
that serves as its specification. The tests compare the two.
"""
