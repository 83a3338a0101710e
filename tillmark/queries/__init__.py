"""Predefined queries over a data directory. Each takes (spark, data_dir) and returns a DataFrame.

Queries write any output to a new directory under `spark.checkpoint.dir`; the jobs in `tillmark.plans` accept explicit
output paths. Queries that can be expressed in plain SQL have a matching `<NAME>_SQL` constant in the DuckDB dialect,
which the tests use as a reference implementation.
"""
