"""Ready-to-run jobs, one subpackage per business domain.

A job is called as `job(spark, data_dir)` and returns its result as a DataFrame. Jobs that publish
tables, views, models or reports also take a `warehouse`; without one they write to temporary
storage. Each domain's `sql` module provides equivalent DuckDB queries for the tests.
"""
