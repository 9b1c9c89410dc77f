"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write output use a new directory under `spark.checkpoint.dir`; use the jobs in
`pricewright.plans` and `pricewright.streaming` to choose the location. Each module has a companion
`_sql` module with equivalent DuckDB queries, where the results can be expressed in SQL.
"""
