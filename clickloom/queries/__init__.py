"""Built-in queries over a data directory: each takes `(spark, data_dir)` and returns a DataFrame.

Queries that can be expressed in plain SQL have a DuckDB reference query, `<NAME>_SQL`, in the same
module. It is written for clarity, not speed, and the tests check that both give the same result.
"""
