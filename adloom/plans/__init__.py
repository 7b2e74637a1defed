"""Runnable jobs: each is a function that takes `(spark, data_dir)` and returns a DataFrame.

A job reads the input tables in `data_dir` and passes them to the rest of the library. Jobs that
write output take a `database` or a `path`, defaulting to a new location in the session's checkpoint
directory, and read their result back from that output. Jobs that report on the fact table take
`source`, a previously loaded database to read that table from.

Each job module has a companion `_sql` module with equivalent DuckDB queries, which the tests use as
reference implementations.
"""
