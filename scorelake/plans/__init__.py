"""The lender's batch jobs and reports, composed from operators and sources.

Functions that take ``(spark, data_dir)`` read from a directory of Parquet tables and write any
output to a scratch directory. The underlying jobs take every path as an argument. Modules ending
in ``_sql`` contain equivalent DuckDB queries, used as reference implementations in the tests.
"""
