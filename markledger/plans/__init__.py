"""Batch jobs.

Each job is a function that takes DataFrames. A matching ``run_<job>(spark, data_dir)`` entry point runs it on
the Parquet tables in a directory. Where a job can be expressed in SQL, ``sql/<job>.sql`` provides a DuckDB
reference query that the tests compare its output against.
"""
