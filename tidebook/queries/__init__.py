"""Predefined queries over a directory of Parquet tables, each a function of (spark, data_dir).

Queries that run a job write to a new path in the shared directory and never modify the dataset.
Each module has a matching ``*_sql`` module with equivalent DuckDB SQL for the tests.
"""
