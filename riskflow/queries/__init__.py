"""Predefined queries over a directory of the standard tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write to a
new directory in the session's scratch space; use ``riskflow.plans`` or the CLI to persist job
outputs. The ``*_sql`` modules provide equivalent DuckDB SQL queries, which the tests use as
reference implementations.
"""
