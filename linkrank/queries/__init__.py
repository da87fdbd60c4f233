"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output use a scratch path; call the underlying job directly to choose the location. Each
query module has a matching ``_sql`` module with equivalent DuckDB SQL, used as a specification and test oracle.
"""
