"""Predefined queries and jobs: each takes a session and a data directory and returns a DataFrame.

Each ``*_sql`` module holds the equivalent DuckDB SQL, which the tests use as a reference.
"""
