"""Batch queries over the event tables.

Each public query takes ``(spark, tables_dir)`` and returns a DataFrame; its
DuckDB statement of the same result, where one exists, sits beside it as a
``*_SQL`` constant over views named like the tables.
"""
