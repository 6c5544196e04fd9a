"""Built-in queries over an export folder. Each takes ``(spark, folder)`` and returns a DataFrame.

An optional third argument, a :class:`~loadlens.queries.workload.Scope`, sets the database and its peak hours. Queries
that write data use a new temporary store; use :mod:`loadlens.jobs` to persist results.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, used as the reference implementation in tests.
"""
