"""Predefined queries over a directory of input tables.

Each is a function of ``(spark, data_dir)`` that wires the tables to the library's operators, jobs
and streams, and returns a DataFrame. Anything a query writes goes to a new scratch directory; call
the underlying job to write to a persistent location.

The ``<NAME>_SQL`` constant next to a query computes the same result in plain DuckDB SQL, without
optimizing for scale. The tests use it as an independent reference implementation.
"""
