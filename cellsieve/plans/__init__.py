"""Predefined queries over a directory containing the standard tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a
new subdirectory of the session's shared directory. Each module's ``<module>_sql`` counterpart
provides equivalent DuckDB SQL where possible, and the tests compare the results.
"""
