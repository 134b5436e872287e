"""Predefined analyses and jobs that run on a dataset directory with default settings.

Each plan takes ``(spark, data_dir)`` and returns a DataFrame; see ``sources.dataset`` for the
directory layout. Plans that write output use their own scratch workspace. The ``*_sql`` modules
provide equivalent DuckDB queries, which the tests use as an independent reference.
"""
