"""Predefined reports. Each takes a session and a data folder, ``sf_dir``, and returns a DataFrame.

No other paths are required: any saved output goes to the application's shared folder. An optional
``workspace.Options`` overrides the settings or selects a saved ensemble. Each module has a
companion ``*_sql`` module with DuckDB reference queries for its reports with exact results, and the
tests compare the two implementations.
"""
