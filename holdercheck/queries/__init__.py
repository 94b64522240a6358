"""Predefined queries over a snapshot, which is a folder with one ``<table>.parquet`` per table.

Every query takes ``(spark, folder)`` and returns a DataFrame. Queries that run a job do so in a
sandbox warehouse, so the snapshot is never modified. Each module has a ``*_sql.py`` counterpart with
an independent reference implementation in DuckDB SQL; the tests compare the two.
"""
