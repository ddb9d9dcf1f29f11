"""Predefined plans that run on a snapshot directory, each a function of ``(spark, data_dir)``.

Reports read the snapshot's tables. Jobs are replayed on it in a scratch directory and return their
output. Each module has a companion ``*_sql`` module with equivalent DuckDB reference queries.
"""
