"""Streaming jobs. Each takes a SparkSession and settings, runs, and returns a ``RunReport``."""
