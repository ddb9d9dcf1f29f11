"""Batch jobs that process the available data once and write the results."""
