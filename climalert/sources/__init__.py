"""Data sources and sinks: brokers, folders, the console, CSV files and tables."""
