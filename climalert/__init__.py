"""Rule-based building climate alerting on sensor readings, built on Spark."""

__version__ = "0.1.0"
