"""Quarantine tables that keep invalid records intact for inspection and replay."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from climalert.schemas import RECORD_SCHEMA
from climalert.sources.tables import AppendOnlyTable


def quarantine_table(name: str) -> AppendOnlyTable:
    """Define a table of raw records, each with its rejection ``reason``."""
    return AppendOnlyTable(name, f"{RECORD_SCHEMA}, reason string")


def drop_raw_value_if_valid(decoded_df: DataFrame) -> DataFrame:
    """Set ``msg_value`` to null for valid records (no ``reason``) to reduce their cached size."""
    return decoded_df.withColumn(
        "msg_value", when(col("reason").isNotNull(), col("msg_value"))
    )
