"""Helpers for reading shuffle metrics from executed query plans."""

from pyspark.sql import DataFrame


def measure_shuffle_rows(df: DataFrame) -> list[int]:
    """Execute the query and return the number of rows written by each shuffle, largest first."""
    return _collect_shuffle_metric(df, "shuffleRecordsWritten")


def measure_shuffle_bytes(df: DataFrame) -> list[int]:
    """Execute the query and return the number of bytes written by each shuffle, largest first."""
    return _collect_shuffle_metric(df, "shuffleBytesWritten")


def _collect_shuffle_metric(df: DataFrame, metric: str) -> list[int]:
    def walk(node):
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        if node.nodeName() == "Exchange":
            yield node.metrics().apply(metric).value()
        for child_index in range(node.children().size()):
            yield from walk(node.children().apply(child_index))

    df.collect()
    return sorted(walk(df._jdf.queryExecution().executedPlan()), reverse=True)
