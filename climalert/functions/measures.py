"""Temperature and humidity metrics and their per-reading threshold checks."""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from climalert.settings import Limits

METRICS = ("temperature", "humidity")


def is_too_hot(limits: Limits, column: str = "temperature") -> Column:
    """Return whether the temperature exceeds its limit, or null if the temperature is null."""
    return col(column) > limits.max_temperature


def is_humidity_out_of_range(limits: Limits, column: str = "humidity") -> Column:
    """Return whether the humidity is outside its limits, or null if the humidity is null."""
    return (col(column) < limits.min_humidity) | (col(column) > limits.max_humidity)


def breaches_any_limit(
    limits: Limits, temperature_col: str = "temperature", humidity_col: str = "humidity"
) -> Column:
    """Return whether either metric breaches its limit. The result is never null."""
    return null_as_false(
        is_too_hot(limits, temperature_col)
        | is_humidity_out_of_range(limits, humidity_col)
    )


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def explode_metrics(**columns: tuple[Column | str, Column | str]) -> Column:
    """Unpivot temperature and humidity into one row per ``metric``.

    Each keyword maps an output column to its (temperature, humidity) values. Unlike a union of two
    projections, this scans the input once, so a streaming query keeps only one copy of its state.
    """
    structs = []
    for index, metric in enumerate(METRICS):
        values = [_to_column(pair[index]).alias(name) for name, pair in columns.items()]
        structs.append(struct(lit(metric).alias("metric"), *values))
    return inline(array(*structs))


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
