"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from climalert.plans import (
    batch_jobs,
    messages,
    sensors,
    stream_jobs,
    window_jobs,
    window_rules,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (window_jobs, stream_jobs, batch_jobs, messages, window_rules, sensors)


def all_plans() -> dict[str, Plan]:
    """Return every public plan function taking ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
