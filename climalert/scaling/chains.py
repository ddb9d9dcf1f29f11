"""Linked-list traversal by pointer jumping (Wyllie, 1979)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from climalert.sources.files import Workspace


def find_reachable(
    links: DataFrame, keys: Sequence[str], max_length: int, workspace: Workspace
) -> DataFrame:
    """Return the rows reachable via ``jump`` pointers from the rows marked ``reached``.

    Within each key, ``node`` identifies a row and ``jump`` points to its successor, if any. Other
    columns are preserved. After iteration n, the first 2**n nodes of a chain are reached and each
    pointer spans 2**n links, so the iteration count is logarithmic in ``max_length``, the maximum
    possible chain length.
    """
    for _ in range((max_length - 1).bit_length()):
        links = workspace.store(links)
        reached_targets = links.where("reached").select(
            *keys, col("jump").alias("node"), lit(True).alias("_landed")
        )
        successors = links.select(
            *keys, col("node").alias("jump"), col("jump").alias("_next")
        )
        updates = {
            "jump": coalesce("_next", "node"),
            "reached": coalesce("_landed", "reached"),
        }
        links = (
            links.join(reached_targets.distinct(), [*keys, "node"], "left")
            .join(successors, [*keys, "jump"], "left")
            .withColumns(updates)
            .drop("_landed", "_next")
        )
    return links.where("reached").drop("jump", "reached")
