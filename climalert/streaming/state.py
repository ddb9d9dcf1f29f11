"""Table-backed state that persists across micro-batches.

Spark's built-in keyed state sends all rows for a key to one task. Jobs that must spread a hot key
across tasks instead process each batch with regular joins and window functions, and store their
state here.
"""

from pyspark.sql import DataFrame

from climalert.settings import Settings
from climalert.sources.tables import Batch, ChangelogTable
from climalert.streaming.runner import get_checkpoint_path


class KeyedStateStore:
    """State store with one row per key, located in a stream's checkpoint directory.

    A batch reads and writes only the keys it affects. It never reads its own writes, so a batch
    replayed after a failure starts from the same state as the original attempt.
    """

    def __init__(
        self, settings: Settings, stream: str, schema: str, key: tuple[str, ...]
    ) -> None:
        self._log = ChangelogTable("carried", schema, key=key).under(
            get_checkpoint_path(settings, stream)
        )

    def before(self, df: DataFrame, batch: Batch) -> DataFrame:
        """Return the latest state saved before ``batch`` for the keys in ``df``."""
        join_keys = list(self._log.key)
        state_df = self._log.read_before(df.sparkSession, batch)
        return state_df.join(df.select(*join_keys).distinct(), join_keys, "left_semi")

    def save(self, df: DataFrame, batch: Batch) -> None:
        """Upsert state for the keys in ``df``, leaving all other keys unchanged."""
        self._log.append(df, batch)
