"""Incremental line-level deduplication to remove boilerplate such as menus and footers."""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from climalert.llm.common.frames import private_name, text_digest
from climalert.llm.common.tasks import text_or_empty
from climalert.llm.dedup.line_runs import SORTED_SCAN_CONF, LineRunStore
from climalert.scaling.lookups import Lookup
from climalert.session import session_options
from climalert.sources.files import Workspace, materialize, make_scratch_folder

_WHITE_SPACE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class LineDedup:
    """Removes lines found in at least ``min_documents`` documents from all but the highest id.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and
    lowercasing A-Z; those shorter than ``min_length`` characters after trimming are always kept.

    The output has the input columns, with ``text`` reduced to the retained lines, plus ``n_lines``
    and ``n_dropped``. ``counts`` overrides these two names; existing columns with the same names
    are overwritten. A null or empty text counts as one empty line and is left unchanged. Texts are
    never truncated. Rows with the same id count as one document, as do all rows with a null id,
    which ranks lowest. Each input row produces one output row; empty input gives an empty result.
    """

    min_length: int = 20
    min_documents: int = 3
    counts: tuple[str, str] = ("n_lines", "n_dropped")

    def open_runs(
        self, spark: SparkSession, folder: str, **store_options: int
    ) -> LineRunStore:
        """Open the index of earlier batches stored under ``folder``; see ``LineRunStore``."""
        return LineRunStore(spark, folder, self.min_documents, **store_options)

    def add_batch(
        self, run_store: LineRunStore, batch_id: int, documents: DataFrame
    ) -> DataFrame:
        """Index a new batch and deduplicate its lines against all batches so far.

        A document id must not appear in more than one batch. Suitable for ``foreachBatch``.
        Earlier batches are not reprocessed; use ``clean`` for that.
        """
        with Workspace(documents.sparkSession) as workspace:
            lines = workspace.store(self._lines(documents))
            run_store.add(batch_id, _count_documents_per_line(lines))
            return self._without(documents, _find_lines_to_drop(lines, run_store))

    def clean(self, run_store: LineRunStore, documents: DataFrame) -> DataFrame:
        """Deduplicate lines against the batches indexed so far, without updating the index."""
        with Workspace(documents.sparkSession) as workspace:
            lines = workspace.store(self._lines(documents))
            return self._without(documents, _find_lines_to_drop(lines, run_store))

    def clean_corpus(self, documents: DataFrame, batches: int = 4) -> DataFrame:
        """Index a corpus in batches, then deduplicate it. ``batches`` does not affect results."""
        spark = documents.sparkSession
        run_store = self.open_runs(spark, make_scratch_folder(spark, "line-runs"))
        with Workspace(spark) as workspace:
            lines = workspace.store(self._lines(documents))
            for batch_id in range(batches):
                batch = lines.where(pmod(xxhash64("doc_id"), batches) == batch_id)
                run_store.add(batch_id, _count_documents_per_line(batch))
            lines_to_drop = _find_lines_to_drop(lines, run_store)
        run_store.discard()
        return self._without(documents, lines_to_drop)

    def _lines(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id, version, line, hash`` for each line that meets ``min_length``."""
        split_docs = documents.select(
            col("doc_id").cast("long"),
            _text_version().alias("version"),
            _split_lines().alias("lines"),
        )
        lines = split_docs.select(
            "doc_id", "version", posexplode_outer("lines").alias("line", "key")
        )
        trimmed_lines = lines.withColumn("key", btrim("key", lit(_WHITE_SPACE)))
        return trimmed_lines.where(length("key") >= self.min_length).select(
            "doc_id",
            "version",
            "line",
            text_digest(_ascii_lower(col("key"))).alias("hash"),
        )

    def _without(self, documents: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
        id_col, version_col, dropped_col, lines_col = map(
            private_name, ("id", "version", "dropped", "lines")
        )
        join_condition = col("doc_id").eqNullSafe(col(id_col)) & (
            _text_version() == col(version_col)
        )
        lines_to_drop = lines_to_drop.toDF(id_col, version_col, dropped_col).hint(
            "shuffle_hash"
        )
        retained_indices = array_except(
            sequence(lit(0), size(lines_col) - 1), dropped_col
        )
        cleaned_text = array_join(
            transform(retained_indices, lambda index: col(lines_col)[index]), "\n"
        )
        n_lines_col, n_dropped_col = self.counts
        output_columns = {
            "text": when(col(dropped_col).isNull(), col("text")).otherwise(
                cleaned_text
            ),
            n_lines_col: size(lines_col).cast("long"),
            n_dropped_col: zeroifnull(array_size(dropped_col)).cast("long"),
        }
        joined = documents.join(lines_to_drop, join_condition, "left").withColumn(
            lines_col, _split_lines()
        )
        return joined.withColumns(output_columns).drop(
            id_col, version_col, dropped_col, lines_col
        )


def _split_lines() -> Column:
    return split(text_or_empty("text"), "\n")


def _text_version() -> Column:
    """Hash the text to distinguish rows that have the same id but different texts."""
    return xxhash64("text")


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII uses ``lower``, which is much faster than ``translate``."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def _count_documents_per_line(lines: DataFrame) -> DataFrame:
    line_doc_pairs = lines.select("hash", "doc_id").distinct()
    return line_doc_pairs.groupBy("hash").agg(
        count("*").alias("documents"), F.max("doc_id").alias("keeper")
    )


def _find_lines_to_drop(lines: DataFrame, run_store: LineRunStore) -> DataFrame:
    """Return the line indices to drop for each row. The join salts hot keys to handle skew."""
    duplicates = Lookup(run_store.repeated(lines), small=False).join_to(lines, ["hash"])
    lines_to_drop = duplicates.where(~col("doc_id").eqNullSafe(col("keeper")))
    line_indices = collect_set("line").alias("lines")
    with session_options(lines.sparkSession, SORTED_SCAN_CONF):
        return materialize(lines_to_drop.groupBy("doc_id", "version").agg(line_indices))
