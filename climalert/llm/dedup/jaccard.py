"""Exact Jaccard self-join of documents over word n-grams, as a blocked sparse matrix product.

The matrix has one row per distinct text and one column per n-gram. Multiplying it by its transpose
gives the intersection sizes, and size-based pruning keeps that product sparse:

1. Per-block column counts are shuffled to column stripes, which compute the global frequency of
   each column found in multiple rows. Pre-aggregating per block avoids skew from hot columns.
2. A set of size ``n`` needs an overlap of ``t * n`` to reach similarity ``t``. Rows with fewer
   shared columns are pruned, as are all columns found in only one row.
3. Prefix filtering: with columns sorted by ascending frequency, two similar rows must share a
   column in their prefixes (Xiao et al., "Efficient Similarity Joins for Near Duplicate
   Detection", WWW 2008). Only blocks with overlapping prefixes are multiplied; see ``overlaps``.

N-grams are compared by 64-bit hashes, and texts by 128-bit digests.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    monotonically_increasing_id,
    octet_length,
    size,
    sort_array,
)

from climalert.llm.common.frames import text_digest, with_blocks
from climalert.llm.common.ragged import RaggedArray, sizes_to_offsets
from climalert.llm.common.tasks import text_or_empty, iter_text_slices
from climalert.llm.common.words import shingle_sets
from climalert.llm.dedup.classes import assign_duplicate_classes, deduplicate_by_class
from climalert.llm.dedup.overlaps import (
    BLOCK_ROWS,
    BlockedProduct,
    as_fraction,
    with_weight_and_anchor,
)
from climalert.sources.files import Workspace, materialize

_COUNTS_SCHEMA = "block long, stripe long, shingles binary, counts binary"
_SETS_SCHEMA = "row long, size long, shingles binary, keys array<long>, n_indexed long"


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents (``doc_id, text``) whose n-gram sets meet a Jaccard similarity threshold.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer than ``words``
    words yields a single n-gram. Null, empty and blank texts have no n-grams and are never linked.
    Texts are never truncated, and ``threshold`` is inclusive. Each input row produces one output
    row, even if its id is null or duplicated; a null id is the minimum of a duplicate class only
    if the class has no other id. Empty input gives empty results, and other columns are ignored.

    ``block_bytes`` and ``block_rows`` control task size and do not affect results.
    """

    words: int = 5
    threshold: float = 0.75
    block_bytes: int = 8 * 2**20
    block_rows: int = BLOCK_ROWS

    def components(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's minimum id)."""
        return self._members(documents).drop("digest", "keeps")

    def links(self, documents: DataFrame) -> DataFrame:
        """Return all similar pairs of distinct texts, identifying each text by its minimum id.

        The columns are ``doc_id``, ``other_id``, ``intersection``, ``union`` and ``similarity``.
        Output is quadratic in the size of a near-duplicate group; ``components`` avoids that cost.
        """
        with Workspace(documents.sparkSession) as workspace:
            texts, product = self._product(documents, workspace)
            links = product.links()
            for side in ("one", "other"):
                id_lookup = texts.select(
                    col("row").alias(side), col("first_id").alias(f"{side}_id")
                )
                links = links.join(id_lookup, side)
            ids = sort_array(array("one_id", "other_id"))
            similarity = col("intersection") / col("union")
            return materialize(
                links.select(
                    ids[0].alias("doc_id"),
                    ids[1].alias("other_id"),
                    "intersection",
                    "union",
                    similarity.alias("similarity"),
                )
            )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the row with the minimum id in each component, preserving all columns."""
        return deduplicate_by_class(documents, self._members(documents))

    def _members(self, documents: DataFrame) -> DataFrame:
        with Workspace(documents.sparkSession) as workspace:
            texts, product = self._product(documents, workspace)
            doc_digests = workspace.store(
                documents.select("doc_id", text_digest().alias("digest"))
            )
            return materialize(
                assign_duplicate_classes(doc_digests, texts, product.components())
            )

    def _product(
        self, documents: DataFrame, workspace: Workspace
    ) -> tuple[DataFrame, BlockedProduct]:
        """Return the distinct texts (``row, digest, first_id, size``) and their blocked product."""
        ngram_size = self.words
        threshold = as_fraction(self.threshold)
        texts = workspace.store(_build_row_blocks(documents, self.block_bytes))
        n_stripes = max(
            1,
            math.ceil((texts.agg(F.sum("weight")).first()[0] or 0) / self.block_bytes),
        )

        def count_columns(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id in batch["block"].unique():
                    block_texts = batch["text"].filter(
                        pc.equal(batch["block"], block_id)
                    )
                    yield _count_column_frequencies(
                        block_id.as_py(), block_texts, ngram_size, n_stripes
                    )

        def prune_block(block: pa.Table, totals: pa.Table) -> pa.Table:
            return _build_pruned_sets(block, totals, ngram_size, threshold)

        counts = texts.select("block", "text").mapInArrow(count_columns, _COUNTS_SCHEMA)
        totals = workspace.store(
            counts.groupBy("stripe").applyInArrow(_find_shared_columns, _COUNTS_SCHEMA)
        )
        blocks = texts.select("block", "row", "text").groupBy("block")
        sets = workspace.store(
            blocks.cogroup(totals.groupBy("block")).applyInArrow(
                prune_block, _SETS_SCHEMA
            )
        )
        workspace.release(totals)
        candidates = with_weight_and_anchor(sets.where(size("keys") > 0))
        product = BlockedProduct(candidates, threshold, workspace, self.block_rows)
        return (
            texts.select("row", "digest", "first_id").join(sets["row", "size"], "row"),
            product,
        )


def _build_row_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each distinct text a row id and a block; duplicates are combined map-side."""
    texts = documents.groupBy(text_or_empty("text").alias("text")).agg(
        F.min("doc_id").alias("first_id")
    )
    numbered_texts = texts.withColumns(
        {
            "row": monotonically_increasing_id(),
            "digest": text_digest(),
            "weight": octet_length("text"),
        }
    )
    return with_blocks(numbered_texts, block_bytes)


def _count_column_frequencies(
    block_id: int, texts: pa.Array, ngram_size: int, n_stripes: int
) -> pa.RecordBatch:
    """Count a block's rows per column, partitioning the columns into stripes by hash range."""
    hashes = np.concatenate(
        [shingle_sets(chunk, ngram_size).values for chunk in iter_text_slices(texts)]
    )
    columns, counts = np.unique(hashes, return_counts=True)
    stripe_ids = ((columns >> 33) + 2**30) * n_stripes >> 31
    return _build_count_batch(
        np.full(len(columns), block_id), stripe_ids, columns, counts
    )


def _find_shared_columns(stripe: pa.Table) -> pa.Table:
    """For each block, return the global frequencies of its columns that occur in multiple rows."""
    block_columns = RaggedArray.of_bytes(stripe["shingles"], np.int64)
    column_indices = (
        pa.array(block_columns.values).dictionary_encode().indices.to_numpy()
    )
    totals = np.bincount(
        column_indices, RaggedArray.of_bytes(stripe["counts"], np.float32).values
    )[column_indices]
    shared = block_columns.where(totals > 1)
    block_ids, stripe_ids = (
        stripe[name].to_numpy()[shared.owners] for name in ("block", "stripe")
    )
    return pa.table(
        _build_count_batch(block_ids, stripe_ids, shared.values, totals[totals > 1])
    )


def _build_count_batch(
    block: np.ndarray, stripe: np.ndarray, columns: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Pack each consecutive run of the same block and stripe into one row.

    Counts are only used to order columns, so float32 rounding is harmless.
    """
    starts = np.flatnonzero(np.diff(block, prepend=-1) | np.diff(stripe, prepend=-1))
    runs = RaggedArray(columns, np.append(starts, len(columns)))
    packed = runs.to_bytes(), runs.holding(counts.astype(np.float32)).to_bytes()
    names = ["block", "stripe", "shingles", "counts"]
    return pa.record_batch([block[starts], stripe[starts], *packed], names)


def _build_pruned_sets(
    block: pa.Table, totals: pa.Table, ngram_size: int, threshold: Fraction
) -> pa.Table:
    """Return each row's size and, for candidates, its shared columns and rarest-first prefix."""
    chunk_sets = [
        shingle_sets(chunk, ngram_size) for chunk in iter_text_slices(block["text"])
    ]
    sizes = np.concatenate([sets.sizes for sets in chunk_sets])
    columns = RaggedArray.of_bytes(totals["shingles"], np.int64).values
    frequencies = RaggedArray.of_bytes(totals["counts"], np.float32).values
    columns_by_frequency = columns[np.lexsort((columns, frequencies))]
    ranks = pc.index_in(
        pa.chunked_array([sets.values for sets in chunk_sets]),
        pa.array(columns_by_frequency),
    )
    ranks = ranks.fill_null(-1).to_numpy()
    shared = RaggedArray(ranks, sizes_to_offsets(sizes)).where(ranks >= 0)

    # Minimum overlap required to match any set, and to match a set of equal or larger size.
    num, denom = threshold.as_integer_ratio()
    min_overlap = -(-sizes * num // denom)
    min_overlap_larger = -(-2 * sizes * num // (num + denom))
    n_keys = np.minimum(shared.sizes - min_overlap + 1, shared.sizes).clip(0)
    n_indexed = (shared.sizes - min_overlap_larger + 1).clip(0)
    shared = shared.where(np.repeat(n_keys > 0, shared.sizes)).sorted()
    shared = shared.holding(columns_by_frequency[shared.values])
    return pa.table(
        {
            "row": block["row"],
            "size": sizes,
            "shingles": shared.sorted().to_bytes(),
            "keys": shared.heads(n_keys).to_lists(),
            "n_indexed": n_indexed,
        }
    )
