"""Exact Jaccard similarity join of sets, using a blocked product of their sparse incidence matrix.

The input has one row per distinct set:

``row``       a unique row id
``size``      the size of the set
``shingles``  its members as packed 64-bit hashes, ascending; those unique to it may be omitted
``keys``      blocking keys, chosen so that every candidate pair shares at least one
``n_indexed`` the number of leading keys that are *indexed*; a shared key counts only if it is
              indexed in at least one of the two rows
``weight``    the set's size in row equivalents; ``with_weight_and_anchor`` adds this and ``anchor``

Rows are partitioned so that similar ones land in the same block. Each block is multiplied with
itself and with *replicas*, rows copied from other blocks because of a shared key. No step
enumerates all pairs for a key, and every task holds a bounded number of rows.
"""

from collections.abc import Callable
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from climalert.llm.common.ragged import RaggedArray, sizes_to_offsets, slice_by_weight
from climalert.llm.common.tasks import map_texts, distribute_package, iter_text_slices
from climalert.scaling.components import connected_components
from climalert.scaling.lookups import Lookup
from climalert.sources.files import Workspace

BLOCK_ROWS = 1024

# When keys are stored separately from their sets, a file split has too many to group in one task.
_KEY_BLOCKS_PER_TASK = 4

# A set with more shingles than this counts as multiple rows, which also bounds block size in bytes.
_SHINGLES_PER_ROW = 1024

# Dense multiplication is cheaper for columns whose products fill more than this fraction of a tile.
_DENSE_SHARE = 1 / 256
_CELLS_PER_BATCH = 2**20

_LINKS_SCHEMA = "one long, other long, intersection long, union long"
_STAR_EDGES_SCHEMA = "row long, root long"

# Maps each text to its packed ``shingles``.
Shingler = Callable[[pa.Array], pa.Array]


def as_fraction(threshold: float | Fraction) -> Fraction:
    """Convert a threshold in (0, 1] to a ratio of small integers, so comparisons are exact."""
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def with_weight_and_anchor(sets: DataFrame) -> DataFrame:
    """Add ``weight`` and ``anchor`` (a hash of the minimum shingle), used for block assignment."""
    weight = F.ceil(octet_length("shingles") / (8 * _SHINGLES_PER_ROW))
    anchor = xxhash64(substring("shingles", 1, 8))
    return sets.withColumns({"weight": weight, "anchor": anchor})


def build_shingle_sets(texts: DataFrame, shingler: Shingler) -> DataFrame:
    """Build shingle sets, with ``weight`` and ``anchor``, from ``row, text``.

    Each row keeps only the smaller of ``text`` and ``shingles``. Shingles take eight bytes per
    word and do not compress, so prose is cheaper to shuffle as raw text.
    """
    sets = with_weight_and_anchor(
        texts.withColumn("shingles", map_texts(shingler, "text", "binary"))
    )
    is_text_smaller = octet_length("text") < octet_length("shingles")
    return sets.withColumns(
        {
            "size": (octet_length("shingles") / 8).cast("long"),
            "text": when(is_text_smaller, col("text")),
            "shingles": when(~is_text_smaller, col("shingles")),
        }
    )


class BlockedProduct:
    """Links rows of ``sets``, a materialized table, whose similarity is at least ``threshold``.

    Pass ``row, keys, n_indexed`` as a separate ``keys`` table to avoid shuffling the sets to join
    them with their keys. Sets from ``build_shingle_sets`` must be passed with their ``shingler``.
    """

    def __init__(
        self,
        sets: DataFrame,
        threshold: Fraction,
        workspace: Workspace,
        block_rows: int = BLOCK_ROWS,
        keys: DataFrame | None = None,
        shingler: Shingler | None = None,
    ) -> None:
        self._threshold = threshold
        self._work = workspace
        self._block_rows = block_rows
        self._shingler = shingler
        self._blocks = _compute_block_count(sets, block_rows)
        self._sets = self._keyed = _assign_blocks(sets, self._blocks, block_rows)
        if keys is not None:
            keyed_rows = workspace.store(
                self._sets.select("row", "weight", "block").join(keys, "row")
            )
            parallelism = sets.sparkSession.sparkContext.defaultParallelism
            n_partitions = max(parallelism, ceil(self._blocks / _KEY_BLOCKS_PER_TASK))
            self._keyed = keyed_rows.repartition(n_partitions, "block")
        distribute_package(sets.sparkSession)

    def links(self) -> DataFrame:
        """Return all similar pairs (``one < other``) with ``intersection`` and ``union`` sizes."""
        replicas = self._work.store(
            _replicate_unmerged_rows(self._keyed.withColumn("root", col("row")))
        )
        return self._multiply(replicas, with_itself=True, as_stars=False).distinct()

    def components(self) -> DataFrame:
        """Return ``row, root`` for every linked row except the minimum of its connected component.

        The first pass replicates one pivot row per key to that key's other blocks, which connects
        a near-duplicate group of any size in linear time. The second replicates only rows that
        still share a key with another component, so no link that affects the result is missed.
        """
        replicas = self._work.store(_replicate_pivot_rows(self._keyed))
        roots = _find_component_roots(
            self._multiply(replicas, with_itself=True, as_stars=True)
        )
        sets = self._keyed.drop("shingles").join(roots, "row", "left")
        replicas = self._work.store(
            _replicate_unmerged_rows(sets.withColumn("root", coalesce("root", "row")))
        )
        if replicas.isEmpty():
            return roots
        return _find_component_roots(
            roots.union(self._multiply(replicas, with_itself=False, as_stars=True))
        )

    def _multiply(
        self, replicas: DataFrame, with_itself: bool, as_stars: bool
    ) -> DataFrame:
        """Multiply each block with its incoming replicas, split by weight into block-sized tiles.

        ``as_stars`` replaces a tile's links with one edge from each row to its component's minimum.
        """
        threshold = self._threshold
        shingler = self._shingler
        payload_columns = ["shingles", "text"] if shingler else ["shingles"]
        tile_counts = F.ceil(F.sum("weight") / self._block_rows).alias("tiles")
        tile_counts = replicas.groupBy("block").agg(tile_counts)
        sets = self._sets.select("row", "size", *payload_columns, "block")
        local_rows = sets.join(
            tile_counts, "block", "left" if with_itself else "inner"
        ).withColumn("tile", explode(sequence(lit(0), coalesce("tiles", lit(1)) - 1)))
        replica_rows = (
            replicas.join(tile_counts, "block")
            .withColumn("tile", pmod(xxhash64("row"), "tiles"))
            .join(sets.drop("block"), "row")
        )
        columns = ["block", "tile", "row", "size", *payload_columns]
        tile_rows = local_rows.select(*columns, lit(True).alias("hosts")).union(
            replica_rows.select(*columns, lit(False))
        )
        if shingler:
            # Aim for one tile per task. Spark would size tasks by compressed bytes and overfill them.
            n_partitions = self._blocks + _compute_block_count(
                replicas, self._block_rows
            )
            tile_rows = tile_rows.repartition(n_partitions, "block", "tile")

        def multiply_tile(tile: pa.Table) -> pa.Table:
            if shingler:
                tile = _fill_missing_shingles(tile, shingler)
            links = _compute_tile_links(tile, threshold, with_itself)
            return _to_star_edges(links) if as_stars else links

        schema = _STAR_EDGES_SCHEMA if as_stars else _LINKS_SCHEMA
        return tile_rows.groupBy("block", "tile").applyInArrow(multiply_tile, schema)


def count_overlaps(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the intersection size of each row of ``left`` with each row of ``right``."""
    encoded = pa.array(np.concatenate([left.values, right.values])).dictionary_encode()
    left_columns, right_columns = np.split(
        encoded.indices.to_numpy(), [len(left.values)]
    )
    left = left.holding(left_columns)
    right = right.holding(right_columns)
    left_freqs = np.bincount(left_columns, minlength=len(encoded.dictionary))
    right_freqs = np.bincount(right_columns, minlength=len(encoded.dictionary))
    is_dense = left_freqs * right_freqs > len(left) * len(right) * _DENSE_SHARE
    counts = np.zeros((len(left), len(right)), np.int64)

    inverted_index = RaggedArray(
        right.owners[np.argsort(right_columns)], sizes_to_offsets(right_freqs)
    )
    sparse_left = left.where((~is_dense & (right_freqs > 0))[left_columns])
    row_starts = sparse_left.owners * len(right)
    for chunk in slice_by_weight(right_freqs[sparse_left.values], _CELLS_PER_BATCH):
        matching_rows = inverted_index.take(sparse_left.values[chunk])
        flat_indices = (
            np.repeat(row_starts[chunk], matching_rows.sizes) + matching_rows.values
        )
        counts += np.bincount(flat_indices, minlength=counts.size).reshape(counts.shape)

    dense_indices = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    left = left.holding(dense_indices[left_columns])
    right = right.holding(dense_indices[right_columns])
    width = max(
        1, min(is_dense.sum(), _CELLS_PER_BATCH // max(len(left), len(right), 1))
    )
    for start in range(0, is_dense.sum(), width):
        product = (
            _build_incidence_matrix(left, start, width)
            @ _build_incidence_matrix(right, start, width).T
        )
        counts += product.astype(np.int64)
    return counts


def _build_incidence_matrix(rows: RaggedArray, start: int, width: int) -> np.ndarray:
    rows = rows.where((rows.values >= start) & (rows.values < start + width))
    matrix = np.zeros((len(rows), width), np.float32)
    matrix[rows.owners, rows.values - start] = 1
    return matrix


def _fill_missing_shingles(tile: pa.Table, shingler: Shingler) -> pa.Table:
    """Recompute ``shingles`` for rows that were shuffled as ``text``."""
    recomputed = pa.chunked_array(
        [shingler(chunk) for chunk in iter_text_slices(tile["text"].fill_null(""))]
    )
    shingles = pc.coalesce(tile["shingles"], recomputed)
    return tile.drop_columns(["shingles", "text"]).append_column("shingles", shingles)


def _compute_tile_links(
    tile: pa.Table, threshold: Fraction, with_itself: bool
) -> pa.Table:
    row_ids = tile["row"].to_numpy()
    sizes = tile["size"].to_numpy()
    sets = RaggedArray.of_bytes(tile["shingles"], np.int64)
    is_local = tile["hosts"].to_numpy()
    left = np.flatnonzero(~is_local | with_itself)
    right = np.flatnonzero(is_local)
    counts = count_overlaps(sets.take(left), sets.take(right))
    nonzero_cells = np.nonzero(counts)
    left_idx = left[nonzero_cells[0]]
    right_idx = right[nonzero_cells[1]]
    intersection = counts[nonzero_cells]
    union = sizes[left_idx] + sizes[right_idx] - intersection
    is_similar = intersection * threshold.denominator >= union * threshold.numerator
    matches = np.flatnonzero(
        is_similar & (~is_local[left_idx] | (left_idx < right_idx))
    )
    endpoints = np.sort(
        [row_ids[left_idx[matches]], row_ids[right_idx[matches]]], axis=0
    )
    return pa.table(
        [*endpoints, intersection[matches], union[matches]],
        ["one", "other", "intersection", "union"],
    )


def _to_star_edges(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["one"].to_numpy(), links["other"].to_numpy()])
    row_ids, edges = np.unique(endpoints, return_inverse=True)
    parent = np.arange(len(row_ids))
    edges = edges.reshape(2, -1)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return pa.table({"row": row_ids, "root": row_ids[parent]})


def _find_component_roots(star_edges: DataFrame) -> DataFrame:
    return connected_components(star_edges, "row", "root").withColumnRenamed(
        "node", "row"
    )


def _compute_block_count(df: DataFrame, block_rows: int) -> int:
    return 1 + (df.agg(F.sum("weight")).first()[0] or 0) // block_rows


def _assign_blocks(sets: DataFrame, n_blocks: int, block_rows: int) -> DataFrame:
    """Assign each set a ``block`` by its minimum shingle, which similar sets usually share.

    Small groups are hash-partitioned into shared blocks. Large groups are salted across dedicated,
    full-size blocks.
    """
    group_sizes = sets.groupBy("anchor").agg(
        (F.sum("weight") / block_rows).alias("fills")
    )
    large_groups = Lookup.measured(group_sizes.where(col("fills") > 1 / 4))
    salted_block = xxhash64("anchor", pmod(xxhash64("row"), F.ceil("fills")))
    block_id = when(col("fills").isNull(), pmod("anchor", n_blocks)).otherwise(
        salted_block
    )
    joined = large_groups.join_to(sets, ["anchor"], "left")
    return joined.withColumn("block", block_id).drop("anchor", "fills")


def _build_postings(sets: DataFrame, *columns: str) -> DataFrame:
    postings = sets.select(
        *columns,
        "block",
        "n_indexed",
        struct("row", "weight", col("block").alias("home")).alias("holder"),
        posexplode("keys").alias("place", "key"),
    )
    return postings.withColumn("indexed", col("place") < col("n_indexed"))


def _replicate_pivot_rows(sets: DataFrame) -> DataFrame:
    """For each key, replicate one row in which it is indexed to the key's other blocks."""
    sampling_hash = when(col("indexed"), xxhash64("key", "holder.row"))
    block_pivots = (
        _build_postings(sets)
        .groupBy("key", "block")
        .agg(
            min_by("holder", sampling_hash).alias("holder"),
            F.min(sampling_hash).alias("draw"),
        )
    )
    key_pivots = block_pivots.groupBy("key").agg(
        min_by("holder", "draw").alias("holder"), collect_list("block").alias("blocks")
    )
    return _to_replica_assignments(
        key_pivots.select("holder", explode("blocks").alias("block"))
    )


def _replicate_unmerged_rows(sets: DataFrame) -> DataFrame:
    """Assign replicas to co-locate all rows that share a key but have a different ``root``.

    For each key, only rows outside the most frequent root are replicated. Rows are pre-aggregated
    per block, so a hot key costs one row per block and root.
    """
    posting_lists = (
        _build_postings(sets, "root")
        .groupBy("key", "block", "root", "indexed")
        .agg(collect_list("holder").alias("holders"))
    )
    root_counts = posting_lists.groupBy("key", "root").agg(
        F.sum(size("holders")).alias("holders")
    )
    multi_root_keys = (
        root_counts.groupBy("key")
        .agg(
            F.max(struct("holders", "root")).root.alias("leader"),
            count("*").alias("roots"),
        )
        .where(col("roots") > 1)
    )
    posting_lists = posting_lists.join(multi_root_keys, "key")
    key_blocks = posting_lists.groupBy("key", "block").agg(
        F.max("indexed").alias("any_indexed")
    )
    allowed_indexed_flags = when(col("any_indexed"), lit([True, False])).otherwise(
        lit([True])
    )
    target_blocks = (
        key_blocks.select(
            "key", "block", explode(allowed_indexed_flags).alias("indexed")
        )
        .groupBy("key", "indexed")
        .agg(sort_array(collect_list("block")).alias("blocks"))
        .where(size("blocks") > col("indexed").cast("int"))
    )
    rows_to_replicate = posting_lists.where(col("root") != col("leader")).select(
        "key", "indexed", "holders"
    )
    assignments = rows_to_replicate.join(target_blocks, ["key", "indexed"])
    # Most of a row's keys map to the same blocks, so deduplicate before exploding the block lists.
    assignments = assignments.select(
        explode("holders").alias("holder"), "blocks"
    ).distinct()
    return _to_replica_assignments(
        assignments.select("holder", explode("blocks").alias("block"))
    )


def _to_replica_assignments(assignments: DataFrame) -> DataFrame:
    cross_block = assignments.where(col("holder.home") != col("block"))
    return cross_block.select("holder.row", "holder.weight", "block").distinct()
