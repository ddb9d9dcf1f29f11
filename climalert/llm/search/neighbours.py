"""Approximate nearest-neighbour search by inner product, using a random-projection forest.

The forest is built from a bounded sample. Each vector is stored once with its leaf id in each
tree, and each query traverses the forest once to select leaves to probe. Query blocks are joined
to the vector blocks containing those leaves, and the vectors in those leaves are scored exactly.
The number of probes is tuned against brute-force search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    hypot,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from climalert.llm.common.ragged import RaggedArray, sizes_to_offsets, concat_ranges
from climalert.llm.common.tasks import task_function
from climalert.llm.search.forest import Forest
from climalert.sources.files import Workspace, materialize

SAMPLE_ROWS = 32_768
TUNING_QUERIES = 256
BLOCK_ROWS = 8192

_SAMPLE_ROWS_PER_LEAF = 8
_PROBES_PER_BLOCK = 2**23
_MATCHES_SCHEMA = "query_id long, vec_id long, score double"


class TuningResult(NamedTuple):
    """The number of leaves to probe per query and the recall achieved on the tuning queries."""

    probes: int
    recall: float


@dataclass(frozen=True)
class NeighbourIndex:
    """A forest and a materialized table of ``vec_id``, ``vector`` and ``leaves`` for each vector.

    Vectors and queries are DataFrames of ``vec_id, embedding``; other columns are ignored. A row
    is dropped if its id or vector is null, or if the vector is empty, all zeros, or contains a
    null or non-finite value. Duplicate ids keep the lexicographically smallest vector. Vectors of
    different dimensions are zero-padded. If either input is empty, so is the result.
    """

    forest: Forest
    rows: DataFrame

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        n_trees: int = 32,
        leaf_rows: int = 128,
        sample_rows: int = SAMPLE_ROWS,
        seed: int = 0,
    ) -> Self:
        """Build the forest from at most ``sample_rows`` vectors, then index all vectors.

        Leaves hold about ``leaf_rows`` vectors, or more if the sample is too small to split
        further or vectors are identical. Leaves are never truncated.
        """
        with Workspace(vectors_df.sparkSession) as workspace:
            valid_df = workspace.store(get_valid_vectors(vectors_df))
            norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
            n_vectors, dimensions, max_norm = valid_df.agg(
                count("*"), F.max(size("vector")), F.max(norm)
            ).first()
            sample_df = valid_df.orderBy(xxhash64("vec_id"), "vec_id").limit(
                sample_rows
            )
            sample = _to_matrix(sample_df.toArrow()["vector"], dimensions or 1)
            leaves_per_tree = min(
                n_vectors / leaf_rows, len(sample) / _SAMPLE_ROWS_PER_LEAF
            )
            depth = math.ceil(math.log2(max(leaves_per_tree, 1)))
            forest = Forest.grow(sample, max_norm or 1.0, n_trees, depth, seed)

            def assign_leaves(batch: pa.Array) -> pa.Array:
                leaves = forest.leaves_of(_to_matrix(batch, forest.dimensions))
                return RaggedArray(
                    leaves.ravel(), np.arange(len(batch) + 1) * n_trees
                ).to_lists()

            indexed_df = valid_df.withColumn(
                "leaves", task_function(assign_leaves, "array<int>")("vector")
            )
            return cls(forest, materialize(indexed_df))

    def tune(
        self,
        queries_df: DataFrame,
        k: int,
        target_recall: float = 0.95,
        max_queries: int = TUNING_QUERIES,
    ) -> TuningResult:
        """Find the minimum number of probes that reaches ``target_recall`` on the true top ``k``.

        Ground truth is computed by brute force for up to ``max_queries`` queries. A forest search
        then gives the number of probes needed to reach each true neighbour.
        """
        forest = self.forest
        query_sample = (
            get_valid_vectors(queries_df)
            .orderBy(xxhash64("vec_id"), "vec_id")
            .limit(max_queries)
        )
        query_sample = query_sample.toArrow()
        query_ids = query_sample["vec_id"].to_numpy()
        query_vectors = _to_matrix(query_sample["vector"], forest.dimensions)

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block = _VectorBlock(pa.table(batch), forest)
                all_indices = np.arange(len(batch))
                matches, match_indices = block.rerank(
                    query_ids, query_vectors, [all_indices] * len(query_vectors), k
                )
                matches = matches.append_column(
                    "leaves", batch["leaves"].take(match_indices)
                )
                yield from matches.to_batches()

        matches_df = self.rows.mapInArrow(
            brute_force_search, f"{_MATCHES_SCHEMA}, leaves array<int>"
        )
        ground_truth = (
            _select_top_k(matches_df, k).select("query_id", "leaves").toArrow()
        )
        if not len(ground_truth):
            return TuningResult(probes=1, recall=1.0)
        leaves = RaggedArray.of_lists(ground_truth["leaves"]).values.reshape(
            len(ground_truth), -1
        )
        probe_counts = np.empty(len(ground_truth), np.int64)
        for query_id, query_vector in zip(query_ids, query_vectors):
            query_mask = ground_truth["query_id"].to_numpy() == query_id
            probe_counts[query_mask] = forest.probes_needed(
                query_vector, leaves[query_mask]
            )
        n_probes = int(np.quantile(probe_counts, target_recall, method="higher"))
        return TuningResult(n_probes, float((probe_counts <= n_probes).mean()))

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        n_probes: int | None = None,
        block_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` hits.

        Each query excludes the vector with its own id and returns ``k`` rows if enough others
        exist. Scores are exact double-precision inner products, with ties broken by smaller id.
        If omitted, ``n_probes`` is chosen by ``tune``. ``block_rows`` does not affect the result.
        """
        forest, n_probes = self.forest, n_probes or self.tune(queries_df, k).probes

        def select_probe_leaves(batch: pa.Array) -> pa.Array:
            query_vectors = _to_matrix(batch, forest.dimensions)
            leaves = [
                np.array(forest.probes(query_vector, n_probes, k + 1), np.int32)
                for query_vector in query_vectors
            ]
            return pa.array(leaves, pa.list_(pa.int32()))

        def rerank(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
            block = _VectorBlock(vector_table, forest)
            query_vectors = _to_matrix(query_table["vector"], forest.dimensions)
            candidates = map(
                block.in_leaves, RaggedArray.of_lists(query_table["leaves"])
            )
            return block.rerank(
                query_table["vec_id"].to_numpy(), query_vectors, candidates, k
            )[0]

        n_partitions = int(
            queries_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        valid_queries_df = get_valid_vectors(
            queries_df.repartition(n_partitions, "vec_id")
        )
        probe_leaves = task_function(select_probe_leaves, "array<int>")("vector")
        valid_queries_df = materialize(
            valid_queries_df.withColumn("leaves", probe_leaves)
        )
        query_block_rows = max(1, min(block_rows, _PROBES_PER_BLOCK // n_probes))
        valid_queries_df = _assign_blocks(
            valid_queries_df, query_block_rows, "query_block"
        )
        vectors_df = _assign_blocks(self.rows, block_rows, "block")
        block_pairs_df = materialize(
            _find_candidate_block_pairs(valid_queries_df, vectors_df)
        )
        block_keys = ["query_block", "block"]
        left_df = valid_queries_df.join(block_pairs_df, "query_block").repartition(
            n_partitions, *block_keys
        )
        right_df = vectors_df.join(
            block_pairs_df.toDF(*block_keys), "block"
        ).repartition(n_partitions, *block_keys)
        matches_df = (
            left_df.groupBy(*block_keys)
            .cogroup(right_df.groupBy(*block_keys))
            .applyInArrow(rerank, _MATCHES_SCHEMA)
        )
        return _select_top_k(matches_df, k).select(
            "query_id", "rank", "vec_id", "score"
        )


def get_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    """Return one ``vec_id, vector`` row per id with a finite, non-zero vector, cast to doubles."""
    vector = col("embedding").cast("array<double>")

    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < math.inf)

    is_valid = forall(vector, is_finite) & exists(vector, lambda value: value != 0)
    valid_df = vectors_df.where(col("vec_id").isNotNull() & is_valid)
    deduped_df = valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return deduped_df.select(col("vec_id").cast("long"), vector.alias("vector"))


class _VectorBlock:
    def __init__(self, rows: pa.Table, forest: Forest) -> None:
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = _to_matrix(rows["vector"], forest.dimensions)
        leaves = RaggedArray.of_lists(rows["leaves"])
        leaf_sizes = np.bincount(leaves.values, minlength=forest.n_leaves)
        self._by_leaf = RaggedArray(
            leaves.owners[np.argsort(leaves.values)], sizes_to_offsets(leaf_sizes)
        )

    def in_leaves(self, leaves: np.ndarray) -> np.ndarray:
        """Return the indices of the vectors in any of the given leaves."""
        mask = np.zeros(len(self._ids), bool)
        mask[self._by_leaf.take(leaves).values] = True
        return np.flatnonzero(mask)

    def rerank(
        self, query_ids, query_vectors, candidates, k: int
    ) -> tuple[pa.Table, np.ndarray]:
        """Return each query's top ``k`` candidates and their indices in the block."""
        match_indices, scores = [np.empty(0, np.int64)], [np.empty(0)]
        for query_id, query_vector, indices in zip(
            query_ids, query_vectors, candidates
        ):
            indices = indices[self._ids[indices] != query_id]
            # Unlike matmul, einsum rounds identical vectors the same way regardless of position.
            products = np.einsum(
                "ij,j->i", self._vectors.take(indices, axis=0), query_vector
            )
            if len(indices) > k:
                top_k_mask = products >= np.partition(products, -k)[-k]
                indices = indices[top_k_mask]
                products = products[top_k_mask]
            top_k = np.lexsort((self._ids[indices], -products))[:k]
            match_indices.append(indices[top_k])
            scores.append(products[top_k])
        match_query_ids = np.repeat(
            query_ids, [len(query_matches) for query_matches in match_indices[1:]]
        )
        match_indices = np.concatenate(match_indices)
        columns = {
            "query_id": match_query_ids,
            "vec_id": self._ids[match_indices],
            "score": np.concatenate(scores),
        }
        return pa.table(columns), match_indices


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    rows = RaggedArray.of_lists(vectors)
    rows = rows.heads(np.minimum(rows.sizes, dimensions))
    matrix = np.zeros((len(rows), dimensions))
    matrix.ravel()[
        concat_ranges(np.arange(len(rows)) * dimensions, rows.sizes)
    ] = rows.values
    return matrix


def _select_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.withColumn("rank", rank).where(col("rank") <= k)


def _assign_blocks(rows: DataFrame, block_rows: int, output_col: str) -> DataFrame:
    """Assign block ids in order of each row's first leaf, keeping locality and splitting hot leaves.

    Rows are distributed evenly across the minimum number of blocks of about ``block_rows`` rows.
    The windows and the broadcast cover at most one row per leaf of the forest.
    """
    rows = rows.withColumn("leaf", col("leaves")[0])
    global_window = Window.partitionBy(lit(0))
    total, running_total = (
        F.sum("count").over(window)
        for window in (global_window, global_window.orderBy("leaf"))
    )
    layout_cols = {
        "before": running_total - col("count"),
        "share": total / ceil(total / block_rows),
    }
    leaf_layout_df = rows.groupBy("leaf").count().withColumns(layout_cols)
    position = col("before") + pmod(xxhash64("vec_id"), "count")
    joined_df = rows.join(broadcast(leaf_layout_df), "leaf")
    return joined_df.select(
        "vec_id", "vector", "leaves", floor(position / col("share")).alias(output_col)
    )


def _find_candidate_block_pairs(
    queries_df: DataFrame, vectors_df: DataFrame
) -> DataFrame:
    """Return the distinct ``query_block, block`` pairs that share a leaf."""
    query_leaves_df = queries_df.select(
        "query_block", explode("leaves").alias("leaf")
    ).distinct()
    vector_leaves_df = vectors_df.select(
        "block", explode("leaves").alias("leaf")
    ).distinct()
    return (
        query_leaves_df.join(vector_leaves_df, "leaf")
        .select("query_block", "block")
        .distinct()
    )
