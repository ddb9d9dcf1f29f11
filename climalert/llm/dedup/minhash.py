"""MinHash signatures and near-duplicate detection with locality-sensitive hashing (LSH)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    substring,
    xxhash64,
)

from climalert.llm.common.frames import row_key, text_digest
from climalert.llm.common.ragged import RaggedArray, slice_by_weight
from climalert.llm.common.tasks import (
    map_texts,
    iter_row_slices,
    task_function,
    text_or_empty,
    iter_text_slices,
)
from climalert.llm.common.words import shingle_sets
from climalert.llm.dedup.classes import assign_duplicate_classes, deduplicate_by_class
from climalert.llm.dedup.overlaps import (
    BLOCK_ROWS,
    BlockedProduct,
    as_fraction,
    build_shingle_sets,
)
from climalert.scaling.lookups import Lookup
from climalert.sources.files import Workspace, materialize

_SLOT_DTYPE = np.dtype(">u4")

# Sized so that a batch of shingles stays in the CPU cache across all permutations.
_SHINGLES_PER_BATCH = 2**15


@dataclass(frozen=True)
class MinHash:
    """Computes signatures whose fraction of equal slots estimates word-shingle Jaccard similarity.

    Each slot is the minimum of one universal hash function, the upper 32 bits of
    ``(a * x + b) mod 2**64``, over all shingles of the full text. Text is tokenized on ASCII
    whitespace, with A-Z lowercased, and a text with fewer than ``words`` words yields a single
    shingle. Null, empty and blank texts all have the same signature. Signatures depend only on the
    text and the fields of this class, so they can be stored and compared later.
    """

    words: int = 5
    bands: int = 25
    slots_per_band: int = 5
    seed: int = 0

    @property
    def slots(self) -> int:
        """The number of hash functions."""
        return self.bands * self.slots_per_band

    def fingerprints(self, *texts: Column | str) -> Column:
        """Return an array column with the binary signature of each text.

        Duplicate texts within a slice of rows are hashed once. Deduplication makes several copies
        of the texts in memory, so it runs per slice rather than per batch.
        """

        def compute_slice_signatures(columns: list[pa.Array]) -> pa.Array:
            encoded = pa.concat_arrays(columns).dictionary_encode()
            chunk_sets = (
                shingle_sets(chunk, self.words)
                for chunk in iter_text_slices(encoded.dictionary)
            )
            signatures = pa.concat_arrays([self.sign(sets) for sets in chunk_sets])
            row_major_indices = (
                encoded.indices.to_numpy().reshape(len(columns), -1).T.ravel()
            )
            offsets = np.arange(
                0, len(row_major_indices) + 1, len(columns), dtype=np.int32
            )
            return pa.ListArray.from_arrays(offsets, signatures.take(row_major_indices))

        def compute_signatures(*columns: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [compute_slice_signatures(chunk) for chunk in iter_row_slices(*columns)]
            )

        return task_function(compute_signatures, "array<binary>")(
            *map(text_or_empty, texts)
        )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the binary signature of a text."""
        return self.fingerprints(text)[0]

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity (0 to 1) as the fraction of equal slots in two signatures."""
        slot_bytes = _SLOT_DTYPE.itemsize
        starts = sequence(lit(1), lit(self.slots * slot_bytes), lit(slot_bytes))
        matching_slots = F.filter(
            starts,
            lambda pos: substring(left, pos, slot_bytes)
            == substring(right, pos, slot_bytes),
        )
        return size(matching_slots) / self.slots

    def band_keys(self, signature: Column | str) -> Column:
        """Return one hash per LSH band. At similarity 0.75, the defaults miss 1 pair in 870."""
        band_bytes = self.slots_per_band * _SLOT_DTYPE.itemsize
        bands = (
            substring(signature, index * band_bytes + 1, band_bytes)
            for index in range(self.bands)
        )
        return array(*[xxhash64(lit(index), band) for index, band in enumerate(bands)])

    def components(
        self,
        documents: DataFrame,
        threshold: float = 0.75,
        block_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's minimum id).

        Documents that share a band are linked if their exact Jaccard similarity meets the
        threshold, so there are no false positives. LSH buckets are not capped. Documents without
        words are never linked. Each ``doc_id, text`` row produces one output row, even if its id
        is null or duplicated. Empty input gives an empty result, and other columns are ignored.
        """
        return self._members(documents, threshold, block_rows).drop("digest", "keeps")

    def deduplicate(self, documents: DataFrame, threshold: float = 0.75) -> DataFrame:
        """Keep the row with the minimum id in each component, preserving all columns."""
        return deduplicate_by_class(
            documents, self._members(documents, threshold, BLOCK_ROWS)
        )

    def sign(self, sets: RaggedArray) -> pa.Array:
        """Compute the MinHash signature of each set of shingle hashes."""
        multipliers, addends = self._coefficients()
        min_hashes = np.full((self.slots, len(sets)), 2**64 - 1, np.uint64)
        nonempty_rows = np.flatnonzero(sets.sizes)
        for chunk in slice_by_weight(sets.sizes[nonempty_rows], _SHINGLES_PER_BATCH):
            rows = sets.take(nonempty_rows[chunk])
            keys = rows.values.view(np.uint64) >> np.uint64(32)
            starts = rows.offsets[:-1]
            hashes = np.empty_like(keys)
            minima = np.empty((self.slots, len(rows)), np.uint64)
            for multiplier, addend, slot in zip(multipliers, addends, minima):
                np.multiply(keys, multiplier, out=hashes)
                hashes += addend
                np.minimum.reduceat(hashes, starts, out=slot)
            min_hashes[:, nonempty_rows[chunk]] = minima
        signatures = (min_hashes.T >> np.uint64(32)).astype(_SLOT_DTYPE).ravel()
        return RaggedArray(signatures, np.arange(len(sets) + 1) * self.slots).to_bytes()

    def _coefficients(self) -> np.ndarray:
        coefficients = [
            xxhash.xxh3_64_intdigest(b"%d" % n, self.seed)
            for n in range(2 * self.slots)
        ]
        return np.array(coefficients, np.uint64).reshape(-1, 2).T

    def _members(
        self, documents: DataFrame, threshold: float, block_rows: int
    ) -> DataFrame:
        def compute_size_and_signature(texts: pa.Array) -> pa.Array:
            sets = shingle_sets(texts, self.words)
            return pa.StructArray.from_arrays(
                [sets.sizes, self.sign(sets)], ["size", "signature"]
            )

        def pack_shingles(texts: pa.Array) -> pa.Array:
            return shingle_sets(texts, self.words).to_bytes()

        documents = documents.select("doc_id", "text", text_digest().alias("digest"))
        set_summary = map_texts(
            compute_size_and_signature, "text", "struct<size: long, signature: binary>"
        )
        doc_bands = documents.select(
            "doc_id", "digest", set_summary.alias("set")
        ).select(
            "doc_id",
            "digest",
            "set.size",
            self.band_keys("set.signature").alias("keys"),
        )
        with Workspace(documents.sparkSession) as workspace:
            doc_bands = workspace.store(doc_bands)
            texts = doc_bands.groupBy("digest", "size", "keys").agg(
                F.min("doc_id").alias("doc_id")
            )
            texts = workspace.store(
                texts.withColumn("row", monotonically_increasing_id())
            )
            candidates = workspace.store(_with_shared_bands(texts))
            candidate_lookup = Lookup.measured(
                candidates.select(row_key("digest").alias("key"), "row")
            )
            keyed_texts = documents.select(row_key("digest").alias("key"), "text")
            sets = workspace.store(
                build_shingle_sets(
                    candidate_lookup.join_to(keyed_texts, ["key"]).drop("key"),
                    pack_shingles,
                )
            )
            # The join only yields duplicates when a text is repeated under the same id.
            if sets.count() > candidates.count():
                sets = workspace.store(sets.distinct())
            keys = candidates.select("row", "keys", size("keys").alias("n_indexed"))
            product = BlockedProduct(
                sets, as_fraction(threshold), workspace, block_rows, keys, pack_shingles
            )
            texts = texts.withColumnRenamed("doc_id", "first_id").drop("keys")
            doc_digests = doc_bands.select("doc_id", "digest")
            return materialize(
                assign_duplicate_classes(doc_digests, texts, product.components())
            )


def _with_shared_bands(texts: DataFrame) -> DataFrame:
    """Return texts that share an LSH band with another, keeping only those bands in ``keys``."""
    bands = texts.where(col("size") > 0).select("row", explode("keys").alias("key"))
    shared_keys = bands.groupBy("key").count().where(col("count") > 1).select("key")
    matched_bands = Lookup.measured(shared_keys).join_to(bands, ["key"], "left_semi")
    keys = matched_bands.groupBy("row").agg(collect_list("key").alias("keys"))
    return texts.drop("keys").join(keys, "row")
