"""Pack documents into as few training sequences as possible, splitting only oversized documents.

Texts are tokenized once. The solver receives only piece lengths, hash-partitioned into pools of
bounded size. Pieces that fill an entire sequence are never shuffled.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from climalert.llm.common.ragged import RaggedArray, sizes_to_offsets
from climalert.llm.common.tasks import distribute_package
from climalert.llm.tokens import bin_completion
from climalert.llm.tokens.encoding import ID_TYPE, packed, token_ids
from climalert.sources.files import materialize

POOL_PIECES = 50_000
STEPS_PER_PIECE = 10

# Smaller pools still get the search budget for this many pieces, often enough to prove optimality.
_SMALL_POOL_PIECES = 10_000


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = 1024,
    parse_special: bool = False,
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows, append ``eos_token_id`` to each, and pack the result.

    Null or empty text produces only the EOS token. See ``pack_tokens`` for the output schema.
    """
    ids = concat(
        token_ids("text", tokenizer_path, parse_special), lit(packed([eos_token_id]))
    )
    return pack_tokens(documents.select("doc_id", ids.alias("ids")), capacity)


def pack_tokens(
    tokenized: DataFrame,
    capacity: int,
    pool_pieces: int = POOL_PIECES,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Pack ``doc_id, ids`` (little-endian uint32) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (token offset in the document),
    ``length``, ``ids``, ``sequence_id`` and ``offset`` in that sequence. Longer documents are split
    into pieces of ``capacity`` tokens; only the first may be shorter. ``steps_per_piece`` limits
    the search for a better packing than best fit and never causes a piece to be dropped.

    Each row is a separate document, even if its ``doc_id`` is null or duplicated. Rows with no
    tokens produce no pieces, empty input produces empty output, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must have room for a token")
    distribute_package(tokenized.sparkSession)
    pieces = _split_into_pieces(tokenized, capacity).withColumn(
        "piece_id", monotonically_increasing_id()
    )
    pieces = materialize(pieces)
    partial_pieces = pieces.where(col("length") < capacity)
    num_pools = max(1, math.ceil(partial_pieces.count() / pool_pieces))

    def assign_sequences(pool: pa.Table) -> pa.Table:
        return _pack_pool(
            pool, capacity, steps_per_piece * max(len(pool), _SMALL_POOL_PIECES)
        )

    assignments = (
        partial_pieces.select(
            "piece_id", "length", pmod(xxhash64("piece_id"), num_pools).alias("pool")
        )
        .repartition(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(assign_sequences, "piece_id long, sequence_id long, offset long")
    )
    full_pieces = pieces.where(col("length") == capacity).withColumns(
        {"sequence_id": col("piece_id"), "offset": lit(0).cast("long")}
    )
    return (
        partial_pieces.join(assignments.hint("shuffle_hash"), "piece_id")
        .unionByName(full_pieces)
        .drop("piece_id")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _split_into_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    bytes_per_id = ID_TYPE.itemsize
    num_tokens = (octet_length("ids") / bytes_per_id).cast("long")
    ends = when(
        num_tokens > 0,
        sequence((num_tokens - 1) % capacity + 1, num_tokens, lit(capacity)),
    )
    start = greatest(col("end") - capacity, lit(0))
    length = col("end") - start
    return tokenized.select(
        "doc_id", "ids", posexplode(ends).alias("piece", "end")
    ).select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        substring("ids", start * bytes_per_id + 1, length * bytes_per_id).alias("ids"),
    )


def _pack_pool(pool: pa.Table, capacity: int, search_steps: int) -> pa.Table:
    """Bin-pack one pool. Each sequence reuses its first piece's id, which is globally unique."""
    pool = pool.sort_by([("length", "ascending"), ("piece_id", "ascending")])
    bins = bin_completion.pack(
        pool["length"].to_numpy().tolist(), capacity, search_steps
    )
    lengths = np.array([length for bin_items in bins for length in bin_items])
    slots = RaggedArray(
        lengths, sizes_to_offsets([len(bin_items) for bin_items in bins])
    )
    piece_ids = np.empty(len(lengths), np.int64)
    piece_ids[np.argsort(lengths, kind="stable")] = pool["piece_id"].to_numpy()
    first_slot = slots.offsets[slots.owners]
    starts = sizes_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "piece_id": piece_ids,
            "sequence_id": piece_ids[first_slot],
            "offset": starts - starts[first_slot],
        }
    )
