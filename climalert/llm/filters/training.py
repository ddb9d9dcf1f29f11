"""Selection of labelled training documents for classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    explode,
    lit,
    min_by,
    octet_length,
    xxhash64,
)

from climalert.llm.common.tasks import text_or_empty
from climalert.llm.dedup.minhash import MinHash
from climalert.scaling.lookups import Lookup, is_broadcastable
from climalert.sources.files import Workspace

# A sampled document is a near duplicate if at least half of its bands match earlier documents.
_COARSE_MINHASH = MinHash(bands=6, slots_per_band=1)


def is_held_out(n_folds: int, held_out_fold: int) -> Column:
    """Flag rows in the held-out fold, using the CRC-32 of ``doc_id`` as a string; false if null."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return fold.eqNullSafe(held_out_fold)


def get_valid_labels(labels_df: DataFrame) -> DataFrame:
    """Return one ``doc_id, label`` row per id whose 0/1 labels agree, ignoring other values."""
    binary_labels_df = labels_df.where(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    label_ranges_df = binary_labels_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    return label_ranges_df.where(col("label") == col("top")).select(
        "doc_id", col("label").cast("int")
    )


def sample_training_documents(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int,
    max_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    """Sample up to ``max_rows`` whole labelled documents, totalling at most ``max_bytes`` of text.

    Adds ``label`` and ``draw``, a hash used as the sampling key so that the sample is independent
    of partitioning. Exact and near duplicates count once, so a heavily duplicated document is not
    mistaken for many independent examples.
    """
    matched_labels_df = get_valid_labels(labels_df).join(
        documents_df.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels_df = workspace.store(
        matched_labels_df.orderBy(xxhash64("doc_id")).limit(max_rows)
    )
    sample_df = Lookup(sampled_labels_df, is_broadcastable(max_rows)).join_to(
        documents_df, ["doc_id"]
    )
    sample_df = sample_df.withColumn("text", text_or_empty("text"))
    sample_df = sample_df.where(octet_length("text") <= max_bytes // 4)
    sample_df = workspace.store(
        sample_df.withColumn("draw", xxhash64(*sample_df.columns))
    )

    # This single-partition window covers at most ``max_rows`` narrow rows, never the full corpus.
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy(lit(0)).orderBy("draw"))
    deduped_df = (
        _drop_near_duplicates(sample_df)
        .orderBy("draw")
        .limit(max_rows)
        .withColumn("total", cumulative_bytes)
    )
    selected_keys = Lookup(
        deduped_df.where(col("total") <= max_bytes).select("draw"),
        is_broadcastable(max_rows),
    )
    return workspace.store(
        selected_keys.join_to(sample_df, ["draw"], "left_semi").dropDuplicates(["draw"])
    )


def _drop_near_duplicates(df: DataFrame) -> DataFrame:
    """Return ``draw`` and ``bytes`` of rows that rank first for their label in most LSH buckets.

    Map-side aggregation leaves one row per bucket in each task, so a large group of duplicates
    causes no skew.
    """
    signatures_df = df.withColumn("signature", _COARSE_MINHASH.fingerprint("text"))
    buckets_df = signatures_df.select(
        "label",
        "draw",
        octet_length("text").alias("bytes"),
        explode(_COARSE_MINHASH.band_keys("signature")).alias("slot"),
    )
    first_per_bucket_df = buckets_df.groupBy("label", "slot").agg(
        F.min("draw").alias("draw"), min_by("bytes", "draw").alias("bytes")
    )
    bucket_counts_df = first_per_bucket_df.groupBy("draw", "bytes").count()
    return bucket_counts_df.where(2 * col("count") > _COARSE_MINHASH.bands).drop(
        "count"
    )
