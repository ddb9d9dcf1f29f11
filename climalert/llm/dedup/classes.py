"""Map duplicate classes of distinct texts back to their documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number, struct, when

from climalert.llm.common.frames import private_name, row_key, text_digest
from climalert.scaling.lookups import Lookup


def assign_duplicate_classes(
    doc_digests: DataFrame, texts: DataFrame, roots: DataFrame
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``keeps`` to each document's ``doc_id, digest``.

    ``texts`` has ``row``, ``digest``, ``size`` and ``first_id``, the minimum ``doc_id`` per text.
    ``roots`` maps each non-root ``row`` to its ``root``. Documents without shingles are not grouped,
    even with exact duplicates. Large classes and exact-duplicate groups are salted to handle skew.
    """
    texts_with_roots = texts.join(roots, "row", "left").withColumn(
        "root", coalesce("root", "row")
    )
    sort_key = struct(col("first_id").isNull().alias("unnamed"), "first_id", "digest")
    canonical_texts = texts_with_roots.groupBy("root").agg(
        F.min(sort_key).alias("least")
    )
    classes = Lookup(canonical_texts, small=False).join_to(
        texts_with_roots.select("root", "digest", "size"), ["root"]
    )
    members = Lookup(classes, small=False).join_to(doc_digests, ["digest"])
    has_no_shingles = col("size") == 0
    component_id = when(has_no_shingles, col("doc_id")).otherwise(col("least.first_id"))
    is_canonical_text = has_no_shingles | (col("digest") == col("least.digest"))
    return members.select(
        "doc_id",
        "digest",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id.eqNullSafe(col("doc_id")) & is_canonical_text).alias("keeps"),
    )


def deduplicate_by_class(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row for each document that ``assign_duplicate_classes`` flags with ``keeps``."""
    key_col = private_name("key")
    row_number_col = private_name("copy")
    canonical_keys = members.where("keeps").select(row_key("digest").alias(key_col))
    return (
        documents.withColumn(key_col, row_key(text_digest()))
        .join(canonical_keys.hint("shuffle_hash"), key_col, "left_semi")
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .where(col(row_number_col) == 1)
        .drop(key_col, row_number_col)
    )
