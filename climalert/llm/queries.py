"""Summary reports that each apply one corpus operator to a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_union,
    col,
    crc32,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
)

from climalert.llm import corpus
from climalert.llm.common.tasks import text_or_empty
from climalert.llm.corpus import read_corpus
from climalert.llm.dedup.jaccard import JaccardJoin
from climalert.llm.dedup.lines import LineDedup
from climalert.llm.filters.licenses import get_distinct_labels, scan_licenses
from climalert.llm.search.neighbours import NeighbourIndex
from climalert.llm.tokens.packing import pack_documents
from climalert.llm.tokens.sentencepiece_codec import SentencePiece
from climalert.llm.warc.pages import build_page_records, restore_pages
from climalert.llm.warc.reader import read_archives
from climalert.llm.warc.writer import write_archives
from climalert.sources.files import make_scratch_folder

NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and its checksum."""
    pieces_df = pack_documents(
        read_corpus(spark, data_dir, "documents"),
        corpus.resolve_tokenizer_path(corpus.BYTE_TOKENIZER),
        corpus.END_OF_DOCUMENT,
        corpus.SEQUENCE_TOKENS,
        parse_special=True,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    return _score_documents(
        spark, data_dir, "toxic", corpus.train_toxicity_model(spark, data_dir).score()
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality and whether its label was held out."""
    return _score_documents(
        spark, data_dir, "quality", corpus.train_quality_model(spark, data_dir).score()
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in a scratch directory, then read back and summarise each."""
    archive_dir = make_scratch_folder(spark, "archives")
    write_archives(
        build_page_records(read_corpus(spark, data_dir, "pages")), archive_dir
    )
    summary = struct(
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    pages_df = restore_pages(read_archives(spark, archive_dir), summary)
    return pages_df.select("page_id", "content.*", "record_type", "refers_to")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate component."""
    return JaccardJoin().components(read_corpus(spark, data_dir, "documents"))


def dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a hash of the remaining text."""
    documents_df = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    digest = sha2(text_or_empty("text"), 256).alias("kept_sha256")
    return (
        LineDedup()
        .clean_corpus(documents_df)
        .select("doc_id", "n_lines", "n_dropped", digest)
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and the base phrase positions for the three main families.

    Base phrase matches are always reported, even when a more specific rule overrides them.
    """
    scanned_df = scan_licenses(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    phrases = F.filter("detections", lambda detection: detection.evidence == "phrase")
    labels = sort_array(array_union(get_distinct_labels(phrases), "licenses"))
    return scanned_df.select(
        "doc_id",
        "n_words",
        size(phrases).cast("long").alias("n_base"),
        array_min(phrases.first_word).alias("first_word"),
        array_max(phrases.first_word).alias("last_word"),
        array_join(get_distinct_labels(phrases), ",").alias("base_labels"),
        array_join(labels, ",").alias("labels"),
        col("license_score").alias("score"),
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids with parity and round-trip decoding checks."""
    codec = SentencePiece(spark, corpus.resolve_tokenizer_path(corpus.PIECE_TOKENIZER))
    documents_df = read_corpus(spark, data_dir, "documents")
    return documents_df.select(
        "doc_id", "text", codec.encode_verified("text").alias("coded")
    ).select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        "coded.ids",
        "coded.parity",
        sha2("coded.decoded", 256).alias("decoded_sha256"),
        (col("coded.decoded") == text_or_empty("text")).alias("round_trip"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every 20th embedding."""
    vectors_df = read_corpus(spark, data_dir, "embeddings")
    queries_df = vectors_df.where(col("vec_id") % QUERY_STRIDE == 0)
    return NeighbourIndex.build(vectors_df).search(queries_df, NUM_NEIGHBOURS)


def _score_documents(
    spark: SparkSession, data_dir: str, label: str, score: Column
) -> DataFrame:
    scored_df = read_corpus(spark, data_dir, "documents").select(
        "doc_id", corpus.held_out(label).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= corpus.DECISION_SCORE).cast("int")
    )
