"""Filter, deduplicate and pack raw documents into training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage consumes the output of the previous one. Both classifiers are trained on the labelled
documents in the corpus folder. In every stage, null text is treated as empty, long texts are never
truncated, and empty input produces empty output. All stages except the last preserve every input
column, regardless of its name.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from climalert.llm import corpus
from climalert.llm.common.frames import filter_by_udf, private_name
from climalert.llm.dedup.jaccard import JaccardJoin
from climalert.llm.dedup.lines import LineDedup
from climalert.llm.tokens.packing import pack_documents
from climalert.session import open_session
from climalert.sources.files import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Each row's score depends only on its text."""
    return filter_by_udf(
        docs, corpus.train_toxicity_model(spark, sf_dir).score() < corpus.DECISION_SCORE
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that meet the quality threshold. Each row is scored on its text and length."""
    return filter_by_udf(
        docs, corpus.train_quality_model(spark, sf_dir).score() >= corpus.DECISION_SCORE
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and update ``n_chars``. Rows are kept even if no lines remain."""
    n_lines_col = private_name("lines")
    n_dropped_col = private_name("dropped")
    cleaned_df = LineDedup(counts=(n_lines_col, n_dropped_col)).clean_corpus(docs)
    n_chars = when(col(n_dropped_col) > 0, length("text")).otherwise(col("n_chars"))
    return cleaned_df.withColumn("n_chars", n_chars).drop(n_lines_col, n_dropped_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one lowest-id row per near-duplicate cluster. Texts with no words are not clustered."""
    return JaccardJoin().deduplicate(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ids and position.

    An empty text yields only the end-of-document token.
    """
    chunks_df = pack_documents(
        docs,
        corpus.resolve_tokenizer_path(corpus.BYTE_TOKENIZER),
        corpus.END_OF_DOCUMENT,
        corpus.SEQUENCE_TOKENS,
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet."""
    workspace = Workspace(spark)
    docs = corpus.read_corpus(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = workspace.store(stage(spark, docs, sf_dir))
        workspace.release(*previous_outputs)
        previous_outputs = [docs]
    return docs


if __name__ == "__main__":
    corpus_folder, output_folder = sys.argv[1:]
    run(open_session("corpus pipeline"), corpus_folder).write.parquet(output_folder)
