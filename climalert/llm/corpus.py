"""Read corpus tables, locate tokenizers and train classifiers on the corpus labels."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, greatest, lit, log

from climalert.llm.filters.quality import QualityModel
from climalert.llm.filters.toxicity import ToxicityModel
from climalert.llm.filters.training import is_held_out
from climalert.sources.snapshot import table_path

# Scores at or above this threshold are classified as label 1 (toxic, or good quality).
DECISION_SCORE = 0.7

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# Maps each label column to (number of folds, held-out fold).
_FOLDS = {"toxic": (3, 1), "quality": (4, 2)}


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, table))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{filename}"


def held_out(label_col: str) -> Column:
    """Return whether a document's ``toxic`` or ``quality`` label is held out for evaluation."""
    return is_held_out(*_FOLDS[label_col])


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the corpus, excluding held-out labels."""
    documents = read_corpus(spark, data_dir, "documents")
    return ToxicityModel.fit(documents, _read_training_labels(spark, data_dir, "toxic"))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the corpus, excluding held-out labels.

    The only metadata feature is a length bucket derived from ``n_chars``. Language and source are
    deliberately excluded so that a document's origin does not bias its score.
    """
    documents = read_corpus(spark, data_dir, "documents")
    metadata = {"size_class": floor(log(4.0, greatest("n_chars", lit(1))))}
    return QualityModel.fit(
        documents, _read_training_labels(spark, data_dir, "quality"), metadata
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_corpus(spark, data_dir, "labels")
    return labels.where(~held_out(label_col)).select(
        "doc_id", col(label_col).alias("label")
    )
