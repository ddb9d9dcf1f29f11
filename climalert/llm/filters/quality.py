"""Score document quality with a factorisation machine over word, structure and metadata features.

Words and metadata values are hashed into a fixed number of features. Structure statistics are
thermometer-encoded into cumulative bins, so the model generalises from nearby values to those
unseen in training. The model uses both linear weights and pairwise interactions, so it can learn,
for example, that short lines indicate low quality only in long documents.
"""

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, pmod, xxhash64

from climalert.llm.common.ragged import RaggedArray
from climalert.llm.common.tasks import task_function, text_or_empty, iter_text_slices
from climalert.llm.common.words import LOWER_CASE, Words, hash_shingles
from climalert.llm.filters.factorisation import FactorisationMachine, SparseRows
from climalert.llm.filters.logistic import sigmoid
from climalert.llm.filters.training import sample_training_documents
from climalert.sources.files import Workspace

SAMPLE_ROWS = 10_000
SAMPLE_BYTES = 48 * 2**20

WORD_FEATURES = 2**16
METADATA_FEATURES = 2**12

_CHARACTER_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "sentence_mark_share": b".,;:?'\"()-",
    "symbol_share": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "line_break_share": b"\n",
    "non_ascii_share": bytes(range(0x80, 0x100)),
}
STATISTICS = (
    *_CHARACTER_CLASSES,
    "length",
    "word_length",
    "letterless_word_share",
    "repeated_word_share",
    "stutter_share",
    "repeated_triple_share",
)
_BINS_PER_STATISTIC = 12
_BIN_WEIGHT = 0.3
_TOTAL_FEATURES = (
    WORD_FEATURES + METADATA_FEATURES + len(STATISTICS) * _BINS_PER_STATISTIC
)
_PUNCTUATION = string.punctuation.encode()


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the column expressions for its metadata features."""

    machine: FactorisationMachine
    metadata: Mapping[str, Column]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        metadata: Mapping[str, Column] | None = None,
        rank: int = 8,
        epochs: int = 4,
        sample_rows: int = SAMPLE_ROWS,
        sample_bytes: int = SAMPLE_BYTES,
    ) -> Self:
        """Train on documents (``doc_id, text``) and labels (``doc_id, label``); 1 is high quality.

        ``metadata`` maps names to low-cardinality expressions, with null as its own category; no
        other columns are used. Executors extract features from a sample capped by ``sample_rows``
        and ``sample_bytes``, and the model is fitted on the driver. Null labels, conflicting labels
        and labels with no matching document are ignored. With no examples, every score is 0.5.
        """
        metadata = dict(metadata or {})
        documents = documents.select(
            "doc_id", "text", _extract_metadata_features(metadata).alias("tags")
        )

        def serialise_features(
            texts: pa.Array, metadata_features: pa.Array
        ) -> pa.Array:
            features, values = extract_document_features(texts, metadata_features)
            columns = [features.to_bytes(), features.holding(values).to_bytes()]
            return pa.StructArray.from_arrays(columns, ["features", "values"])

        features_col = _map_documents(
            serialise_features,
            "text",
            "tags",
            "struct<features: binary, values: binary>",
        )
        with Workspace(documents.sparkSession) as workspace:
            sample_df = sample_training_documents(
                documents, labels, sample_rows, sample_bytes, workspace
            )
            sample_df = sample_df.select("draw", "label", features_col.alias("row"))
            table = sample_df.select("draw", "label", "row.*").toArrow().sort_by("draw")
        train_rows = SparseRows(
            RaggedArray.of_bytes(table["features"], np.int32),
            RaggedArray.of_bytes(table["values"], np.float32).values,
        )
        train_labels = table["label"].to_numpy()
        return cls(
            FactorisationMachine.fit(
                train_rows, train_labels, _TOTAL_FEATURES, rank, epochs
            ),
            metadata,
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that each text is high quality. Texts are never truncated.

        A null text is treated as empty, with no words and every statistic at 0. Rows with
        identical text and metadata get the same score.
        """
        model = self.machine

        def score_batch(texts: pa.Array, metadata_features: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    model.log_odds(extract_document_features(texts, metadata_features))
                )
            )

        return _map_documents(
            score_batch, text, _extract_metadata_features(self.metadata), "double"
        )


def extract_document_features(
    texts: pa.Array, metadata_features: pa.Array
) -> SparseRows:
    """Build sparse rows of L2-normalised word features, then binned statistics and metadata."""
    words = Words.split(texts, LOWER_CASE)
    stripped_words = [word.strip(_PUNCTUATION) for word in words.vocabulary]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, stripped_words), np.uint64)
    buckets = (hashes % WORD_FEATURES).astype(np.int32)
    word_features = words.ids.holding(buckets[words.ids.values]).distinct()
    word_weights = np.repeat(
        np.maximum(word_features.sizes, 1) ** -0.5, word_features.sizes
    )

    statistics = compute_structure_statistics(
        texts, words.ids.holding(hashes[words.ids.values])
    )
    bin_values = (
        np.sqrt(statistics)[:, :, None] * _BINS_PER_STATISTIC
        - np.arange(_BINS_PER_STATISTIC)
    ).clip(0, 1)
    bin_ids = np.tile(
        np.arange(WORD_FEATURES + METADATA_FEATURES, _TOTAL_FEATURES), (len(texts), 1)
    )
    metadata_ids = RaggedArray.of_lists(metadata_features).values.reshape(
        len(texts), -1
    )
    extra_ids = np.hstack([bin_ids, metadata_ids])
    extra_values = np.hstack(
        [_BIN_WEIGHT * bin_values.reshape(bin_ids.shape), np.ones(metadata_ids.shape)]
    )

    row_ends = np.repeat(word_features.offsets[1:], extra_ids.shape[1])
    offsets = word_features.offsets + extra_ids.shape[1] * np.arange(len(texts) + 1)
    features = RaggedArray(
        np.insert(word_features.values, row_ends, extra_ids.ravel()), offsets
    )
    return SparseRows(
        features,
        np.insert(word_weights, row_ends, extra_values.ravel()).astype(np.float32),
    )


def compute_structure_statistics(
    texts: pa.Array, word_hashes: RaggedArray
) -> np.ndarray:
    """Compute ``STATISTICS`` for each text, given the hashes of its punctuation-stripped words.

    Most values are between 0 and 1.
    """
    text_bytes = RaggedArray.of_bytes(texts)
    n_bytes = np.maximum(text_bytes.sizes, 1)
    n_words = np.maximum(word_hashes.sizes, 1)
    histograms = np.array([np.bincount(text, minlength=256) for text in text_bytes])
    trigrams = hash_shingles(word_hashes, 3)
    is_punctuation = word_hashes.values == np.uint64(xxhash.xxh3_64_intdigest(b""))
    return np.column_stack(
        [
            *(
                histograms[:, list(chars)].sum(1) / n_bytes
                for chars in _CHARACTER_CLASSES.values()
            ),
            (np.log2(n_words) / 20) ** 2,
            (text_bytes.sizes / n_words / 24) ** 2,
            word_hashes.where(is_punctuation).sizes / n_words,
            (word_hashes.sizes - word_hashes.distinct().sizes) / n_words,
            word_hashes.where(~word_hashes.run_starts()).sizes / n_words,
            (trigrams.sizes - trigrams.distinct().sizes) / n_words,
        ]
    )


def _extract_metadata_features(metadata: Mapping[str, Column]) -> Column:
    hashes = (
        xxhash64(lit(name), value.cast("string")) for name, value in metadata.items()
    )
    features = [
        WORD_FEATURES + pmod(hash_col, METADATA_FEATURES) for hash_col in hashes
    ]
    return array(*features).cast("array<int>")


def _map_documents(
    batch_fn, text: Column | str, metadata_features: Column | str, return_type: str
) -> Column:
    def process_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, batch_metadata in batches:
            offset = 0
            for text_slice in iter_text_slices(texts):
                yield batch_fn(
                    text_slice, batch_metadata.slice(offset, len(text_slice))
                )
                offset += len(text_slice)

    return task_function(process_batches, return_type)(
        text_or_empty(text), metadata_features
    )
