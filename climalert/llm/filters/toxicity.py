"""Toxicity classification based on compression distance.

Two Zstandard dictionaries are trained, one on toxic and one on non-toxic text. Each window of a
document is compressed with both, and its *saving* is the relative size reduction from the toxic
dictionary. Each saving maps to a log-likelihood ratio (its *evidence*), counted once per
occurrence. A document is scored on both its total evidence and its maximum-sum span of any length.
This detects insults at the end of a long text as well as in a short one, while spurious matches
are offset by the non-toxic words between them.

Most of a toxic document is non-toxic text, which would dilute the signal in both training and
scoring. Each window is therefore a single word, and the toxic dictionary is trained only on
windows that discriminate between the classes.
"""

import math
import random
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    bit_or,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    left,
    lit,
    log,
    posexplode,
    sequence,
    transform,
    when,
    zeroifnull,
)

from climalert.llm.common.ragged import RaggedArray
from climalert.llm.common.tasks import (
    BatchCache,
    map_texts,
    task_function,
    iter_text_slices,
    worker_instance,
)
from climalert.llm.common.words import ALPHANUMERIC, Words
from climalert.llm.filters.logistic import fit_logistic, sigmoid
from climalert.llm.filters.training import sample_training_documents, get_valid_labels
from climalert.scaling.lookups import Lookup
from climalert.sources.files import Workspace

# (intercept, slope) of a logistic curve.
CalibrationCurve = tuple[float, float]

SAMPLE_ROWS = 20_000
SAMPLE_BYTES = 128 * 2**20
TRAINING_WINDOWS = 20_000

# Longer words, and scripts without spaces, are split into windows with 50% overlap.
WINDOW_CHARACTERS = 24

_WORD_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}\p{So}]+")
_STEM_LENGTHS = (3, 12)
_MIN_SUPPORT = 3
_FALLBACK_WINDOWS = 20
_ORDINARY_DICTIONARY_BYTES = 32 * 1024
_WORD_CACHE_SIZE = 600_000

# Savings are integer percentages from 0 to 100.
_SAVING_LEVELS = 101

# Zstandard leaves very short input uncompressed. Padding forces compression at a fixed overhead.
_PADDING = bytes(24)
_LEVEL = 5


@dataclass(frozen=True)
class CompressionDictionaries:
    """Trained Zstandard dictionaries. A dictionary is empty if it had no training data."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(cls, sample_df: DataFrame, workspace: Workspace) -> Self:
        """Train on up to ``TRAINING_WINDOWS`` distinct windows per class from a training sample."""
        windows = map_texts(_extract_distinct_windows, "text", "array<string>")
        is_toxic = col("label") == 1
        support_bit = when(is_toxic, expr("shiftleft(1L, pmod(draw, 64))")).otherwise(0)
        counts_df = workspace.store(
            sample_df.select("label", "draw", windows.alias("windows"))
            .select("label", "draw", explode("windows").alias("window"))
            .groupBy("window")
            .agg(
                count_if(is_toxic).alias("toxic"),
                count_if(~is_toxic).alias("ordinary"),
                bit_or(support_bit).alias("witnesses"),
            )
        )
        ordinary_df = counts_df.where(col("ordinary") > col("toxic")).select(
            "window", "ordinary"
        )
        ordinary_df = ordinary_df.orderBy(desc("ordinary"), "window").limit(
            TRAINING_WINDOWS
        )
        return cls(
            _train_toxic_dictionary(_select_discriminative_windows(counts_df)),
            _train_ordinary_dictionary(dict(ordinary_df.collect())),
        )

    def savings(self, texts: pa.Array) -> RaggedArray:
        """Return the percentage saving for each window of each text, in text order."""
        return worker_instance(_Compressors, self).savings(texts)


@dataclass(frozen=True)
class CompressionEvidence:
    """Log-likelihood ratio per saving level, and the mean window count of labelled documents."""

    by_saving: tuple[float, ...]
    usual_length: float

    @classmethod
    def learn(cls, savings_df: DataFrame) -> Self:
        """Fit on all windows in a DataFrame with ``label`` and ``saved`` columns."""
        counts = _count_windows_by_saving(savings_df)
        return cls(
            _compute_log_likelihood_ratios(counts),
            max(1, int(counts.sum())) / max(1, savings_df.count()),
        )

    def strengths(self, savings: RaggedArray) -> np.ndarray:
        """Return the log-scaled evidence of each text's maximum-sum span and of the full text.

        The span sum grows with the log of the text length by chance, so that bias is subtracted.
        """
        sums = np.zeros((len(savings), 2))
        for i, weights in enumerate(
            savings.holding(np.array(self.by_saving)[savings.values])
        ):
            prefix_sums = np.append(0, weights.cumsum())
            max_span_sum = (prefix_sums - np.minimum.accumulate(prefix_sums)).max()
            sums[i] = (
                max_span_sum - math.log1p(len(weights) / self.usual_length),
                prefix_sums[-1],
            )
        return np.log1p(np.maximum(sums, 0))


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier combining dictionaries, per-saving evidence and calibration curves."""

    dictionaries: CompressionDictionaries
    evidence: CompressionEvidence
    curves: tuple[CalibrationCurve, ...]

    @classmethod
    def fit(
        cls,
        documents_df: DataFrame,
        labels_df: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        sample_bytes: int = SAMPLE_BYTES,
    ) -> Self:
        """Fit on documents (``doc_id, text``) and labels (``doc_id, label``), where 1 is toxic.

        The dictionaries are trained on a sample capped by ``sample_rows`` and ``sample_bytes``.
        Everything else, including the threshold, is calibrated on all labelled documents. Null or
        conflicting labels, labels without a document and extra columns are ignored. With no toxic
        examples, every score is low; with no examples at all, every score is 0.5.
        """
        documents_df = documents_df.select("doc_id", "text")
        with Workspace(documents_df.sparkSession) as workspace:
            sample_df = sample_training_documents(
                documents_df, labels_df, sample_rows, sample_bytes, workspace
            )
            dictionaries = CompressionDictionaries.train(sample_df, workspace)
            savings_df = _compute_labelled_savings(
                documents_df, labels_df, dictionaries, workspace
            )
            evidence = CompressionEvidence.learn(savings_df)
            return cls(dictionaries, evidence, _calibrate(savings_df, evidence))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic, without truncating long texts.

        The result is the greater of the span and full-text probabilities. A null or empty text has
        no savings and scores like any text without a discriminative word. The score is
        deterministic and depends only on the text.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            intercepts, slopes = np.transpose(self.curves)
            strengths = self.evidence.strengths(self.dictionaries.savings(texts))
            return pa.array(sigmoid(intercepts + slopes * strengths).max(axis=1))

        return map_texts(score_batch, text, "double")


def windows_of(word: bytes) -> list[str]:
    """Split a token (bytes without ASCII whitespace or punctuation) into case-folded windows."""
    stride = WINDOW_CHARACTERS // 2
    return [
        part[start : start + WINDOW_CHARACTERS]
        for part in _WORD_PATTERN.findall(word.decode(errors="ignore").casefold())
        for start in range(0, max(1, len(part) - stride), stride)
    ]


class _Compressors:
    def __init__(self, dictionaries: CompressionDictionaries) -> None:
        self._toxic = _build_compressor(dictionaries.toxic).compress
        self._ordinary = _build_compressor(dictionaries.ordinary).compress
        self._overhead = len(self._toxic(_PADDING))
        self._memo = BatchCache(
            lambda words: list(map(self._word_savings, words)), _WORD_CACHE_SIZE
        )

    def savings(self, texts: pa.Array) -> RaggedArray:
        words = Words.split(texts, ALPHANUMERIC)
        vocab_savings = RaggedArray.of_bytes(
            pa.array(self._memo(words.vocabulary), pa.binary())
        )
        token_savings = vocab_savings.take(words.ids.values)
        return RaggedArray(
            token_savings.values, token_savings.offsets[words.ids.offsets]
        )

    def _word_savings(self, word: bytes) -> bytes:
        return bytes(map(self._saving, windows_of(word)))

    def _saving(self, window: str) -> int:
        content = _add_boundary_markers(window) + _PADDING
        ordinary_size = len(self._ordinary(content))
        toxic_size = len(self._toxic(content))
        return min(
            max(
                0,
                100
                * (ordinary_size - toxic_size)
                // max(1, ordinary_size - self._overhead),
            ),
            100,
        )


def _build_compressor(dictionary_bytes: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=20,
        hash_log=17,
        chain_log=17,
        search_log=5,
        min_match=4,
        write_dict_id=False,
        write_content_size=False,
    )
    dictionary = (
        zstandard.ZstdCompressionDict(dictionary_bytes) if dictionary_bytes else None
    )
    if dictionary:
        dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _add_boundary_markers(window: str) -> bytes:
    """Add boundary markers so a whole-word match compresses better than a substring match."""
    return f"<<{window}>>".encode()


def _extract_distinct_windows(texts: pa.Array) -> pa.Array:
    words = Words.split(texts, ALPHANUMERIC)
    windows_by_word = list(map(windows_of, words.vocabulary))
    rows = (row.tolist() for row in words.ids.distinct())
    distinct_windows = [
        list({window for word_id in row for window in windows_by_word[word_id]})
        for row in rows
    ]
    return pa.array(distinct_windows, pa.list_(pa.string()))


def _compute_labelled_savings(
    documents_df: DataFrame,
    labels_df: DataFrame,
    dictionaries: CompressionDictionaries,
    workspace: Workspace,
) -> DataFrame:
    """Return ``label`` and ``saved`` (one byte per saving) for each labelled document.

    Text is never shuffled. A small label table is broadcast, so only labelled documents are
    compressed. Otherwise, all documents are compressed map-side and only the savings are joined.
    """
    savings_col = map_texts(
        lambda texts: dictionaries.savings(texts).to_bytes(), "text", "binary"
    )
    savings_col = savings_col.alias("saved")
    label_lookup = Lookup.measured(get_valid_labels(labels_df))
    if label_lookup.small:
        return workspace.store(
            label_lookup.join_to(documents_df, ["doc_id"]).select("label", savings_col)
        )
    return workspace.store(
        label_lookup.join_to(
            workspace.store(documents_df.select("doc_id", savings_col)), ["doc_id"]
        )
    )


def _map_savings(func: Callable[[RaggedArray], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to slices of the ``saved`` column; it must return one value per document."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                func(RaggedArray.of_bytes(chunk)) for chunk in iter_text_slices(batch)
            )

    return task_function(map_batches, return_type)("saved")


def _count_windows_by_saving(savings_df: DataFrame) -> np.ndarray:
    """Count windows per saving level, with row 0 for non-toxic documents and row 1 for toxic."""

    def compute_histograms(savings: RaggedArray) -> pa.Array:
        return pa.array([np.bincount(row) for row in savings], pa.list_(pa.int64()))

    level_counts = posexplode(_map_savings(compute_histograms, "array<bigint>")).alias(
        "saving", "windows"
    )
    totals_df = (
        savings_df.select("label", level_counts)
        .groupBy("label", "saving")
        .sum("windows")
    )
    counts = np.zeros((2, _SAVING_LEVELS))
    for label, saving, n_windows in totals_df.collect():
        counts[label, saving] = n_windows
    return counts


def _compute_log_likelihood_ratios(counts: np.ndarray) -> tuple[float, ...]:
    """Return the toxic to non-toxic log-likelihood ratio for each saving level.

    Adjacent levels are pooled until the ratios are non-decreasing (pool adjacent violators). A
    pseudocount of one window keeps rare levels finite, and unobserved levels are interpolated.
    """
    ordinary_total, toxic_total = counts.sum(axis=1)
    if not (ordinary_total and toxic_total):
        return (0.0,) * _SAVING_LEVELS
    observed_levels = np.flatnonzero(counts.sum(axis=0))
    pools: list[np.ndarray] = []
    for saving in observed_levels:
        pool = np.append(counts[:, saving], 1)
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool += pools.pop()
        pools.append(pool)
    ordinary_counts, toxic_counts, pool_sizes = np.transpose(pools)
    smoothing = 1 / (ordinary_total + toxic_total)
    ratios = np.maximum.accumulate(
        (toxic_counts / toxic_total + smoothing)
        / (ordinary_counts / ordinary_total + smoothing)
    )
    log_ratios = np.repeat(np.log(ratios), pool_sizes.astype(int))
    return tuple(np.interp(range(_SAVING_LEVELS), observed_levels, log_ratios).tolist())


def _calibrate(
    savings_df: DataFrame, evidence: CompressionEvidence
) -> tuple[CalibrationCurve, ...]:
    """Fit separate logistic curves for the maximum-sum span and the full text.

    In a joint fit, the full text would outweigh the span, and clean text could dilute insults.
    """

    def compute_strengths(savings: RaggedArray) -> pa.Array:
        return pa.array(
            evidence.strengths(savings).round(2).tolist(), pa.list_(pa.float64())
        )

    strengths = posexplode(_map_savings(compute_strengths, "array<double>")).alias(
        "curve", "strength"
    )
    # Logs rounded to two decimals have low cardinality, so this does not grow with the corpus.
    histogram_df = (
        savings_df.select("label", strengths)
        .groupBy("curve", "strength", "label")
        .count()
    )
    bins = np.reshape(sorted(histogram_df.collect()), (-1, 4))
    return tuple(
        tuple(fit_logistic(*bins[bins[:, 0] == curve, 1:].T)) for curve in range(2)
    )


def _select_discriminative_windows(counts_df: DataFrame) -> list[str]:
    """Select windows with a prefix that is significantly overrepresented in toxic documents.

    Testing prefixes pools the counts of a word's rare variants. The log-likelihood ratio must
    exceed the log of the number of windows tested. If no window is significant, fall back to the
    top ``_FALLBACK_WINDOWS``.
    """
    toxic_total, ordinary_total, n_windows = counts_df.agg(
        F.sum("toxic"), F.sum("ordinary"), count("*")
    ).first()
    if not toxic_total:
        return []
    base_rate = toxic_total / (toxic_total + ordinary_total + 1)
    prefix_lengths = sequence(*map(lit, _STEM_LENGTHS))
    prefixes = transform(
        prefix_lengths, lambda length: left(concat("window", lit(">")), length)
    )
    window_stems_df = counts_df.withColumn("stem", explode(array_distinct(prefixes)))
    toxic_count = F.sum("toxic")
    ordinary_count = F.sum("ordinary")
    toxic_rate = toxic_count / (toxic_count + ordinary_count)
    log_likelihood_ratio = toxic_count * log(toxic_rate / base_rate) + zeroifnull(
        ordinary_count * log((1 - toxic_rate) / (1 - base_rate))
    )
    is_significant = (log_likelihood_ratio > math.log(n_windows)) & (
        bit_count(bit_or("witnesses")) >= _MIN_SUPPORT
    )
    stem_stats_df = (
        window_stems_df.groupBy("stem")
        .agg(
            toxic_rate.alias("share"),
            log_likelihood_ratio.alias("evidence"),
            is_significant.alias("significant"),
        )
        .where(col("share") >= 1 - (1 - base_rate) / 4)
    )
    ranked_rows = (
        window_stems_df.where(col("toxic") > col("ordinary"))
        .join(stem_stats_df, "stem")
        .groupBy("window", "toxic")
        .agg(
            F.max("significant").alias("significant"),
            F.max("evidence").alias("evidence"),
        )
        .orderBy(desc("significant"), desc("toxic"), desc("evidence"), "window")
        .limit(TRAINING_WINDOWS)
        .collect()
    )
    selected_rows = [row for row in ranked_rows if row.significant] or ranked_rows[
        :_FALLBACK_WINDOWS
    ]
    return [row.window for row in selected_rows]


def _train_toxic_dictionary(windows: list[str]) -> bytes:
    """Train a dictionary on equally weighted windows, sized to hold all of them."""
    text = b"".join(map(_add_boundary_markers, sorted(windows))) + b"\n" * 16
    samples = [text] * (8 + 20_000 // len(text))
    return (
        _train_dictionary(samples, 2 * len(text) + 4096, segment=1024)
        if windows
        else b""
    )


def _train_ordinary_dictionary(frequencies: dict[str, int]) -> bytes:
    """Train a dictionary on a frequency-weighted sample, so it retains the most common windows."""
    if not frequencies:
        return b""
    windows, weights = zip(*frequencies.items())
    sampled_windows = random.Random(0).choices(windows, weights, k=5 * TRAINING_WINDOWS)
    samples = [
        b"".join(map(_add_boundary_markers, batch))
        for batch in batched(sampled_windows, 8)
    ]
    return _train_dictionary(samples, _ORDINARY_DICTIONARY_BYTES, segment=64)


def _train_dictionary(samples: list[bytes], dict_size: int, segment: int) -> bytes:
    dictionary = zstandard.train_dictionary(
        dict_size, samples, k=segment, d=8, split_point=1, level=_LEVEL
    )
    return dictionary.as_bytes()
