"""Finding license statements in documents with ordered signature rules.

A text is reduced to its words in lower case, so punctuation, comment markers and line breaks do
not matter. One Aho-Corasick pass finds the rules' keywords, and only rules with a keyword present
run their regular expression. Where detections overlap, priority and containment decide.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    lit,
    sort_array,
)

from climalert.llm.common.frames import private_name
from climalert.llm.common.tasks import map_texts, worker_instance
from climalert.llm.common.words import ALPHANUMERIC, as_list
from climalert.llm.filters.license_rules import RULES, Rule

_DETECTION = pa.struct(
    [
        ("rule", pa.int32()),
        ("label", pa.string()),
        ("evidence", pa.string()),
        ("confidence", pa.float64()),
        ("first_word", pa.int64()),
        ("end_word", pa.int64()),
        ("suppressed", pa.bool_()),
    ]
)
_SCAN = pa.struct([("n_words", pa.int64()), ("detections", pa.list_(_DETECTION))])
_SCAN_TYPE = (
    "struct<n_words: long, detections: array<struct<rule: int, label: string, evidence: string, "
    "confidence: double, first_word: long, end_word: long, suppressed: boolean>>>"
)


class Detection(NamedTuple):
    """A match of the rule at position ``rule``, from ``first_word`` up to ``end_word``."""

    rule: int
    label: str | None
    evidence: str
    confidence: float
    first_word: int
    end_word: int
    suppressed: bool


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``n_words``, ``detections``, ``licenses`` and ``license_score`` for each ``text``.

    ``detections`` lists every match in text order, suppressed ones too, with words counted from 0.
    ``licenses`` are the sorted labels of the others, and ``license_score`` is their greatest
    confidence. Texts of any length are scanned whole. A null or empty text has no words, no
    licenses and a score of 0. Rows are scanned one by one, so repeated rows stay and an empty table
    stays empty. Other columns are kept, except that those with one of the four names are replaced.
    """
    rules = tuple(rules)

    def scan(texts: pa.Array) -> pa.Array:
        scanner = worker_instance(Scanner, rules)
        return pa.array(map(scanner.scan, as_list(texts.cast(pa.binary()))), _SCAN)

    name = private_name("scan")
    detections = col(name).detections
    standing = F.filter(
        detections, lambda each: ~each.suppressed & each.label.isNotNull()
    )
    results = {
        "n_words": col(name).n_words,
        "detections": detections,
        "licenses": labels_of(standing),
        "license_score": coalesce(array_max(standing.confidence), lit(0.0)),
    }
    scanned = documents.withColumn(name, map_texts(scan, "text", _SCAN_TYPE))
    return scanned.withColumns(results).drop(name)


def labels_of(detections: Column) -> Column:
    """The different labels of some detections, sorted."""
    return sort_array(array_distinct(detections.label))


class Scanner:
    """Compiled rules. Of two rules with equal priority and the same span, the earlier one wins."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._patterns = [re.compile(f" (?:{rule.pattern})(?= )") for rule in rules]
        gated = defaultdict(list)
        for number, rule in enumerate(rules):
            for keyword in rule.keywords:
                gated[f" {keyword}"].append(number)
        self._keywords = ahocorasick.Automaton()
        for keyword, numbers in gated.items():
            self._keywords.add_word(keyword, tuple(numbers))
        self._keywords.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """The number of words in UTF-8 text, and its detections."""
        words = text.translate(ALPHANUMERIC).split()
        spaced = b" ".join([b"", *words, b""]).decode(errors="replace")
        gates = (
            {numbers for _, numbers in self._keywords.iter(spaced)}
            if self._rules
            else set()
        )
        matches = sorted(
            (match.start(), match[0].count(" "), number)
            for number in set().union(*gates)
            for match in self._patterns[number].finditer(spaced)
        )
        spans, word, counted_to = [], 0, 0
        for start, length, number in matches:
            word = word + spaced.count(" ", counted_to, start)
            counted_to = start
            spans.append(
                _Span(
                    word, word + length, self._rules[number].evidence.priority, number
                )
            )
        losers = _suppressed(spans)
        return len(words), [self._detection(span, span in losers) for span in spans]

    def _detection(self, span: "_Span", suppressed: bool) -> Detection:
        label, evidence, *_ = self._rules[span.rule]
        name = evidence.name.lower()
        confidence = evidence.confidence
        return Detection(
            span.rule, label, name, confidence, span.start, span.end, suppressed
        )


class _Span(NamedTuple):
    start: int
    end: int
    priority: int
    rule: int

    @property
    def rank(self) -> tuple[int, int, int]:
        return self.priority, self.end - self.start, -self.rule

    def beats(self, other: "_Span") -> bool:
        """At equal priority a span must contain the other; at a higher one, half is enough."""
        covered = min(self.end, other.end) - max(self.start, other.start)
        needed = 1 if self.priority == other.priority else 1 / 2
        return self.rank > other.rank and covered >= needed * (other.end - other.start)


def _suppressed(spans: list[_Span]) -> set[_Span]:
    """The spans, given in text order, that lose to one that is not suppressed itself."""
    rivals, open_spans = defaultdict(list), []
    for span in spans:
        open_spans = [other for other in open_spans if other.end > span.start]
        for other in open_spans:
            rivals[span].append(other)
            rivals[other].append(span)
        open_spans.append(span)
    losers: set[_Span] = set()
    for span in sorted(rivals, key=lambda span: span.rank, reverse=True):
        if any(other not in losers and other.beats(span) for other in rivals[span]):
            losers.add(span)
    return losers
