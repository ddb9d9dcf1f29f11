"""Tests for the license scanner. License notices are synthetic or shortened for testing."""

import re
from itertools import product

import pytest

from climalert.llm.filters.license_rules import RULES
from climalert.llm.filters.licenses import LicenseScanner, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support.comparing import collect_sorted_rows

SCANNER = LicenseScanner(RULES)


def generate_matching_texts(nodes) -> list[str]:
    """Generate texts that match a parsed regex.

    Covers every branch, with the minimum and maximum repeat counts (the latter capped at two).
    """

    def expand_node(opcode, value) -> list[str]:
        match opcode.name:
            case "LITERAL":
                return [chr(value)]
            case "RANGE":
                return [chr(value[0])]
            case "IN":
                return expand_node(*value[0])
            case "BRANCH":
                return [
                    text
                    for branch in value[1]
                    for text in generate_matching_texts(branch)
                ]
            case "MAX_REPEAT" | "MIN_REPEAT":
                counts = {value[0], min(value[1], 2)}
                return list(
                    {
                        text * count
                        for count in counts
                        for text in generate_matching_texts(value[2])
                    }
                )
        return ["7"]

    return [
        "".join(parts) for parts in product(*(expand_node(*node) for node in nodes))
    ]


def test_keyword_prefilter_has_no_false_negatives():
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 250
    for rule_index, rule in enumerate(RULES):
        for text in generate_matching_texts(re._parser.parse(rule.pattern)):
            _, detections = SCANNER.scan(text.encode())
            assert rule_index in [detection.rule for detection in detections], (
                rule,
                text,
            )


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Released under the MIT\n * License.", {"mit"}),
        ("// SPDX-License-Identifier: MIT-0", {"mit-0"}),
        ("the GNU Lesser General Public License, version 2.1", {"lgpl"}),
        ("GNU Affero General Public License v3 or the GPLv2", {"agpl", "gpl"}),
        ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0", {"cc-by-nc-sa"}),
        ("https://creativecommons.org/licenses/by-nc/4.0/", {"cc-by-nc"}),
        ("© 2020 Example. Tous droits réservés.", {"copyright", "all-rights-reserved"}),
        ("It is not licensed under the GNU General Public License.", set()),
        ("The Apache License 2.0 is GPL-compatible.", {"apache"}),
        (
            "Please submit license plates; mit licenses; the general public licensed it.",
            set(),
        ),
    ],
)
def test_most_specific_rule_takes_precedence(text, labels):
    _, detections = SCANNER.scan(text.encode())
    assert {detection.label for detection in detections if not detection.suppressed} - {
        None
    } == labels


def test_suppressed_detection_is_reported_with_its_span():
    n_words, detections = SCANNER.scan("ü-ü: Lesser General Public License".encode())
    actual = [
        (
            detection.label,
            detection.first_word,
            detection.end_word,
            detection.suppressed,
        )
        for detection in detections
    ]
    assert (n_words, actual) == (6, [("lgpl", 2, 6, False), ("gpl", 3, 6, True)])


def test_scan_handles_edge_cases_long_texts_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(0, 100_000)} MIT license",
        "mit license " * 5000,
    ]
    scanned_df = scan_licenses(
        create_df_with_conflicting_columns(spark, [*enumerate(texts), (0, None)])
    )
    actual = collect_sorted_rows(
        scanned_df, "doc_id", "n_words", "licenses", "license_score", "score"
    )
    word_pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    expected = [
        (
            doc_id,
            len(word_pattern.findall(text or "")),
            *((["mit"], 0.8) if has_license else ([], 0.0)),
        )
        for doc_id, text in enumerate(texts)
        for has_license in [doc_id >= len(EDGE_CASE_TEXTS)]
    ]
    assert actual == [(*row, "extra") for row in [expected[0], *expected]]
    assert scan_licenses(create_df_with_conflicting_columns(spark, [])).collect() == []
