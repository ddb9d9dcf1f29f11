"""Test reports against a Python reference when window length is not a multiple of the slide."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from climalert.analytics import alert_history, robust_averages, rule_coverage
from climalert.operators.rules import RuleSet
from climalert.schemas import RAW_RULE_SCHEMA
from climalert.settings import Windows
from tests.support.building import at, create_df, create_reading_log_df
from tests.support.comparing import collect_sorted_rows

WINDOWS = Windows(length_seconds=100, slide_seconds=40)
WINDOW_STARTS = range(-200, 6000, WINDOWS.slide_seconds)


@pytest.fixture(scope="module")
def readings() -> list[tuple[int, int]]:
    rng = random.Random(9)
    return sorted(
        (10 * rng.randrange(500), rng.choice([30, 41, 45])) for _ in range(90)
    )


@pytest.fixture(scope="module")
def log(spark, readings):
    rows_with_nulls = [(None, None, 99, None), (2, 0, None, None)]
    return create_reading_log_df(
        spark,
        [(1, second, value, None) for second, value in readings] + rows_with_nulls,
    )


@pytest.fixture(scope="module")
def windows(readings) -> dict[int, list[int]]:
    values_by_window = defaultdict(list)
    for second, value in readings:
        for start in get_containing_window_starts(second):
            values_by_window[start].append(value)
    return values_by_window


def get_containing_window_starts(second: int) -> list[int]:
    return [
        start
        for start in WINDOW_STARTS
        if start <= second < start + WINDOWS.length_seconds
    ]


def test_sigma_clipping_raw_stats_include_all_window_values(log, windows):
    result_df = robust_averages.compute_sigma_clipped_averages(log, WINDOWS)
    expected = [
        (at(start), len(values), sum(values) / len(values))
        for start, values in windows.items()
    ]
    assert collect_sorted_rows(
        result_df, "window_start", "readings", "raw_avg"
    ) == sorted(expected)


def test_breach_is_masked_when_no_containing_window_alerts(
    spark, log, readings, windows
):
    rules = RuleSet.of(
        create_df(spark, [("1", None, None, "40", "300", "hot", None)], RAW_RULE_SCHEMA)
    )
    alert_window_starts = {
        start for start, values in windows.items() if sum(values) > 40 * len(values)
    }
    expected = [
        (at(second), value)
        for second, value in readings
        if value > 40
        and alert_window_starts.isdisjoint(get_containing_window_starts(second))
    ]
    result_df = alert_history.find_masked_breaches(log, rules, windows=WINDOWS)
    assert (
        expected
        and collect_sorted_rows(result_df, "reading_time", "measured") == expected
    )


def test_outage_counts_only_fully_contained_windows(log, readings, windows):
    nonempty_starts = {*windows, *get_containing_window_starts(0)}
    total_windows = sum(
        min(nonempty_starts) <= start <= max(nonempty_starts) for start in WINDOW_STARTS
    )
    expected = [("humidity", None, None, total_windows, len(nonempty_starts))]
    for (gap_start, _), (gap_end, _) in pairwise(readings):
        if gap_window_count := sum(
            gap_start < start <= gap_end - WINDOWS.length_seconds
            for start in WINDOW_STARTS
        ):
            expected.append(
                ("temperature", at(gap_start), at(gap_end), gap_window_count, 0)
            )
    assert (
        len(expected) > 1
        and collect_sorted_rows(rule_coverage.find_outages(log, WINDOWS)) == expected
    )
