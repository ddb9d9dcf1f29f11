"""Tests for loading rule files and matching averages against rules."""

import random

import pytest

from climalert.operators.rules import RuleSet, unpivot_averages, parse_rules
from climalert.schemas import RAW_RULE_SCHEMA
from climalert.sources.rule_file import RuleFileError, read_rule_file, write_rule_file
from tests.support.building import RULES_CSV, create_df
from tests.support.comparing import sort_rows, collect_sorted_rows

AVERAGES_SCHEMA = "t_avg double, h_avg double"


def load(spark, tmp_path, content: str):
    path = tmp_path / "rules.csv"
    path.write_bytes(content.encode())
    return read_rule_file(spark, str(path))


def test_rule_bounds_are_exclusive(spark, tmp_path):
    rule_set = RuleSet.of(load(spark, tmp_path, RULES_CSV))
    non_matching = [
        (30.0, 40.0),
        (40.0, 60.0),
        (35.0, 0.0),
        (35.0, 100.0),
        (None, 50.0),
        (-999.0, -999.0),
    ]
    averages_df = create_df(
        spark, [*non_matching, (29.9, 39.9), (40.1, 60.1)], AVERAGES_SCHEMA
    )
    expected = [(29.9, "cold"), (29.9, "dry"), (40.1, "hot"), (40.1, "wet")]
    assert (
        collect_sorted_rows(rule_set.alerts(averages_df), "t_avg", "code") == expected
    )


def test_rule_matching_both_metrics_emits_two_alerts(spark):
    rule_set = RuleSet.of(
        create_df(
            spark, [("5", "0", "100", "0", "100", "105", "both")], RAW_RULE_SCHEMA
        )
    )
    alerts_df = rule_set.alerts(create_df(spark, [(35.5, 57.5)], AVERAGES_SCHEMA))
    assert collect_sorted_rows(alerts_df, "code", "metric") == [
        ("105", "humidity"),
        ("105", "temperature"),
    ]


@pytest.mark.parametrize("small", [True, False], ids=["broadcast", "shuffled"])
def test_rule_matching_agrees_with_brute_force(spark, small):
    rng = random.Random(1)
    edge_values = [
        -1e9,
        -128.5,
        -128.0,
        -8.0,
        -0.5,
        0.0,
        7.9,
        8.0,
        16.0,
        40.0,
        255.9,
        256.0,
        300.0,
        1e12,
    ]
    rules = [
        (rule_id, *rng.choices(edge_values, k=4), rng.choice(["a", "b", "c", None]))
        for rule_id in range(25)
    ]
    averages = sorted(
        {(rng.choice(edge_values), rng.choice(edge_values) + 0.25) for _ in range(60)}
    )
    raw_rules = [(*map(str, rule[:5]), rule[5], "text") for rule in rules]
    rule_set = RuleSet(create_df(spark, raw_rules, RAW_RULE_SCHEMA), small)
    averages_df = create_df(spark, averages, AVERAGES_SCHEMA)

    evaluations = [
        (t, h, str(rule_id), code, t_min < t < t_max, h_min < h < h_max)
        for t, h in averages
        for rule_id, h_min, h_max, t_min, t_max, code in rules
    ]
    expected_alerts = [(*row[:4], "temperature") for row in evaluations if row[4]]
    expected_alerts += [(*row[:4], "humidity") for row in evaluations if row[5]]
    expected_codes = {
        (t, h, code, metric) for t, h, _, code, metric in expected_alerts if code
    }

    assert collect_sorted_rows(rule_set.explain(averages_df)) == sort_rows(evaluations)
    result_df = rule_set.alerts(averages_df)
    assert collect_sorted_rows(
        result_df, "t_avg", "h_avg", "rule_id", "code", "metric"
    ) == sort_rows(expected_alerts)
    result_df = rule_set.matching_codes(unpivot_averages(averages_df))
    assert collect_sorted_rows(
        result_df, "t_avg", "h_avg", "code", "metric"
    ) == sort_rows(expected_codes)


def test_only_rule_sets_within_size_limit_are_broadcast(spark):
    rule = ("1", "0", "40", "-999", "-999", "dry", "Dry air")
    assert RuleSet.of(create_df(spark, [rule] * 100, RAW_RULE_SCHEMA)).small
    assert not RuleSet.of(create_df(spark, [rule] * 10_000, RAW_RULE_SCHEMA)).small
    assert not RuleSet.of(
        create_df(spark, [(*rule[:6], "x" * 10**6)], RAW_RULE_SCHEMA)
    ).small


def test_loads_csv_exported_from_spreadsheet(spark, tmp_path):
    header = "\ufeffcode,note,message,id,temperature_min,temperature_max,humidity_min,humidity_max"
    raw_rules_df = load(
        spark, tmp_path, f'{header}\r\n007,mine,"Hot, ""very""", 4 ,40,n/a,,1e2\r\n'
    )
    assert collect_sorted_rows(parse_rules(raw_rules_df)) == [
        (4, None, 100.0, 40.0, None, "007", 'Hot, "very"')
    ]


@pytest.mark.parametrize(
    "content", ["", RULES_CSV.replace("humidity_max", "humidity_top")]
)
def test_rejects_header_with_missing_columns(spark, tmp_path, content):
    with pytest.raises(RuleFileError, match="humidity_max"):
        load(spark, tmp_path, content)


def test_missing_file_error_includes_filename(spark, tmp_path):
    with pytest.raises(RuleFileError, match="absent.csv"):
        read_rule_file(spark, str(tmp_path / "absent.csv"))


def test_rule_file_round_trip_preserves_values(spark, tmp_path):
    texts = [
        "a\nb",
        "a\r\nb",
        "a\rb",
        '"',
        '""',
        'x\\"y',
        "\\",
        " pad ",
        "#",
        ",",
        "null",
        "寒 🌡",
    ]
    raw_rules = [
        (text, *[None] * 4, text, text) for text in [*texts, "long " * 20_000, None]
    ]
    write_rule_file(
        create_df(spark, raw_rules, RAW_RULE_SCHEMA), str(tmp_path / "rules")
    )
    assert collect_sorted_rows(
        read_rule_file(spark, str(tmp_path / "rules"))
    ) == sort_rows(raw_rules)
