"""Check skew-resistant helpers against pure Python. Tiny blocks put most rows near a boundary."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby
from math import ceil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from climalert.analytics import breaches, timelines
from climalert.analytics.co_alerting import find_co_alerting_groups
from climalert.analytics.event_effects import summarize_climate_around_events
from climalert.operators import cooldown
from climalert.scaling import sequences
from climalert.scaling.components import connected_components
from climalert.scaling.lookups import Lookup
from climalert.scaling.ranks import percentile_rank, upper_median_rank, values_at_ranks
from climalert.scaling.sequences import (
    collapse_consecutive_runs,
    assign_overlapping_blocks,
    with_running_max,
    with_following_min,
    with_preceding_sum,
)
from tests.support.building import at, create_df, create_reading_log_df
from tests.support.comparing import sort_rows, collect_sorted_rows

SERIES_SCHEMA = "key int, place bigint, value int"
BUILDING_ALERT_SCHEMA = "topic string, building_id bigint, msg_time timestamp_ntz"


def make_random_series(values) -> list[tuple]:
    rng = random.Random(3)
    return [
        (rng.randrange(3), rng.randrange(-150, 150), rng.choice(values))
        for _ in range(500)
    ]


def find_roots_reference(edges) -> dict:
    roots = {node: node for edge in edges for node in edge}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_shuffle_and_broadcast_lookups_match_plain_join(spark, how):
    df = create_df(spark, [*make_random_series([1, 2]), (None, 0, 0)], SERIES_SCHEMA)
    lookup_df = create_df(
        spark, [(0, "a"), (0, "b"), (1, "c"), (None, "d")], "key int, name string"
    )
    expected = collect_sorted_rows(df.join(lookup_df, "key", how))
    for use_broadcast in (True, False):
        assert (
            collect_sorted_rows(
                Lookup(lookup_df, use_broadcast).join_to(df, ["key"], how)
            )
            == expected
        )


def test_overlapping_blocks_cover_exact_look_back_and_look_ahead(spark):
    blocks_df = assign_overlapping_blocks(
        spark.range(-25, 25), "id", 10, look_back=12, look_ahead=3
    )
    expected = [
        (position, start, start <= position < start + 10)
        for position in range(-25, 25)
        for start in range(-50, 50, 10)
        if start - 12 <= position < start + 13
    ]
    assert collect_sorted_rows(blocks_df) == expected


def test_block_aggregation_merges_same_position_across_partitions(spark):
    series = make_random_series([1, 2, 3])
    totals = Counter()
    for key, position, value in series:
        totals[key, position] += value
    expected = [
        (key, start, position, start <= position, total)
        for (key, position), total in totals.items()
        for start in range(-150, 170, 10)
        if start - 12 <= position < start + 10
    ]
    df = create_df(spark, series, SERIES_SCHEMA).repartition(5)
    aggregations = {"total": F.sum("value")}
    blocks_df = sequences.aggregate_into_blocks(
        df, ["key"], "place", 10, aggregations, F.sum, look_back=12
    )
    assert collect_sorted_rows(blocks_df) == sort_rows(expected)


def test_partial_aggregate_spreads_hot_key_across_tasks(spark):
    skewed_df = spark.range(0, 16_000, numPartitions=16).select(
        (col("id") % 1).alias("key")
    )
    partial_df = sequences.partial_aggregate(
        skewed_df, ["key"], {"copies": F.count("*")}, tasks=8
    )
    rows_per_task = [
        count
        for _, count in partial_df.groupBy(spark_partition_id()).sum("copies").collect()
    ]
    assert sum(rows_per_task) == 16_000
    assert max(rows_per_task) < 8_000


def around_a_door_event(log):
    schema = "sensor_id bigint, event_time timestamp_ntz, event_value string"
    return summarize_climate_around_events(
        create_df(log.sparkSession, [(1, at(0), "door")], schema), log
    )


@pytest.mark.parametrize(
    "report",
    [
        timelines.trailing_averages,
        timelines.jumps,
        timelines.resample,
        breaches.time_in_breach,
        around_a_door_event,
    ],
)
def test_log_scan_has_no_map_side_aggregation(spark, tmp_path, capsys, report):
    create_reading_log_df(spark, [(1, 0, 35, 50)]).write.parquet(str(tmp_path / "log"))
    report(spark.read.parquet(str(tmp_path / "log"))).explain()
    plan = capsys.readouterr().out
    above_scan, _ = re.split(r"FileScan parquet \[sensor_id#\w+,reading_time", plan)
    assert "Aggregate" not in above_scan.rpartition("Exchange")[2]


def test_trailing_averages_keep_partition_size_bounded_as_log_grows(spark, monkeypatch):
    monkeypatch.setattr(sequences, "ROWS_PER_TASK", 500, raising=False)
    for num_sensors in (1_000, 4_000):
        log_df = create_reading_log_df(
            spark, [(n // 5, n % 5, 35, 50) for n in range(5 * num_sensors)]
        )
        result_df = timelines.trailing_averages(log_df).select(
            spark_partition_id(), "t_avg"
        )
        rows_per_task = Counter(partition_id for partition_id, _ in result_df.collect())
        assert rows_per_task.total() == 5 * num_sensors
        assert max(rows_per_task.values()) < 1_000


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_running_max_and_following_min(spark, size):
    series = make_random_series([None, *range(1000)])
    value_col = col("value")
    window_args = (["key"], "place", size)
    df = with_running_max(
        create_df(spark, series, SERIES_SCHEMA), "before", value_col, *window_args
    )
    df = with_running_max(df, "so_far", value_col, *window_args, inclusive=True)
    df = with_following_min(df, "to_come", value_col, *window_args)

    def get_frame_values(key, in_frame):
        return [v for k, p, v in series if k == key and in_frame(p) and v is not None]

    expected = [
        (
            key,
            position,
            value,
            max(get_frame_values(key, position.__gt__), default=None),
            max(get_frame_values(key, position.__ge__), default=None),
            min(get_frame_values(key, position.__lt__), default=None),
        )
        for key, position, value in series
    ]
    actual = collect_sorted_rows(
        df, "key", "place", "value", "before", "so_far", "to_come"
    )
    assert actual == sort_rows(expected)


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_running_totals(spark, size):
    series = make_random_series([None, *range(-9, 9)])
    df = create_df(spark, series, SERIES_SCHEMA)
    df = with_preceding_sum(df, "total", col("value"), ["key"], "place", size)
    expected = [
        (key, position, sum(v or 0 for k, p, v in series if k == key and p < position))
        for key, position, _ in series
    ]
    assert collect_sorted_rows(df, "key", "place", "total") == sorted(expected)


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_consecutive_runs(spark, size):
    series = sorted(set(make_random_series([0] * 6 + [1])))
    runs = []
    for key, position, value in series:
        if runs and runs[-1][:2] == [key, value] and position - runs[-1][3] <= 5:
            runs[-1][3:] = position, runs[-1][4] + 1
        else:
            runs.append([key, value, position, position, 1])
    df = create_df(spark, series, SERIES_SCHEMA)
    result_df = collapse_consecutive_runs(
        df, ["key"], "place", size, max_gap=5, same=["value"], min_length=3
    )
    assert collect_sorted_rows(result_df) == sorted(
        tuple(run) for run in runs if run[4] >= 3
    )


@pytest.mark.parametrize("cell_width", [0.5, 7, 10**6])
def test_values_at_ranks(spark, cell_width):
    series = [
        *make_random_series([None, *range(-40, 40), *[5] * 30]),
        (8, 1, 3),
        (9, 1, None),
    ]
    ranks = {
        "p50": percentile_rank(50),
        "p95": percentile_rank(95),
        "upper": upper_median_rank,
    }
    expected = []
    for key, group in groupby(sort_rows(series), key=lambda row: row[0]):
        rows = list(group)
        values = sorted(row[2] for row in rows if row[2] is not None)
        target_ranks = (
            ceil(len(values) / 2),
            ceil(len(values) * 19 / 20),
            len(values) // 2 + 1,
        )
        quantiles = [values[rank - 1] if values else None for rank in target_ranks]
        expected.append((key, len(values), sum(row[1] for row in rows), *quantiles))
    df = create_df(spark, series, SERIES_SCHEMA)
    result_df = values_at_ranks(df, ["key"], "value", cell_width, ranks, ["place"])
    assert collect_sorted_rows(result_df, "key", "size", "place", *ranks) == expected


def test_connected_components_of_long_chains_and_random_edges(spark):
    rng = random.Random(4)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edges = [(node, node + 1) for node in range(-150, 150)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    result_df = connected_components(
        create_df(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    roots = find_roots_reference(edges)
    assert collect_sorted_rows(result_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize("always_listed", [0, 10**9], ids=["mixed", "triples"])
def test_co_alerting_groups_match_pairwise_reference(spark, always_listed):
    rng = random.Random(5)
    counts = [1, 3, 4, 5, 14]
    minutes = {
        sensor: {
            sensor % 3 * 100 + m for m in rng.sample(range(60), rng.choice(counts))
        }
        for sensor in range(75)
    }
    log_df = create_reading_log_df(
        spark, [(s, 120 * minute, 41, 50) for s in minutes for minute in minutes[s]]
    )
    edges = [
        (a, b) for a, b in combinations(minutes, 2) if len(minutes[a] & minutes[b]) >= 3
    ]
    roots = {sensor: sensor for sensor in minutes} | find_roots_reference(edges)
    group_sizes = Counter(roots.values())
    expected = [
        (s, root, group_sizes[root], len(minutes[s])) for s, root in roots.items()
    ]
    assert collect_sorted_rows(
        find_co_alerting_groups(log_df, always_listed=always_listed)
    ) == sorted(expected)


@pytest.mark.parametrize(
    "steps_per_task", [10**6, 1000, 100, 5], ids="levels-{}".format
)
def test_cooldown_matches_sequential_reference(spark, steps_per_task):
    rng = random.Random(6)
    alert_times = {
        1: [rng.randrange(30_000_000) / 1000 for _ in range(12_000)],
        2: [2.5 * n for n in range(4000)] * 2,
        3: [rng.randrange(300) * 160 + rng.randrange(-12, 12) for _ in range(1500)],
        4: [7.0],
    }
    alerts_per_notification = defaultdict(int)
    for building, seconds in alert_times.items():
        last_notified_at = None
        for timestamp in sorted(map(at, seconds)):
            if (
                last_notified_at is None
                or (timestamp - last_notified_at).total_seconds() >= 10
            ):
                last_notified_at = timestamp
            alerts_per_notification["t", building, last_notified_at] += 1
    alerts_df = create_df(
        spark,
        [("t", b, at(t)) for b in alert_times for t in alert_times[b]],
        BUILDING_ALERT_SCHEMA,
    )
    counts_df = cooldown.count_alerts(
        alerts_df, create_df(spark, [], cooldown.NOTIFICATION_SCHEMA)
    )
    result_df = cooldown.apply_cooldown(
        counts_df, wait_seconds=10, steps_per_task=steps_per_task
    )
    assert collect_sorted_rows(result_df) == sorted(
        (*key, count - 1) for key, count in alerts_per_notification.items()
    )


def test_alert_older_than_active_cooldown_counts_as_suppressed(spark):
    active_cooldowns_df = create_df(
        spark, [("t", 1, at(1000), 2)], cooldown.NOTIFICATION_SCHEMA
    )
    alerts_df = create_df(
        spark,
        [("t", 1, at(second)) for second in (5, 1299, 1300)],
        BUILDING_ALERT_SCHEMA,
    )
    result_df = cooldown.apply_cooldown(
        cooldown.count_alerts(alerts_df, active_cooldowns_df), wait_seconds=300
    )
    assert collect_sorted_rows(result_df) == [
        ("t", 1, at(1000), 4),
        ("t", 1, at(1300), 0),
    ]
