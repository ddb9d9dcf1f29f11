"""A job's final result is independent of batch boundaries and crashes.

Each job receives its topic in several batches, is restarted for each, and has to replay a batch
that it had already written. The result must match the reference SQL query over the full topic.
"""

import random
from dataclasses import replace

import pytest

from climalert.plans import stream_jobs_sql as sql
from climalert.schemas import RAW_RULE_SCHEMA
from climalert.sources.rule_file import write_rule_file
from climalert.streaming import alert_topic, feed, reading_alerts, sensors
from tests.support.building import create_df
from tests.support.comparing import assert_tables_equal, collect_sorted_rows, run_sql
from tests.support.snapshots import generate_edge_case_tables, write_snapshot

TABLES = generate_edge_case_tables(seed=1)
NUM_BATCHES = 4


@pytest.fixture(scope="module")
def expected(tmp_path_factory):
    data_dir = write_snapshot(tmp_path_factory.mktemp("whole"), TABLES)
    return lambda query: run_sql(query, data_dir)


def shuffled(table: str) -> list[tuple]:
    return random.Random(2).sample(TABLES[table], len(TABLES[table]))


def as_sent(table: str) -> list[tuple]:
    return sorted(TABLES[table], key=lambda record: (record[5], record[3], record[4]))


def run_in_batches(site, job, stream_name: str, records: list[tuple]) -> None:
    batch_size = len(records) // NUM_BATCHES + 1
    for batch_index in range(NUM_BATCHES):
        site.deliver_unchanged(
            records[batch_index * batch_size : (batch_index + 1) * batch_size]
        )
        site.run(job)
        if batch_index % 2 == 0:
            site.forget_last_commit(stream_name)


def assert_matches_sql_result(actual_df, table) -> None:
    assert table.num_rows > 0
    assert_tables_equal(actual_df.select(*table.column_names).toArrow(), table)


@pytest.fixture
def check(site, expected):
    def assert_job_output_matches_query(
        job, table, records: list[tuple], query: str
    ) -> None:
        run_in_batches(site, job, table.name, records)
        assert_matches_sql_result(site.stored(table), expected(query))

    return assert_job_output_matches_query


def test_retries_are_deduplicated_across_restarts(check):
    records = shuffled("sensor_messages")
    check(feed.drop_retries, feed.UNIQUE_READINGS, records, sql.DEDUPLICATED_READINGS)


def test_older_reading_never_overwrites_newer_reading(check):
    records = shuffled("sensor_messages")
    check(
        sensors.keep_latest_readings,
        sensors.LATEST_READINGS,
        records,
        sql.LATEST_READINGS,
    )


def test_late_readings_are_merged_into_reporting_runs(site, expected):
    stream_name = sensors.PARTIAL_RUNS.name
    run_in_batches(
        site, sensors.summarise_runs, stream_name, shuffled("sensor_messages")
    )
    assert_matches_sql_result(
        site.run(sensors.reporting_runs), expected(sql.REPORTING_RUNS)
    )


def test_incident_state_persists_across_restarts(check):
    job = reading_alerts.track_incidents
    table = reading_alerts.TRANSITIONS
    check(job, table, as_sent("sensor_messages"), sql.INCIDENT_TRANSITIONS)


def test_active_cooldowns_persist_across_restarts(check):
    job = reading_alerts.throttle_alerts
    table = reading_alerts.NOTIFICATIONS
    check(job, table, as_sent("reading_alert_messages"), sql.COOLDOWN_NOTIFICATIONS)


@pytest.mark.parametrize("order", [as_sent, shuffled])
def test_heat_and_humidity_alerts_are_joined_across_batches(check, order):
    job = reading_alerts.pair_heat_with_humidity
    table = reading_alerts.HEAT_WITH_HUMIDITY
    check(job, table, order("reading_alert_messages"), sql.HEAT_WITH_HUMIDITY)


def test_compaction_counts_each_duplicate_once(check):
    job = alert_topic.compact_alerts
    table = alert_topic.LATEST_ALERTS
    check(job, table, shuffled("window_alert_messages"), sql.LATEST_ALERT_VERSIONS)


def test_sensor_window_alerts_reflect_only_final_averages(site, expected):
    site.settings = replace(site.settings, rule_file=str(site.folder / "awkward_rules"))
    write_rule_file(
        create_df(site.spark, TABLES["alert_rules"], RAW_RULE_SCHEMA),
        site.settings.rule_file,
    )
    stream_name = sensors.SENSOR_WINDOWS.name
    run_in_batches(
        site, sensors.match_sensor_windows, stream_name, shuffled("sensor_messages")
    )
    assert_matches_sql_result(
        site.run(sensors.sensor_alerts), expected(sql.SENSOR_WINDOW_ALERTS)
    )


def test_last_contacts_persist_across_restarts(site, expected):
    run_in_batches(
        site, sensors.track_contacts, sensors.CONTACTS.name, shuffled("sensor_messages")
    )
    assert_matches_sql_result(
        site.run(sensors.silent_sensors), expected(sql.SILENT_SENSORS)
    )


def test_window_averages_match_full_topic_query(site, expected):
    table = feed.WINDOW_AVERAGES
    run_in_batches(
        site, feed.keep_window_averages, table.name, shuffled("sensor_messages")
    )
    sql_result = expected(sql.WINDOW_AVERAGES_WITH_DELIVERIES)
    assert_matches_sql_result(
        site.stored(table), sql_result.drop(["first_delivery", "last_delivery"])
    )


def test_delay_counts_match_full_topic_query(site, expected):
    run_in_batches(
        site, feed.track_delays, feed.DELIVERY_DELAYS.name, shuffled("sensor_messages")
    )
    exact_columns = "hour_start, len(delays) AS readings, list_max(delays) AS max_delay"
    query = f"SELECT {exact_columns} FROM ({sql.SORTED_DELAYS_BY_HOUR})"
    assert_matches_sql_result(site.stored(feed.DELIVERY_DELAYS), expected(query))


def test_every_parseable_record_is_normalised_once(site, expected):
    run_in_batches(
        site, feed.normalise_feed, "normalised_feed", shuffled("sensor_messages")
    )
    published_df = site.published("normalised_feed")
    decoded_df = published_df.withColumn(
        "msg_value", published_df.msg_value.cast("string")
    )
    assert_matches_sql_result(decoded_df, expected(sql.NORMALISED_MESSAGES))


def test_every_record_is_archived_or_quarantined_exactly_once(site):
    records = shuffled("sensor_messages")
    run_in_batches(site, feed.archive_readings, feed.ARCHIVE.name, records)
    stored_offsets = [
        partition_offset
        for table in (feed.ARCHIVE, feed.ARCHIVE_QUARANTINE)
        for partition_offset in collect_sorted_rows(
            site.stored(table), "msg_partition", "msg_offset"
        )
    ]
    assert sorted(stored_offsets) == sorted(record[3:5] for record in records)


def test_reading_alerts_are_published_exactly_once(site, expected):
    run_in_batches(
        site, reading_alerts.route_alerts, "reading_alerts", shuffled("sensor_messages")
    )
    published_df = site.published("temperature_alerts", "humidity_alerts")
    expected_routes = expected(sql.ROUTED_READING_ALERTS).select(
        ["msg_partition", "msg_offset", "topic"]
    )
    assert_matches_sql_result(published_df, expected_routes)
    assert set(collect_sorted_rows(published_df, "msg_key")) == {(None,)}


def test_alert_reader_publishes_or_quarantines_every_record_once(
    site, expected, caplog
):
    run_in_batches(
        site, alert_topic.read_alerts, "alert_reader", shuffled("window_alert_messages")
    )
    texts_df = site.published("alert_texts").selectExpr(
        "*", "string(msg_value) AS alert_text"
    )
    malformed_df = site.stored(alert_topic.MALFORMED_ALERTS).withColumnRenamed(
        "reason", "problem"
    )
    for actual_df, column in ((texts_df, "alert_text"), (malformed_df, "problem")):
        non_null_source = f"({sql.ALERT_TEXTS}) WHERE {column} IS NOT NULL"
        query = f"SELECT msg_partition, msg_offset, {column} FROM {non_null_source}"
        assert_matches_sql_result(actual_df, expected(query))
    assert "unreadable alerts were set aside" in caplog.text
