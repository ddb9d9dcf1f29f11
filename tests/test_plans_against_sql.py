"""Check each plan against its reference SQL query on sample and edge-case data."""

import pytest

from climalert.operators import rules
from climalert.plans import (
    batch_jobs,
    batch_jobs_sql,
    messages,
    messages_sql,
    sensors,
    sensors_sql,
    stream_jobs,
    stream_jobs_sql,
    window_jobs,
    window_jobs_sql,
    window_rules,
    window_rules_sql,
)
from climalert.scaling import lookups
from tests.support.comparing import assert_tables_equal, run_sql

FULL_RESULT_CASES = {
    window_jobs.window_alert_job_restart: window_jobs_sql.ALL_ALERTS_BY_RUN,
    window_jobs.window_alert_append_job: window_jobs_sql.CLOSED_WINDOW_ALERTS,
    window_jobs.append_alerts_late_restart: window_jobs_sql.CLOSED_WINDOW_ALERTS_BY_RUN,
    window_jobs.clock_guarded_window_alerts: window_jobs_sql.CLOSED_ALERTS_WITHOUT_CLOCK_SKEW,
    window_jobs.reload_rules_on_restart: window_jobs_sql.CLOSED_WINDOW_ALERTS_ACROSS_RULE_CHANGE,
    window_jobs.window_alert_update_job: window_jobs_sql.TOUCHED_WINDOW_ALERTS,
    window_jobs.stream_hourly_alert_counts: window_jobs_sql.HOURLY_DIGEST,
    window_jobs.stream_route_all_alerts: window_jobs_sql.DESTINATION_COUNTS,
    window_jobs.readings_to_alerts_end_to_end: window_jobs_sql.LOGGED_WINDOW_ALERTS,
    stream_jobs.reading_alert_job: stream_jobs_sql.ROUTED_READING_ALERTS,
    stream_jobs.stream_alert_transitions: stream_jobs_sql.INCIDENT_TRANSITIONS,
    stream_jobs.stream_alert_cooldown: stream_jobs_sql.COOLDOWN_NOTIFICATIONS,
    stream_jobs.stream_heat_humidity_join: stream_jobs_sql.HEAT_WITH_HUMIDITY,
    stream_jobs.alert_reader_job: stream_jobs_sql.ALERT_TEXTS,
    stream_jobs.print_alerts_job: stream_jobs_sql.PRINTED_ALERTS,
    stream_jobs.compact_window_alerts: stream_jobs_sql.LATEST_ALERT_VERSIONS,
    stream_jobs.normalise_sensor_feed: stream_jobs_sql.NORMALISED_MESSAGES,
    stream_jobs.archive_readings: stream_jobs_sql.ARCHIVE_TOTALS,
    stream_jobs.stream_dedup_messages: stream_jobs_sql.DEDUPLICATED_READINGS,
    stream_jobs.upsert_window_averages: stream_jobs_sql.WINDOW_AVERAGES_WITH_DELIVERIES,
    stream_jobs.upsert_sensor_latest: stream_jobs_sql.LATEST_READINGS,
    stream_jobs.stream_sensor_window_alerts: stream_jobs_sql.SENSOR_WINDOW_ALERTS,
    stream_jobs.stream_sensor_runs: stream_jobs_sql.REPORTING_RUNS,
    stream_jobs.stream_finished_runs: stream_jobs_sql.FINISHED_RUNS,
    stream_jobs.stream_silent_sensors: stream_jobs_sql.SILENT_SENSORS,
    stream_jobs.ingest_event_files: stream_jobs_sql.VALID_EVENTS,
    stream_jobs.stream_event_window_counts: stream_jobs_sql.EVENT_WINDOW_COUNTS,
    batch_jobs.load_rules_job: batch_jobs_sql.TYPED_RULES,
    batch_jobs.quarantine_readings: batch_jobs_sql.QUARANTINED_RECORDS,
    batch_jobs.backfill_window_alerts: batch_jobs_sql.WINDOW_ALERT_HISTORY,
    batch_jobs.backfill_reading_alerts: batch_jobs_sql.READING_ALERT_HISTORY,
    batch_jobs.rollup_readings: batch_jobs_sql.ROLLUPS,
    batch_jobs.merge_reading_history: batch_jobs_sql.MERGED_HISTORY,
    batch_jobs.expire_reading_history: batch_jobs_sql.RETAINED_READINGS,
    batch_jobs.propose_rules_job: batch_jobs_sql.PROPOSED_RULES,
    messages.decode_readings: messages_sql.DECODED_READINGS,
    messages.parse_event_times: messages_sql.PARSED_TIMES,
    messages.decode_window_alerts: messages_sql.DECODED_WINDOW_ALERTS,
    messages.decode_reading_alerts: messages_sql.DECODED_READING_ALERTS,
    messages.audit_published_alerts: messages_sql.ALERT_VERDICTS,
    messages.alert_publication_delay: messages_sql.PUBLICATION_DELAYS,
    messages.topic_offset_audit: messages_sql.OFFSET_AUDIT,
    messages.payload_field_census: messages_sql.FIELD_PROFILE,
    messages.watermark_delay_tradeoff: messages_sql.LATENESS_BY_ALLOWANCE,
    messages.late_reading_causes: messages_sql.LATENESS_CAUSES,
    messages.intake_limit_backlog: messages_sql.INTAKE_BACKLOG,
    messages.sensor_feed_quality: messages_sql.FEED_QUALITY,
    messages.approx_heavy_sensors: messages_sql.HEAVY_SENSORS,
    messages.reconcile_delivery: messages_sql.DELIVERY_RECONCILIATION,
    window_rules.window_averages: window_rules_sql.WINDOW_AVERAGES,
    window_rules.window_alerts: window_rules_sql.WINDOW_ALERTS,
    window_rules.window_rule_grid: window_rules_sql.RULE_VERDICTS,
    window_rules.validate_rules: window_rules_sql.RANGE_STATUSES,
    window_rules.hourly_window_alerts: window_rules_sql.HOURLY_ALERTS,
    window_rules.alert_episodes: window_rules_sql.EPISODES,
    window_rules.rule_change_backtest: window_rules_sql.RULE_CHANGE_EFFECTS,
    window_rules.rule_usage: window_rules_sql.RULE_USAGE,
    window_rules.measure_outages: window_rules_sql.OUTAGES,
    window_rules.alert_contributors: window_rules_sql.CONTRIBUTORS,
    window_rules.masked_reading_alerts: window_rules_sql.MASKED_BREACHES,
    window_rules.late_alert_corrections: window_rules_sql.LATE_CORRECTIONS,
    window_rules.sensor_balanced_averages: window_rules_sql.BALANCED_AVERAGES,
    window_rules.clipped_window_averages: window_rules_sql.CLIPPED_AVERAGES,
    sensors.threshold_sweep: sensors_sql.LIMIT_SWEEP,
    sensors.top_alerting_sensors: sensors_sql.TOP_ALERTING,
    sensors.time_in_breach: sensors_sql.SECONDS_IN_BREACH,
    sensors.event_climate_effects: sensors_sql.CLIMATE_AROUND_EVENTS,
    sensors.stuck_sensors: sensors_sql.STUCK_STRETCHES,
    sensors.shared_sensor_ids: sensors_sql.SHARED_IDS,
    sensors.reading_jumps: sensors_sql.JUMPS,
    sensors.resample_readings: sensors_sql.GRID_VALUES,
    sensors.trailing_sensor_averages: sensors_sql.TRAILING_AVERAGES,
    sensors.reading_alert_context: sensors_sql.ALERT_CONTEXT,
    sensors.co_alerting_sensor_groups: sensors_sql.CO_ALERTING_GROUPS,
    sensors.calibrate_sensor_offsets: sensors_sql.SENSOR_OFFSETS,
    sensors.fit_sensor_drift: sensors_sql.SENSOR_DRIFT,
    sensors.score_reading_anomalies: sensors_sql.ANOMALY_SCORES,
}

# The listed columns hold random values, wall-clock times or model output; other tests cover them.
PARTIAL_RESULT_CASES = {
    window_jobs.window_alert_job: (
        window_jobs_sql.ALERTS_ON_LENIENT_TIMES,
        ["msg_key", "msg_value"],
    ),
    window_jobs.window_alert_console_job: (
        window_jobs_sql.ALERTS_ON_EXACT_TIMES,
        ["msg_key", "msg_value"],
    ),
    batch_jobs.publish_readings_job: (batch_jobs_sql.PUBLISHED_READINGS, ["msg_key"]),
    window_rules.encode_window_alerts: (window_rules_sql.KEYED_ALERTS, ["msg_value"]),
    sensors.cluster_sensor_profiles: (sensors_sql.SENSOR_PROFILES, ["cluster_id"]),
    sensors.forecast_window_averages: (sensors_sql.MINUTES_TO_FORECAST, ["forecast"]),
    sensors.predict_heat_alerts: (sensors_sql.HEAT_CASES, ["probability"]),
}

# Physical operators that compare all pairs of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture
def explained_writes(spark, monkeypatch):
    """Print the plan of every DataFrame a job writes; the result's plan only shows the read-back."""
    df_class = type(spark.range(1))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: df.explain() or get_writer(df))
    )


@pytest.mark.parametrize("plan", FULL_RESULT_CASES)
def test_plan_matches_reference_sql(spark, snapshot, plan, capsys, explained_writes):
    result_df = plan(spark, snapshot)
    assert_tables_equal(result_df.toArrow(), run_sql(FULL_RESULT_CASES[plan], snapshot))
    result_df.explain()
    explain_output = capsys.readouterr().out
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in explain_output
    ]


@pytest.mark.parametrize("plan", PARTIAL_RESULT_CASES)
def test_deterministic_columns_match_reference_sql(spark, snapshot, plan):
    query, excluded_columns = PARTIAL_RESULT_CASES[plan]
    actual = plan(spark, snapshot).toArrow().drop_columns(excluded_columns)
    assert_tables_equal(actual, run_sql(query, snapshot))


@pytest.mark.parametrize(
    "plan",
    [
        window_jobs.window_alert_update_job,
        window_jobs.stream_hourly_alert_counts,
        stream_jobs.stream_sensor_window_alerts,
        batch_jobs.expire_reading_history,
        messages.audit_published_alerts,
        window_rules.masked_reading_alerts,
        sensors.reading_alert_context,
        sensors.fit_sensor_drift,
        sensors.score_reading_anomalies,
    ],
)
def test_result_is_unchanged_with_broadcast_disabled(
    spark, snapshot, plan, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(rules, "BROADCAST_BYTES", -1)
    assert_tables_equal(
        plan(spark, snapshot).toArrow(), run_sql(FULL_RESULT_CASES[plan], snapshot)
    )


@pytest.mark.parametrize(
    "plan",
    [
        window_jobs.stream_route_all_alerts,
        stream_jobs.stream_alert_transitions,
        stream_jobs.stream_alert_cooldown,
        stream_jobs.archive_readings,
        stream_jobs.upsert_window_averages,
        batch_jobs.merge_reading_history,
    ],
)
def test_result_is_unchanged_with_caching_disabled(spark, snapshot, plan, monkeypatch):
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df: df)
    assert_tables_equal(
        plan(spark, snapshot).toArrow(), run_sql(FULL_RESULT_CASES[plan], snapshot)
    )
