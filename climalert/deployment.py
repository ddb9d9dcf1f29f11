"""Registry of the jobs a deployment can run and the tables they maintain."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from climalert.batch import (
    backfill,
    export,
    history,
    intake,
    proposals,
    publish,
    retention,
)
from climalert.settings import Settings
from climalert.streaming import (
    alert_topic,
    event_files,
    feed,
    printer,
    publication_log,
    reading_alerts,
    sensors,
    service,
    window_alerts,
)

JOBS: dict[str, Callable] = {
    "window-alerts": window_alerts.publish_all_windows,
    "closed-window-alerts": window_alerts.publish_closed_windows,
    "touched-window-alerts": window_alerts.publish_touched_windows,
    "watch-window-alerts": window_alerts.watch_on_console,
    "log-publications": publication_log.log_publications,
    "hourly-digest": window_alerts.digest_hours,
    "reading-alerts": reading_alerts.route_alerts,
    "incidents": reading_alerts.track_incidents,
    "cooldown": reading_alerts.throttle_alerts,
    "heat-with-humidity": reading_alerts.pair_heat_with_humidity,
    "service": service.serve_all_alerts,
    "chain": service.run_chain,
    "read-alerts": alert_topic.read_alerts,
    "print-alerts": printer.print_alerts,
    "compact-alerts": alert_topic.compact_alerts,
    "normalise-feed": feed.normalise_feed,
    "archive": feed.archive_readings,
    "drop-retries": feed.drop_retries,
    "window-averages": feed.keep_window_averages,
    "delays": feed.track_delays,
    "latest-readings": sensors.keep_latest_readings,
    "sensor-runs": sensors.summarise_runs,
    "finished-sensor-runs": sensors.store_finished_runs,
    "sensor-contacts": sensors.track_contacts,
    "sensor-window-alerts": sensors.match_sensor_windows,
    "ingest-events": event_files.ingest_events,
    "count-events": event_files.count_events,
    "publish-readings": publish.publish_readings,
    "preview-rules": intake.preview_rules,
    "propose-rules": proposals.propose_rules,
    "split-topic": intake.split_topic,
    "backfill-window-alerts": backfill.backfill_window_alerts,
    "backfill-reading-alerts": backfill.backfill_reading_alerts,
    "backfill-rollups": backfill.backfill_rollups,
    "merge-log": history.merge_log,
    "merge-topic": history.merge_topic,
    "store-log": retention.store_log,
    "expire-readings": retention.expire_readings,
    "take-snapshot": export.take_snapshot,
}

_STORED_TABLES = (
    window_alerts.HOURLY_DIGEST,
    reading_alerts.TRANSITIONS,
    reading_alerts.NOTIFICATIONS,
    reading_alerts.HEAT_WITH_HUMIDITY,
    service.QUARANTINE,
    alert_topic.MALFORMED_ALERTS,
    alert_topic.LATEST_ALERTS,
    alert_topic.INVALID_ALERTS,
    printer.PRINTER_QUARANTINE,
    feed.ARCHIVE,
    feed.ARCHIVE_QUARANTINE,
    feed.UNIQUE_READINGS,
    feed.WINDOW_AVERAGES,
    feed.DELIVERY_DELAYS,
    sensors.LATEST_READINGS,
    sensors.FINISHED_RUNS,
    sensors.CONTACTS,
    event_files.EVENTS,
    event_files.EVENTS_QUARANTINE,
    event_files.EVENT_COUNTS,
    intake.GOOD_READINGS,
    intake.QUARANTINED_RECORDS,
    backfill.WINDOW_ALERTS,
    backfill.READING_ALERTS,
    backfill.ROLLUPS,
    retention.RAW_HISTORY,
)

TABLES: dict[str, Callable[[SparkSession, Settings], DataFrame]] = {
    **{table.name: table.load for table in _STORED_TABLES},
    sensors.PARTIAL_RUNS.name: sensors.reporting_runs,
    sensors.SENSOR_WINDOWS.name: sensors.sensor_alerts,
    history.HISTORY.name: history.read_history,
    "publication_log": publication_log.read_publications,
    printer.TRANSCRIPT.name: printer.read_transcript,
    "retained_readings": retention.retained_readings,
    "silent_sensors": sensors.silent_sensors,
}
