"""Streaming jobs that generate, throttle and correlate single-reading alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from climalert.functions.times import SECOND, from_micros, epoch_hour
from climalert.operators import (
    coincidence,
    cooldown,
    incidents,
    reading_alerts,
    readings,
)
from climalert.operators.payloads import ARRIVAL_ORDER
from climalert.scaling.sequences import TIME_BLOCK_SIZE
from climalert.session import cached
from climalert.settings import Settings
from climalert.sources.endpoints import open_sink, open_source
from climalert.sources.tables import Batch, ChangelogTable, AppendOnlyTable
from climalert.streaming.inputs import read_sensor_stream, sensor_records
from climalert.streaming.runner import StreamOutput, RunReport, get_checkpoint_path, run
from climalert.streaming.state import KeyedStateStore

TRANSITIONS = AppendOnlyTable(
    "alert_transitions",
    "sensor_id bigint, event_time timestamp_ntz, transition string, temperature int",
)

NOTIFICATIONS = ChangelogTable(
    "notifications",
    cooldown.NOTIFICATION_SCHEMA,
    key=(*cooldown.COOLDOWN_KEYS, "notified_at"),
)

_SENT_ALERT_SCHEMA = (
    "msg_partition int, msg_offset bigint, building_id bigint, msg_time timestamp_ntz"
)

HEAT_WITH_HUMIDITY = ChangelogTable(
    "heat_with_humidity",
    f"{_SENT_ALERT_SCHEMA}, humidity_alerts bigint, first_humidity_time timestamp_ntz",
    key=("msg_partition", "msg_offset"),
)

_ALERTS_SEEN = AppendOnlyTable(
    "seen", f"{_SENT_ALERT_SCHEMA}, humid boolean, hour bigint", ("hour",)
)


def route_alerts(spark: SparkSession, settings: Settings) -> RunReport:
    """Check every reading against the limits and route alerts to the topic for each measure.

    Only the measures are checked, so a record with an invalid timestamp can still raise an alert.
    The job is stateless and needs no shuffle.
    """
    messages_df = build_alert_messages(
        readings.decode_sensor_values(sensor_records(spark, settings)), settings
    )
    return run(
        settings, StreamOutput("reading_alerts", messages_df, open_sink(settings).send)
    )


def build_alert_messages(decoded_df: DataFrame, settings: Settings) -> DataFrame:
    """Build alert messages from decoded records, keeping the source partition and offset."""
    alerts_df = reading_alerts.generate_alerts(
        decoded_df, settings.limits, settings.topics
    )
    messages_df = reading_alerts.encode(alerts_df)
    return messages_df.select(
        "topic", "msg_key", "msg_value", "msg_partition", "msg_offset"
    )


def track_incidents(spark: SparkSession, settings: Settings) -> RunReport:
    """Store one raise and one clear per temperature incident instead of an alert per reading.

    A reading is ignored unless its event time is later than that of every previous reading from
    the same sensor.
    """
    table = TRANSITIONS.at(settings)
    state_store = KeyedStateStore(
        settings, table.name, incidents.SENSOR_STATE_SCHEMA, ("sensor_id",)
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        previous_state_df = state_store.before(batch_df, batch)
        with (
            cached(batch_df),
            cached(
                incidents.deduplicate_by_arrival(
                    batch_df, previous_state_df, settings.limits
                )
            ) as deduplicated_df,
            cached(incidents.drop_out_of_order(deduplicated_df)) as in_order_df,
        ):
            table.append(incidents.detect_transitions(in_order_df), batch)
            state_store.save(incidents.get_latest_states(in_order_df), batch)

    columns = ("sensor_id", "event_time", "temperature", *ARRIVAL_ORDER)
    return run(
        settings,
        StreamOutput(
            table.name,
            read_sensor_stream(spark, settings).select(*columns),
            write_batch,
        ),
    )


def throttle_alerts(spark: SparkSession, settings: Settings) -> RunReport:
    """Store one notification per building, topic and cooldown period, with its alert count."""
    table = NOTIFICATIONS.at(settings)
    state_store = KeyedStateStore(
        settings, table.name, cooldown.NOTIFICATION_SCHEMA, cooldown.COOLDOWN_KEYS
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with (
            cached(
                batch_df.select(*cooldown.COOLDOWN_KEYS, "msg_time")
            ) as new_alerts_df,
            cached(state_store.before(new_alerts_df, batch)) as previous_state_df,
            cached(
                cooldown.count_alerts(new_alerts_df, previous_state_df)
            ) as counts_df,
            cached(
                cooldown.apply_cooldown(counts_df, settings.waits.cooldown_seconds)
            ) as notifications_df,
        ):
            table.append(
                notifications_df.join(
                    previous_state_df, previous_state_df.columns, "left_anti"
                ),
                batch,
            )
            state_store.save(cooldown.get_latest_notifications(notifications_df), batch)

    records_df = open_source(settings).stream(spark, *settings.topics.reading_alerts)
    return run(
        settings,
        StreamOutput(
            table.name, reading_alerts.extract_building_alerts(records_df), write_batch
        ),
    )


def pair_heat_with_humidity(spark: SparkSession, settings: Settings) -> RunReport:
    """Store temperature alerts that coincide with a humidity alert from the same building.

    Alerts may arrive out of order. Alert history is stored with the checkpoint, partitioned by
    hour. Each batch reads only the affected hours and recomputes only the affected buildings.
    """
    table = HEAT_WITH_HUMIDITY.at(settings)
    history_table = _ALERTS_SEEN.under(get_checkpoint_path(settings, table.name))
    within_seconds = settings.waits.coincidence_seconds

    def read_alert_stream(topic: str, is_humidity: bool) -> DataFrame:
        records_df = (
            open_source(settings).stream(spark, topic).where(col("topic") == topic)
        )
        return reading_alerts.extract_building_alerts(records_df).withColumn(
            "humid", lit(is_humidity)
        )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(
            batch_df.withColumn("hour", epoch_hour(col("msg_time")))
        ) as new_alerts_df:
            history_table.append(new_alerts_df.hint("rebalance", "hour"), batch)
            alerts_df, blocks_df = _get_affected_alerts_and_blocks(
                history_table, new_alerts_df, batch, within_seconds
            )
            table.append(
                coincidence.find_coinciding_alerts(
                    alerts_df, blocks_df, within_seconds
                ),
                batch,
            )

    temperature_df = read_alert_stream(
        settings.topics.temperature_alerts, is_humidity=False
    )
    humidity_df = read_alert_stream(settings.topics.humidity_alerts, is_humidity=True)
    return run(
        settings,
        StreamOutput(table.name, temperature_df.unionByName(humidity_df), write_batch),
    )


def _get_affected_alerts_and_blocks(
    history_table: AppendOnlyTable,
    new_alerts_df: DataFrame,
    batch: Batch,
    within_seconds: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the alerts in the hours around a batch and the timeline blocks the batch affects."""
    new_blocks_df = coincidence.build_alert_timeline(new_alerts_df, within_seconds)
    if batch.number == 0:
        return new_alerts_df, new_blocks_df
    affected_keys_df = new_blocks_df.select("building_id", "block").distinct()
    margin_micros = within_seconds * SECOND
    bounds = (
        col("block") - margin_micros,
        col("block") + TIME_BLOCK_SIZE + margin_micros,
    )
    hour_column = explode(
        sequence(*[epoch_hour(from_micros(bound)) for bound in bounds])
    )
    affected_hours = [
        hour for (hour,) in affected_keys_df.select(hour_column).distinct().collect()
    ]
    alerts_df = history_table.read_only(new_alerts_df.sparkSession, affected_hours)
    blocks_df = coincidence.build_alert_timeline(alerts_df, within_seconds)
    return alerts_df, blocks_df.join(
        affected_keys_df, ["building_id", "block"], "left_semi"
    )
