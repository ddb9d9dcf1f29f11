"""Generate alerts for individual readings, and encode and decode alert messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    to_json,
    when,
)

from climalert.functions.measures import (
    is_humidity_out_of_range,
    explode_metrics,
    is_too_hot,
)
from climalert.operators.payloads import with_payload
from climalert.schemas import READING_ALERT_PAYLOAD_SCHEMA
from climalert.settings import Limits, Topics

# Prefix and suffix around the measured value. Consumers of the alert topics depend on this text.
WORDING = {
    "temperature": ("Temperature too high: ", " C"),
    "humidity": ("Humidity out of range: ", "%"),
}

_NUMBER_PATTERN = r"-?\d+(?:\.\d+)?"


def find_breaches(readings: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Return one row per reading and out-of-range metric, with ``metric`` and ``measured``."""
    checks = (is_too_hot(limits), is_humidity_out_of_range(limits))
    return (
        readings.where(checks[0] | checks[1])
        .select(
            "*", explode_metrics(measured=("temperature", "humidity"), breached=checks)
        )
        .where("breached")
        .drop("breached")
    )


def generate_alerts(
    readings: DataFrame, limits: Limits = Limits(), topics: Topics = Topics()
) -> DataFrame:
    """Return one alert per breach, with its ``topic``, ``building_id`` and ``alert`` text."""
    is_temperature = col("metric") == "temperature"
    texts = {
        metric: concat(lit(prefix), col("measured").cast("string"), lit(suffix))
        for metric, (prefix, suffix) in WORDING.items()
    }
    return find_breaches(readings, limits).withColumns(
        {
            "topic": when(is_temperature, topics.temperature_alerts).otherwise(
                topics.humidity_alerts
            ),
            "building_id": col("sensor_id"),
            "alert": when(is_temperature, texts["temperature"]).otherwise(
                texts["humidity"]
            ),
        }
    )


def encode(alerts: DataFrame) -> DataFrame:
    """Encode alerts as messages: a null key and a JSON value of ``building_id`` and ``alert``."""
    value = to_json(struct("building_id", "alert"), {"ignoreNullFields": "false"})
    return alerts.withColumns({"msg_key": lit(None).cast("string"), "msg_value": value})


def decode(records: DataFrame) -> DataFrame:
    """Parse ``building_id`` and ``alert``, dropping records whose value is not a JSON object.

    ``metric`` and ``measured`` are extracted if the text exactly matches a known alert template.
    """
    alert = col("payload.alert")
    metric = coalesce(
        *[when(_matches_alert_template(alert, name), name) for name in WORDING]
    )
    measured = regexp_extract("alert", _NUMBER_PATTERN, 0).try_cast("double")
    return (
        with_payload(records, READING_ALERT_PAYLOAD_SCHEMA)
        .where(col("payload").isNotNull())
        .select(*records.columns, "payload.*", metric.alias("metric"))
        .withColumn("measured", when(col("metric").isNotNull(), measured))
    )


def extract_building_alerts(records: DataFrame) -> DataFrame:
    """Return message metadata and ``building_id`` for alerts that have one, regardless of text."""
    alerts = decode(records).where(col("building_id").isNotNull())
    return alerts.select(
        "topic", "msg_partition", "msg_offset", "building_id", "msg_time"
    )


def _matches_alert_template(alert: Column, metric: str) -> Column:
    prefix, suffix = WORDING[metric]
    return alert.rlike(rf"\A\Q{prefix}\E{_NUMBER_PATTERN}\Q{suffix}\E\z")
