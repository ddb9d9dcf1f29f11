"""Tests for Spark Kafka connector options and row conversion. Hosts and credentials are fake."""

from dataclasses import replace
from unittest.mock import MagicMock, call

import pytest
from pyspark.sql.types import StructType

from climalert.schemas import RECORD_SCHEMA
from climalert.settings import Broker, SettingsError
from climalert.sources import kafka
from climalert.sources.tables import Batch
from tests.support.building import at, create_df
from tests.support.comparing import collect_sorted_rows

PLAINTEXT_BROKER = Broker(servers="broker.invalid:9092")
SASL_BROKER = replace(
    PLAINTEXT_BROKER, security_protocol="SASL_SSL", username="ann", password='made"up\\'
)


def test_streams_default_to_earliest_offsets_with_rate_limit():
    assert kafka.stream_options(PLAINTEXT_BROKER, "a", "b") == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "PLAINTEXT",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "groupIdPrefix": "climalert",
        "maxOffsetsPerTrigger": "600",
        "maxRecordsPerPartition": "1000000",
    }


def test_batch_reads_ignore_stream_starting_offsets():
    broker = replace(PLAINTEXT_BROKER, starting_offsets="latest")
    assert kafka.stream_options(broker, "a")["startingOffsets"] == "latest"
    assert "startingOffsets" not in kafka.read_options(broker, "a")


def test_rate_limit_can_be_disabled_and_extra_options_pass_through():
    broker = replace(
        PLAINTEXT_BROKER, records_per_trigger=0, options={"minPartitions": "400"}
    )
    options = kafka.stream_options(broker, "a")
    assert "maxOffsetsPerTrigger" not in options
    assert options["minPartitions"] == "400"


def test_sasl_login_escapes_credentials():
    options = kafka.connection_options(SASL_BROKER)
    assert options["kafka.sasl.mechanism"] == "PLAIN"
    assert options["kafka.sasl.jaas.config"] == (
        "org.apache.kafka.common.security.plain.PlainLoginModule required "
        'username="ann" password="made\\"up\\\\";'
    )


def test_scram_mechanism_uses_scram_login_module():
    options = kafka.connection_options(
        replace(SASL_BROKER, sasl_mechanism="SCRAM-SHA-512")
    )
    assert "ScramLoginModule" in options["kafka.sasl.jaas.config"]


@pytest.mark.parametrize("broker", [Broker(), replace(SASL_BROKER, password=None)])
def test_incomplete_broker_settings_are_rejected(broker):
    with pytest.raises(SettingsError):
        kafka.connection_options(broker)


def test_from_connector_returns_records_with_utc_timestamps(spark):
    connector_df = spark.sql(
        "SELECT X'01' AS key, X'02' AS value, 't' AS topic, 3 AS partition, 4L AS offset, "
        "TIMESTAMP '2025-03-09 02:00:00Z' AS timestamp, 0 AS timestampType"
    )
    records_df = kafka.from_connector(connector_df)
    assert (
        records_df.schema.simpleString()
        == StructType.fromDDL(RECORD_SCHEMA).simpleString()
    )
    assert collect_sorted_rows(records_df) == [(b"\x01", b"\x02", "t", 3, 4, at(0), 0)]


def test_to_connector_encodes_messages_as_utf8(spark):
    messages_df = create_df(
        spark, [("t", None, "ü")], "topic string, msg_key string, msg_value string"
    )
    connector_df = kafka.to_connector(messages_df)
    assert collect_sorted_rows(connector_df, "key", "value", "topic") == [
        (None, "ü".encode(), "t")
    ]


@pytest.mark.parametrize(
    "method, reader, options",
    [
        ("stream", "readStream", kafka.stream_options),
        ("read", "read", kafka.read_options),
    ],
)
def test_topics_are_read_through_the_connector(spark, method, reader, options):
    mock_spark = MagicMock()
    mock_reader = getattr(mock_spark, reader)
    mock_reader.format.return_value.options.return_value.load.return_value = spark.sql(
        "SELECT X'01' AS key, X'02' AS value, 'a' AS topic, 3 AS partition, 4L AS offset, "
        f"TIMESTAMP '{at(0)}Z' AS timestamp, 0 AS timestampType"
    )
    records_df = getattr(kafka.KafkaTopics(SASL_BROKER), method)(mock_spark, "a", "b")
    expected = call.format("kafka").options(**options(SASL_BROKER, "a", "b")).load()
    assert mock_reader.mock_calls == expected.call_list()
    assert collect_sorted_rows(records_df) == [(b"\x01", b"\x02", "a", 3, 4, at(0), 0)]


def test_messages_are_written_through_the_connector(spark, monkeypatch):
    messages_df = create_df(
        spark, [("a", None, "ü")], "topic string, msg_key string, msg_value string"
    )
    mock_writer, written_rows = MagicMock(), []
    write_stub = property(
        lambda df: written_rows.extend(collect_sorted_rows(df)) or mock_writer
    )
    monkeypatch.setattr(type(messages_df), "write", write_stub)
    kafka.KafkaTopics(SASL_BROKER).send(messages_df, Batch.single())
    expected = (
        call.format("kafka")
        .options(**kafka.connection_options(SASL_BROKER))
        .mode("append")
    )
    assert mock_writer.mock_calls == expected.save().call_list()
    assert written_rows == [(None, "ü".encode(), "a")]
