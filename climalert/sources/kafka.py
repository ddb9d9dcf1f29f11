"""Kafka source and sink. Requires the ``spark-sql-kafka-0-10`` package on Spark's classpath."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from climalert.functions.times import from_instant
from climalert.settings import PASSWORD_ENV_VAR, USERNAME_ENV_VAR, Broker, SettingsError
from climalert.sources.tables import Batch

# JAAS login module for each SASL mechanism that uses a username and password.
_LOGIN_MODULES = {
    "PLAIN": "org.apache.kafka.common.security.plain.PlainLoginModule",
    "SCRAM-SHA-256": "org.apache.kafka.common.security.scram.ScramLoginModule",
    "SCRAM-SHA-512": "org.apache.kafka.common.security.scram.ScramLoginModule",
}


@dataclass(frozen=True)
class KafkaTopics:
    """Reads and writes Kafka topics. Delivery is at-least-once: a replayed batch is sent again."""

    broker: Broker

    def stream(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Stream topics. Offsets are tracked in the job's checkpoint, not in a consumer group."""
        options = stream_options(self.broker, *topics)
        return from_connector(
            spark.readStream.format("kafka").options(**options).load()
        )

    def read(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Read the topics' current records as a batch."""
        options = read_options(self.broker, *topics)
        return from_connector(spark.read.format("kafka").options(**options).load())

    def send(self, messages: DataFrame, batch: Batch) -> None:
        """Send each message to the topic in its ``topic`` column."""
        options = connection_options(self.broker)
        to_connector(messages).write.format("kafka").options(**options).mode(
            "append"
        ).save()


def connection_options(broker: Broker) -> dict[str, str]:
    """Build the connector's connection and authentication options."""
    if not broker.servers:
        raise SettingsError("Kafka needs the setting broker.servers")
    options = {
        "kafka.bootstrap.servers": broker.servers,
        "kafka.security.protocol": broker.security_protocol,
    }
    if broker.security_protocol.startswith("SASL"):
        options["kafka.sasl.mechanism"] = broker.sasl_mechanism
        if broker.sasl_mechanism in _LOGIN_MODULES:
            options["kafka.sasl.jaas.config"] = _build_jaas_config(broker)
    return options | dict(broker.options)


def read_options(broker: Broker, *topics: str) -> dict[str, str]:
    """Build the connector options for a full batch read of the topics."""
    return {
        "subscribe": ",".join(topics),
        "maxRecordsPerPartition": str(broker.records_per_task),
        "groupIdPrefix": broker.group_prefix,
    } | connection_options(broker)


def stream_options(broker: Broker, *topics: str) -> dict[str, str]:
    """Build the streaming read options. A ``records_per_trigger`` of 0 disables rate limiting."""
    options = {"startingOffsets": broker.starting_offsets}
    if broker.records_per_trigger:
        options["maxOffsetsPerTrigger"] = str(broker.records_per_trigger)
    return options | read_options(broker, *topics)


def from_connector(df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the record schema."""
    return df.select(
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        "topic",
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        from_instant(col("timestamp")).alias("msg_time"),
        col("timestampType").alias("msg_time_type"),
    )


def to_connector(messages: DataFrame) -> DataFrame:
    """Map messages to the schema that the Kafka connector expects."""
    return messages.select(
        col("msg_key").cast("binary").alias("key"),
        col("msg_value").cast("binary").alias("value"),
        "topic",
    )


def _build_jaas_config(broker: Broker) -> str:
    if not (broker.username and broker.password):
        raise SettingsError(f"SASL needs {USERNAME_ENV_VAR} and {PASSWORD_ENV_VAR}")
    username = _quote(broker.username)
    password = _quote(broker.password)
    module = _LOGIN_MODULES[broker.sasl_mechanism]
    return f"{module} required username={username} password={password};"


def _quote(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
