"""Job settings: read from a TOML file, with broker credentials taken from the environment."""

import os
import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import astuple, dataclass, field, fields, is_dataclass, replace
from math import gcd
from pathlib import Path
from typing import Any

USERNAME_ENV_VAR = "CLIMALERT_BROKER_USERNAME"
PASSWORD_ENV_VAR = "CLIMALERT_BROKER_PASSWORD"


class SettingsError(ValueError):
    """Raised when a setting is missing, unknown, invalid or in conflict with another."""


@dataclass(frozen=True)
class Endpoint:
    """A message source or sink.

    ``kafka`` uses the broker settings, and ``folder`` stores topics as Parquet under ``path``.
    ``export`` reads every record in the Parquet file or directory at ``path``. ``console`` prints
    messages, and also stores them like ``folder`` if ``path`` is set.
    """

    kind: str = "kafka"
    path: str | None = None


@dataclass(frozen=True)
class Broker:
    """Kafka connection settings. ``options`` are passed to Spark's Kafka connector unchanged.

    ``records_per_task`` splits large topic partitions across tasks, so read parallelism scales with
    data volume even when a topic has few partitions.
    """

    servers: str | None = None
    security_protocol: str = "PLAINTEXT"
    sasl_mechanism: str = "PLAIN"
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    starting_offsets: str = "earliest"
    records_per_trigger: int = 600
    records_per_task: int = 1_000_000
    group_prefix: str = "climalert"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class Topics:
    """Topic names shared by producer and consumer jobs."""

    readings: str = "sensor_feed"
    normalised_readings: str = "normalised_feed"
    window_alerts: str = "window_alerts"
    temperature_alerts: str = "temperature_alerts"
    humidity_alerts: str = "humidity_alerts"
    alert_texts: str = "alert_texts"

    @property
    def reading_alerts(self) -> tuple[str, str]:
        """The temperature and humidity topics for single-reading alerts."""
        return self.temperature_alerts, self.humidity_alerts


@dataclass(frozen=True)
class Windows:
    """Sliding window length, slide interval and allowed lateness.

    The watermark follows the maximum event time, so one sensor with a fast clock closes windows
    early for all sensors. If ``max_lead_seconds`` is set, jobs that close windows drop readings
    whose event time is more than that far ahead of the record timestamp.
    """

    length_seconds: int = 60
    slide_seconds: int = 30
    lateness_seconds: int = 10
    max_lead_seconds: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.slide_seconds <= self.length_seconds:
            raise SettingsError(
                "windows.slide_seconds must be between 1 and length_seconds"
            )
        if min(self.lateness_seconds, self.max_lead_seconds or 0) < 0:
            raise SettingsError(
                "windows.lateness_seconds and max_lead_seconds cannot be negative"
            )

    @property
    def pane_seconds(self) -> int:
        """The pane length: the largest interval that divides both the window length and slide."""
        return gcd(self.length_seconds, self.slide_seconds)


@dataclass(frozen=True)
class Limits:
    """Alert thresholds for single readings. A value equal to a threshold does not alert."""

    max_temperature: int = 40
    min_humidity: int = 20
    max_humidity: int = 80
    clear_temperature: int = 38

    def __post_init__(self) -> None:
        if self.clear_temperature > self.max_temperature:
            raise SettingsError(
                "limits.clear_temperature must not exceed max_temperature"
            )


@dataclass(frozen=True)
class Durations:
    """Timeouts and intervals used by the per-sensor streaming jobs."""

    run_gap_seconds: int = 60
    silence_seconds: int = 24 * 3600
    cooldown_seconds: int = 300
    coincidence_seconds: int = 30

    def __post_init__(self) -> None:
        if min(astuple(self)) <= 0:
            raise SettingsError("all waits must be at least one second")


@dataclass(frozen=True)
class Retention:
    """Retention policy: keep the latest dates in full, plus an interval around each alert."""

    recent_dates: int = 3
    context_seconds: int = 60

    def __post_init__(self) -> None:
        if self.recent_dates < 1:
            raise SettingsError("retention.recent_dates must be at least 1")
        if self.context_seconds < 0:
            raise SettingsError("retention.context_seconds cannot be negative")


@dataclass(frozen=True)
class Proposals:
    """The fraction of historical windows that a proposed rule may flag."""

    flagged_share: float = 0.05

    def __post_init__(self) -> None:
        if not 1e-6 <= self.flagged_share <= 0.5:
            raise SettingsError(
                "proposals.flagged_share must be between 0.000001 and 0.5"
            )


@dataclass(frozen=True)
class Stream:
    """Trigger, state and shutdown settings for streaming queries.

    With ``drain``, a job processes the available data and exits. Otherwise it runs until stopped,
    triggering every ``trigger_seconds``; 0 means as soon as possible, and unset uses the job's
    default. ``state_partitions`` takes effect when a checkpoint is first created. An interrupted
    job waits up to ``stop_grace_seconds`` for the current micro-batch to finish.

    Jobs that incrementally update tables accept arbitrarily late readings, so they never evict
    state. With ``horizon_seconds``, they evict state older than the horizon and drop late data for
    it. Setting or unsetting it requires a new checkpoint.
    """

    drain: bool = False
    trigger_seconds: int | None = None
    files_per_trigger: int | None = None
    state_partitions: int | None = None
    horizon_seconds: int | None = None
    stop_grace_seconds: int = 60
    console_rows: int = 20


@dataclass(frozen=True)
class Settings:
    """Top-level job configuration, excluding the Spark session."""

    source: Endpoint = Endpoint()
    sink: Endpoint = Endpoint()
    broker: Broker = field(default_factory=Broker)
    topics: Topics = Topics()
    windows: Windows = Windows()
    limits: Limits = Limits()
    waits: Durations = Durations()
    retention: Retention = Retention()
    proposals: Proposals = Proposals()
    stream: Stream = Stream()
    rule_file: str | None = None
    draft_rule_file: str | None = None
    proposed_rule_file: str | None = None
    reading_log: str | None = None
    event_folder: str | None = None
    table_root: str | None = None
    checkpoint_root: str | None = None
    snapshot_folder: str | None = None
    print_to_transcript: bool = False

    def path(self, name: str) -> str:
        """Return a required path setting, raising ``SettingsError`` if it is unset or empty."""
        value = getattr(self, name)
        if not value:
            raise SettingsError(f"this job needs the setting {name}")
        return value


def load_settings(
    path: str | None = None,
    overrides: Iterable[str] = (),
    environment: Mapping[str, str] = os.environ,
) -> Settings:
    """Combine defaults, a TOML file, ``section.name=value`` overrides and broker credentials."""
    values = tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
    for override in overrides:
        values = _merged(values, _parse_override(override))
    settings = _apply_overrides(Settings(), values)
    broker = replace(
        settings.broker,
        username=environment.get(USERNAME_ENV_VAR, settings.broker.username),
        password=environment.get(PASSWORD_ENV_VAR),
    )
    return replace(settings, broker=broker)


def _parse_override(override: str) -> dict[str, Any]:
    name, separator, raw_value = override.partition("=")
    if not separator:
        raise SettingsError(f"expected name=value, got {override!r}")
    try:
        value = tomllib.loads(f"value = {raw_value}")["value"]
    except tomllib.TOMLDecodeError:
        value = raw_value
    for part in reversed(name.split(".", maxsplit=2)):
        value = {part: value}
    return value


def _merged(base: Any, override: Any) -> Any:
    if not (isinstance(base, dict) and isinstance(override, dict)):
        return override
    return base | {
        name: _merged(base.get(name), value) for name, value in override.items()
    }


def _apply_overrides(section: Any, values: Mapping[str, Any], prefix: str = "") -> Any:
    field_types = {item.name: item.type for item in fields(section)}
    changes = {}
    for name, value in values.items():
        if name == "password":
            raise SettingsError(f"give the broker password in {PASSWORD_ENV_VAR}")
        if name not in field_types:
            raise SettingsError(f"unknown setting {prefix}{name}")
        current = getattr(section, name)
        is_nested = is_dataclass(current) or isinstance(current, Mapping)
        if not isinstance(value, Mapping if is_nested else field_types[name]):
            raise SettingsError(f"setting {prefix}{name} cannot be {value!r}")
        if is_dataclass(current):
            value = _apply_overrides(current, value, f"{prefix}{name}.")
        changes[name] = value
    return replace(section, **changes)
