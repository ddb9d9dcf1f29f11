"""Tests for loading settings from files, overrides and the environment."""

from pathlib import Path

import pytest

from climalert.settings import (
    PASSWORD_ENV_VAR,
    USERNAME_ENV_VAR,
    Endpoint,
    Limits,
    Settings,
    SettingsError,
    Windows,
    load_settings,
)
from climalert.sources.endpoints import open_sink, open_source

EXAMPLE_CONFIGS = sorted((Path(__file__).parent.parent / "examples").glob("*.toml"))


def test_defaults():
    settings = load_settings(environment={})
    assert settings.windows == Windows(
        length_seconds=60, slide_seconds=30, lateness_seconds=10
    )
    assert settings.limits == Limits(
        max_temperature=40, min_humidity=20, max_humidity=80
    )
    assert settings.broker.records_per_trigger == 600
    assert settings.broker.starting_offsets == "earliest"


def test_overrides_take_precedence_and_preserve_other_file_values(tmp_path):
    config_path = tmp_path / "site.toml"
    config_path.write_text(
        'rule_file = "a.csv"\n[windows]\nlength_seconds = 600\nslide_seconds = 60\n'
    )
    settings = load_settings(
        str(config_path), ["windows.slide_seconds=300", "sink.path=/a b"], {}
    )
    assert settings.rule_file == "a.csv"
    assert settings.windows == Windows(600, 300)
    assert settings.sink.path == "/a b"


def test_validation_runs_after_all_overrides_are_applied():
    settings = load_settings(
        None, ["windows.length_seconds=10", "windows.slide_seconds=5"], {}
    )
    assert settings.windows == Windows(10, 5)


def test_credentials_load_from_environment_and_repr_hides_password():
    # These are dummy credentials for the test.
    settings = load_settings(
        environment={USERNAME_ENV_VAR: "ann", PASSWORD_ENV_VAR: "made-up"}
    )
    assert (settings.broker.username, settings.broker.password) == ("ann", "made-up")
    assert "made-up" not in repr(settings)


@pytest.mark.parametrize(
    "override",
    [
        "no_such_setting=1",
        "windows.length=60",
        "windows=60",
        "windows.length_seconds=long",
        "windows.slide_seconds=90",
        "windows.max_lead_seconds=-1",
        "limits.clear_temperature=41",
        "waits.cooldown_seconds=0",
        "broker.password=made-up",
        "rule_file",
    ],
)
def test_rejects_invalid_settings(override):
    with pytest.raises(SettingsError):
        load_settings(overrides=[override], environment={})


def test_missing_path_error_includes_setting_name():
    with pytest.raises(SettingsError, match="checkpoint_root"):
        Settings().path("checkpoint_root")


@pytest.mark.parametrize("endpoint", [Endpoint("folder"), Endpoint("pigeon", "/loft")])
def test_rejects_invalid_endpoints(endpoint):
    with pytest.raises(SettingsError):
        open_source(Settings(source=endpoint))
    with pytest.raises(SettingsError):
        open_sink(Settings(sink=endpoint))


@pytest.mark.parametrize("example", EXAMPLE_CONFIGS, ids=lambda path: path.name)
def test_example_configs_load(example):
    settings = load_settings(str(example), environment={})
    assert open_source(settings) and open_sink(settings)
