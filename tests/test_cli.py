"""Tests for the command-line interface."""

import signal

import pytest
from pyspark.errors import AnalysisException

from climalert import cli
from climalert.batch import backfill
from climalert.deployment import TABLES
from tests.support.building import START, at, encode_reading
from tests.support.comparing import collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "open_session", lambda job: spark)
    monkeypatch.setattr(signal, "signal", lambda signum, handler: None)


@pytest.fixture
def settings_file(site) -> str:
    settings = site.settings
    path = site.folder / "site.toml"
    path_keys = ("rule_file", "reading_log", "table_root", "checkpoint_root")
    lines = [f'{key} = "{settings.path(key)}"' for key in path_keys]
    lines.append(f'source = {{ kind = "export", path = "{settings.source.path}" }}')
    lines.append(f'sink = {{ kind = "folder", path = "{settings.sink.path}" }}')
    path.write_text("\n".join(lines))
    return str(path)


def test_list_describes_jobs_and_reports(capsys):
    assert cli.main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert "closed-window-alerts" in stdout and "rule_change_backtest" in stdout


def test_run_drains_job_with_settings_file_and_overrides(site, settings_file):
    site.deliver(encode_reading(0, 39))
    args = [
        "--settings",
        settings_file,
        "--set",
        "limits.max_temperature=38",
        "--drain",
    ]
    assert cli.main(["run", "reading-alerts", *args]) == 0
    assert site.published("temperature_alerts").count() == 1


def test_run_passes_dates_to_backfills_only(site, settings_file):
    site.write_log([(1, 0, 30, 50), (1, 86400, 30, 50)])
    args = ["--settings", settings_file, "--date", str(START.date())]
    assert cli.main(["run", "backfill-rollups", *args]) == 0
    assert site.stored(backfill.ROLLUPS).count() == 3
    assert cli.main(["run", "archive", *args]) == 2


def test_missing_setting_is_logged_and_returns_error_code(caplog):
    assert cli.main(["run", "window-alerts"]) == 2
    assert "broker.servers" in caplog.text


def test_report_prints_or_writes_its_rows(spark, sample_data, tmp_path, capsys):
    args = ["report", "threshold_sweep", "--data", str(sample_data / "sf0.001")]
    assert cli.main(args) == 0
    assert "alert_share" in capsys.readouterr().out
    assert cli.main([*args, "--output", str(tmp_path / "sweep")]) == 0
    assert spark.read.parquet(str(tmp_path / "sweep")).count() == 163


def test_show_prints_job_output_table(site, settings_file, capsys):
    site.deliver(encode_reading(0, 41, sensor=4711))
    assert (
        cli.main(["run", "latest-readings", "--settings", settings_file, "--drain"])
        == 0
    )
    assert cli.main(["show", "sensor_latest", "--settings", settings_file]) == 0
    assert "4711" in capsys.readouterr().out


def test_every_table_can_be_read_before_its_job_has_run(site):
    assert all(site.run(load_table).isEmpty() for load_table in TABLES.values())


def test_reports_run_on_deployment_snapshot_with_configured_windows(
    spark, site, settings_file
):
    snapshot_dir = str(site.folder / "snapshot")
    output_dir = str(site.folder / "report")
    source_args = [
        "--set",
        "source.kind=folder",
        "--set",
        f"source.path={site.settings.sink.path}",
    ]
    settings_args = [
        "--settings",
        settings_file,
        *source_args,
        "--set",
        f"snapshot_folder={snapshot_dir}",
    ]
    site.write_log([(1, 10, 41, 50)])
    assert cli.main(["run", "publish-readings", *settings_args]) == 0
    assert cli.main(["run", "take-snapshot", *settings_args]) == 0
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(["run", "take-snapshot", *settings_args])
    report_args = [
        "report",
        "window_alerts",
        "--data",
        snapshot_dir,
        "--output",
        output_dir,
    ]
    assert cli.main([*report_args, "--set", "windows.slide_seconds=60"]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(output_dir), "window_start", "code"
    ) == [(at(0), "hot")]
