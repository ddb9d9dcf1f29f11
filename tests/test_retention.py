"""Tests for the retention policy on the raw reading history."""

from dataclasses import replace
from pathlib import Path

import pytest

from climalert.batch import retention
from climalert.settings import Retention
from climalert.sources import tables
from tests.support.building import at
from tests.support.comparing import sort_rows, collect_sorted_rows

DAY = 86_400
MIDNIGHT = -2 * 3600

RETAINED_ROWS = [
    (1, None, 30, 50, "undated"),
    (2, 0, 30, 50, "recent"),
    (1, MIDNIGHT + 10, 41, 50, "recent"),
    (1, MIDNIGHT - 50, 30, 50, "context"),
    (1, MIDNIGHT - 50, 30, 50, "context"),
    (3, -DAY, None, 81, "alert"),
    (3, -DAY + 60, None, None, "context"),
    (None, -DAY, 30, 19, "alert"),
]
EXPIRED_ROWS = [
    (1, MIDNIGHT - 50.001, 30, 50),
    (3, -DAY + 60.001, 40, 80),
    (4, -DAY, 30, 50),
    (None, -DAY + 1, 30, 50),
    (1, -3 * DAY, 30, 50),
]
EXPECTED_ROWS = sort_rows(
    (sensor, None if second is None else at(second), *rest)
    for sensor, second, *rest in RETAINED_ROWS
)


@pytest.fixture
def history(site) -> Path:
    site.settings = replace(site.settings, retention=Retention(recent_dates=1))
    site.write_log([row[:4] for row in RETAINED_ROWS] + EXPIRED_ROWS)
    site.run(retention.store_log)
    return Path(retention.RAW_HISTORY.at(site.settings).path)


def test_expiry_keeps_only_alerts_and_context_for_old_dates_and_is_idempotent(
    site, history
):
    recent_files = set(history.glob("reading_date=2025-03-09/*.parquet"))
    assert site.run(retention.expire_readings) == len(EXPIRED_ROWS)
    assert collect_sorted_rows(site.run(retention.retained_readings)) == EXPECTED_ROWS
    all_files = set(history.glob("*/*.parquet"))
    assert recent_files and recent_files < all_files
    assert site.run(retention.expire_readings) == 0
    assert set(history.glob("*/*.parquet")) == all_files


def test_crash_during_partition_overwrite_loses_no_retained_rows(
    site, history, monkeypatch
):
    original_overwrite = tables.overwrite_partitions

    def crash_during_overwrite(df, path, *partition_by):
        if path != str(history):
            return original_overwrite(df, path, *partition_by)
        (history / "reading_date=2025-03-08").rename(site.folder / "swapped_out")
        raise OSError("crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(tables, "overwrite_partitions", crash_during_overwrite)
        site.run(retention.expire_readings)
    assert set(EXPECTED_ROWS) <= set(
        collect_sorted_rows(site.run(retention.retained_readings))
    )
    site.run(retention.expire_readings)
    assert collect_sorted_rows(site.run(retention.retained_readings)) == EXPECTED_ROWS
