"""Tests for proposing alert rules from the reading log."""

from dataclasses import replace

import pytest

from climalert.batch import proposals
from climalert.settings import Proposals, SettingsError
from tests.support.comparing import collect_sorted_rows


def test_bounds_use_configured_quantile_and_missing_metric_gets_no_rules(site):
    path = site.folder / "proposed"
    site.settings = replace(
        site.settings, proposed_rule_file=str(path), proposals=Proposals(0.25)
    )
    # Each of the ten readings is alone in two windows, so ranks 5 and 15 are readings 3 and 8.
    site.write_log([(1, 120 * n, 21 + n, None) for n in range(10)])
    assert collect_sorted_rows(site.run(proposals.propose_rules).drop("message")) == [
        (3, -999, -999, -300, 23, "103", 4),
        (4, -999, -999, 28, 300, "104", 4),
    ]
    assert len(list(path.glob("*.csv"))) == 1


def test_rejects_active_rule_file_as_output_path(site):
    site.settings = replace(site.settings, proposed_rule_file=site.settings.rule_file)
    with pytest.raises(SettingsError):
        site.run(proposals.propose_rules)
