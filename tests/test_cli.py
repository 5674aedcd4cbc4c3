"""Test command-line option parsing and settings loading."""

from __future__ import annotations

import inspect
from datetime import UTC, datetime, timedelta

import pytest

from airgrid.cli import build_parser, load_settings

COMMANDS = [
    "load in --format json --default-status 0 --only-new",
    "import --feeds national --limit 200",
    "publish-web --days 7 --source HDVN --site 1",
    "publish-xml --name Cinema --folder out",
    "publish-json partner_a --force --remove-deleted --service-type SD",
    "answers in",
    "deliver destinations.toml",
    "expire-trace --keep-days 5",
    "daily-cycle --partners partner_a partner_b",
    "watch in",
    "recall f1 f2",
    "reassign names.csv",
    "archive past --keep-days 60",
    *"migrate reindex gather-files repair".split(),
    "stream bursts in --files-per-batch 10",
    *"publish-csv screen history rebuild release expire onboard merge-programs index-titles".split(),
]


@pytest.mark.parametrize("command", COMMANDS)
def test_command_options_match_job_signature(command):
    options = vars(
        build_parser().parse_args(["--warehouse", "tables", *command.split()])
    )
    job, *_ = (
        options.pop(name)
        for name in ("job", "warehouse", "seed", "outbound", "settings", "now")
    )
    inspect.signature(job).bind("guide", **options)


def test_now_defaults_to_current_time_at_configured_utc_offset(tmp_path):
    config_path = tmp_path / "rules.toml"
    config_path.write_text("utc_offset_seconds = -3600\nexport_keep_days = 5\n")
    settings = load_settings(config_path, None)
    assert settings.export_keep_days == 5
    assert abs(
        settings.now + timedelta(hours=1) - datetime.now(UTC).replace(tzinfo=None)
    ) < timedelta(minutes=1)
