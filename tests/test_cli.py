"""Test settings file loading and the command-line interface."""

from datetime import UTC, datetime

import pytest

from examloom import Settings, load_settings
from examloom.cli import build_parser, main, settings_from
from examloom.jobs import JOBS
from examloom.schemas import PACKAGES
from examloom.settings import Dialect
from examloom.sources.store import TableStore
from tests.support.compare import values

# The password is a dummy value for testing.
CONFIG_TOML = """
mode = "debug"
dialect = "mysql"
now = 2025-03-01T08:00:00+08:00

[database]
url = "jdbc:mysql://db.example/health"
properties = { user = "jobs", password = "made-up" }

[stream]
interval = "1 minute"
"""


def test_cli_options_override_settings_file(tmp_path):
    (tmp_path / "job.toml").write_text(CONFIG_TOML)
    argv = f"run_cycle --source in --config {tmp_path}/job.toml --mode production --feed edits --table profiles people"
    settings = settings_from(build_parser().parse_args(argv.split()))
    assert (settings.mode, settings.dialect) == ("production", Dialect.MYSQL)
    assert settings.now == datetime(2025, 3, 1, tzinfo=UTC)
    assert (settings.stream.feed_dir, settings.stream.interval) == ("edits", "1 minute")
    assert not settings.stream.start_empty
    assert settings.locations == {"profiles": "people"}
    assert "made-up" not in repr(settings)


@pytest.mark.parametrize(
    "text", ['mood = "debug"', 'dialect = "latin"', "[stream]\nspeed = 1"]
)
def test_invalid_settings_raise_value_error(tmp_path, text):
    (tmp_path / "job.toml").write_text(text)
    with pytest.raises(ValueError):
        load_settings(tmp_path / "job.toml")


def test_help_lists_every_job():
    assert all(name in build_parser().format_help() for name in JOBS)


def test_job_commits_to_state_dir_with_current_timestamp(
    spark, build, tmp_path, monkeypatch
):
    monkeypatch.setattr("examloom.cli.build_session", lambda name: spark)
    data = build(app_users=[{"user_id": "u1"}])
    start_time = datetime.now(UTC).replace(microsecond=0)
    main(
        f"bootstrap_packages --source {data.path} --state {tmp_path}/state --output {tmp_path}/result".split()
    )
    (generated_time,) = values(
        TableStore(spark, data.path, Settings(state_dir=f"{tmp_path}/state"))[PACKAGES],
        "generatedtime",
    )
    assert start_time <= generated_time <= datetime.now(UTC)
    assert spark.read.parquet(f"{tmp_path}/result").count() == 1
