"""Command-line entry point: `python -m examloom JOB --source FOLDER --state FOLDER`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from examloom.jobs import JOBS
from examloom.plans.polling import STAGES
from examloom.session import build_session
from examloom.settings import Dialect, Settings, load_settings

MAX_DISPLAY_ROWS = 20


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job, using each job's docstring as its help text."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--source",
        required=True,
        help="folder with one <table>.parquet per source table",
    )
    common.add_argument(
        "--state",
        dest="state_dir",
        help="folder of committed versions (default: a new one)",
    )
    common.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "PATH"),
        help="a source table kept elsewhere",
    )
    common.add_argument(
        "--config", help="TOML file of settings; options given here override it"
    )
    common.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="time to stamp rows with (default: the clock)",
    )
    common.add_argument(
        "--mode",
        help="'production' (default), or anything else to use unpublished guidelines too",
    )
    common.add_argument(
        "--dialect", choices=list(Dialect), help="how rule expressions are read"
    )
    common.add_argument(
        "--feed", dest="feed_dir", help="folder that a stream's Parquet files arrive in"
    )
    common.add_argument(
        "--checkpoint", dest="checkpoint_dir", help="a stream's checkpoint folder"
    )
    common.add_argument(
        "--interval", help="keep a stream running with this trigger, such as '1 minute'"
    )
    common.add_argument(
        "--start-empty",
        action="store_const",
        const=True,
        help="let a new stream rebuild its tables",
    )
    common.add_argument(
        "--stage", choices=list(STAGES), help="the stage that poll_stage runs"
    )
    common.add_argument(
        "--poll",
        dest="poll_seconds",
        type=float,
        help="keep a stage polling, every so many seconds",
    )
    common.add_argument(
        "--output",
        help="new folder to write the job's result to (default: print its first rows)",
    )

    parser = argparse.ArgumentParser(
        prog="examloom",
        description="Guideline matching and check-up packages on Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparsers.add_parser(
            name,
            parents=[common],
            help=description.partition("\n")[0],
            description=description,
        )
    return parser


def settings_from(args: argparse.Namespace) -> Settings:
    """Load settings from the config file, if any, and apply command-line overrides."""

    def get_overrides(*names: str) -> dict[str, object]:
        return {
            name: value for name in names if (value := getattr(args, name)) is not None
        }

    settings = Settings(now=None)
    if args.config:
        settings = load_settings(args.config, settings)
    return replace(
        settings,
        locations={**settings.locations, **dict(args.table)},
        stream=replace(
            settings.stream,
            **get_overrides("feed_dir", "checkpoint_dir", "interval", "start_empty"),
        ),
        **get_overrides("state_dir", "now", "mode", "dialect", "stage", "poll_seconds"),
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and write or print its result."""
    args = build_parser().parse_args(argv)
    settings = settings_from(args)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("examloom").setLevel(logging.INFO)
    result_df = JOBS[args.job](
        build_session(f"examloom {args.job}"), args.source, settings
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(MAX_DISPLAY_ROWS)
