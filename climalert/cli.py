"""Command-line interface: ``list``, ``run <job>``, ``show <table>`` and ``report <report>``."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from climalert.deployment import JOBS, TABLES
from climalert.plans.catalog import all_plans
from climalert.session import open_session
from climalert.settings import Settings, SettingsError, load_settings
from climalert.sources.rule_file import RuleFileError

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("climalert").setLevel(logging.INFO)
    try:
        options.command(options)
    except (SettingsError, RuleFileError) as error:
        log.error("%s", error)
        return 2
    except KeyboardInterrupt:
        log.error("interrupted before the work was done")
        return 130
    return 0


def _build_parser() -> argparse.ArgumentParser:
    settings_parser = argparse.ArgumentParser(add_help=False)
    settings_parser.add_argument(
        "--settings", metavar="FILE", help="a TOML file of settings"
    )
    settings_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="override one setting",
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", metavar="FOLDER", help="write Parquet to this new folder"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(
        prog="climalert", description="Building-climate alerts."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, parents=parents, help=inspect.getdoc(command)
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("list", _list_command)

    run_parser = add_command("run", _run, settings_parser)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--drain", action="store_true", help="handle what has arrived, then end"
    )
    run_parser.add_argument(
        "--date",
        action="append",
        type=date.fromisoformat,
        help="backfill only this date",
    )

    show_parser = add_command("show", _show_command, settings_parser, output_parser)
    show_parser.add_argument("table", choices=TABLES, metavar="table")

    report_parser = add_command(
        "report", _report_command, settings_parser, output_parser
    )
    report_parser.add_argument("plan", choices=all_plans(), metavar="report")
    report_parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="the snapshot"
    )
    return parser


def _list_command(options: argparse.Namespace) -> None:
    """List all jobs, tables and reports."""

    def print_section(title: str, functions: Mapping[str, Callable]) -> None:
        print(title)
        for name, function in functions.items():
            print(f"  {name:31} {inspect.getdoc(function).splitlines()[0]}")

    print_section("Jobs, for the run command:", JOBS)
    print("\nTables, for the show command:", *sorted(TABLES), sep="\n  ")
    print_section("\nReports and replays, for the report command:", all_plans())


def _run(options: argparse.Namespace) -> None:
    """Run a job against live topics, folders and tables."""
    job = JOBS[options.job]
    overrides = [*options.set, "stream.drain=true"] if options.drain else options.set
    settings = load_settings(options.settings, overrides)
    date_kwargs = {"dates": options.date} if options.date else {}
    if date_kwargs and "dates" not in inspect.signature(job).parameters:
        raise SettingsError(f"{options.job} takes no --date")
    result = job(_create_spark_session(options.job), settings, **date_kwargs)
    log.info("%s ended%s", options.job, "" if result is None else f": {result}")


def _show_command(options: argparse.Namespace) -> None:
    """Show or export a table maintained by a job."""
    settings = load_settings(options.settings, options.set)
    _write_or_show(
        TABLES[options.table](_create_spark_session(options.table), settings), options
    )


def _report_command(options: argparse.Namespace) -> None:
    """Run a report, or replay a job, on a snapshot."""
    plan = all_plans()[options.plan]
    settings = load_settings(options.settings, options.set)
    # A report may define its own defaults, so pass only the settings sections that were changed.
    overrides = {
        name: getattr(settings, name)
        for name in {"windows", "limits"} & inspect.signature(plan).parameters.keys()
        if getattr(settings, name) != getattr(Settings(), name)
    }
    _write_or_show(
        plan(_create_spark_session(options.plan), options.data, **overrides), options
    )


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=False)


def _create_spark_session(name: str) -> SparkSession:
    """Create a Spark session and make SIGINT and a scheduler's SIGTERM stop streams gracefully."""
    spark = open_session(name)
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, signal.default_int_handler)
    return spark
