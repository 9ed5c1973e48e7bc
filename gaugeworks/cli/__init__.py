"""Command-line interface: run any job on the Parquet tables, or common jobs on raw files and streaming sources."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gaugeworks.cli import files, models, streams, tables
from gaugeworks.cli.commands import Command, summary
from gaugeworks.jobs.catalogue import all_jobs
from gaugeworks.reporting import LOGGER
from gaugeworks.session import build_session

COMMANDS = {
    member.name: member
    for module in (tables, files, models, streams)
    for member in vars(module).values()
    if isinstance(member, Command)
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gaugeworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    list_parser = subparsers.add_parser(
        "list", help="List the jobs that the run command knows, or describe one."
    )
    list_parser.add_argument("job", nargs="?", choices=all_jobs(), metavar="job")
    for name, command in COMMANDS.items():
        command_parser = subparsers.add_parser(
            name, help=summary(command.run), description=command.run.__doc__
        )
        for option in command.options:
            command_parser.add_argument(option.name, **option.settings)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given Spark session or a new one, logging job metrics to stderr."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(tables.describe_job(args.job) if args.job else tables.list_jobs())
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    LOGGER.setLevel(logging.INFO)
    COMMANDS[args.command].run(
        spark or build_session(f"gaugeworks {args.command}"), args
    )
