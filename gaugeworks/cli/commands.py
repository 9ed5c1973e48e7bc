"""Declaring a command, and the options that several commands share."""

import inspect
import json
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from gaugeworks.sources.jdbc import Database

Runner = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class Option:
    """The arguments of one call of ``add_argument``."""

    name: str
    settings: Mapping[str, object]


@dataclass(frozen=True)
class Command:
    """A function of the session and the parsed options. Its docstring is the command's help."""

    name: str
    run: Runner
    options: Sequence[Option]


def option(name: str, meaning: str, **settings: object) -> Option:
    """An option whose help states its default."""
    default = " (default: %(default)s)" if settings.get("default") else ""
    return Option(name, {"help": meaning + default, **settings})


def command(*options: Option) -> Callable[[Runner], Command]:
    """Make a function the command of the same name."""
    return lambda run: Command(run.__name__.replace("_", "-"), run, options)


def summary(function: Callable) -> str:
    """The first line of a docstring."""
    return inspect.getdoc(function).splitlines()[0]


def _name_and_value(text: str) -> tuple[str, object]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected name=value, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def key_value_option(meaning: str) -> Option:
    """``--set name=value ...``, where a value is JSON or else plain text."""
    return option(
        "--set",
        meaning,
        type=_name_and_value,
        nargs="+",
        default=[],
        metavar="name=value",
    )


def database(args: Namespace) -> Database:
    """The database given by ``--url`` and ``--properties``."""
    return Database(
        args.url, json.loads(args.properties.read_text()) if args.properties else {}
    )


INPUT_OPTION = option(
    "--input", "files, folders or patterns to read", nargs="+", required=True
)
OUTPUT_OPTION = option("--output", "a new folder for the result", required=True)
PROPERTIES_OPTION = option(
    "--properties",
    "a JSON file of connection properties such as user and password",
    type=Path,
)
