"""Helpers for declaring CLI commands and their shared options."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.ingest.loader import FILE_PATTERN
from tillhouse.models.selection import SalesFilter
from tillhouse.schemas import RAW_SCHEMAS

Option = Callable[[ArgumentParser], object]


class UsageError(Exception):
    """Raised when a command's options are invalid or incompatible."""


@dataclass(frozen=True)
class Command:
    """A CLI subcommand. Its action's docstring is used as the help text."""

    name: str
    action: Callable[[Namespace], None]
    options: Sequence[Option] = ()

    @property
    def summary(self) -> str:
        return get_docstring_summary(self.action)

    def configure(self, parser: ArgumentParser) -> None:
        """Register the command's options and action on its parser."""
        for add_option in self.options:
            add_option(parser)
        parser.set_defaults(action=self.action)


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def option(name: str, description: str, **kwargs: Any) -> Option:
    """Declare an argument or option, forwarding ``kwargs`` to ``ArgumentParser.add_argument``."""
    return lambda parser: parser.add_argument(name, help=description, **kwargs)


def assignment(text: str) -> tuple[str, str]:
    """Parse ``NAME=VALUE`` into a ``(name, value)`` pair."""
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


FILE_OPTIONS = (
    option(
        "--file-pattern",
        "how the files are named (default: %(default)s)",
        default=FILE_PATTERN,
    ),
    option(
        "--file",
        "load one table from a file of another name; may be repeated",
        metavar="TABLE=FILE",
        type=assignment,
        action="append",
        default=[],
    ),
)
SELECTION_OPTIONS = (
    option(
        "--start", "the first purchase date, as yyyy-mm-dd", type=date.fromisoformat
    ),
    option("--end", "the last purchase date", type=date.fromisoformat),
    option(
        "--state",
        "a customer state; may be repeated (default: all)",
        action="append",
        default=[],
    ),
)
OUTPUT_OPTIONS = (
    option(
        "--output",
        "write the whole result to this new Parquet folder instead of printing it",
        metavar="FOLDER",
    ),
    option(
        "--rows", "how many rows to print (default: %(default)s)", type=int, default=100
    ),
)


def parse_file_mapping(args: Namespace) -> dict[str, str]:
    """Map file names to table names. Overriding a file name does not change the table load order."""
    file_by_table = {
        table: args.file_pattern.replace("{table}", table) for table in RAW_SCHEMAS
    } | dict(args.file)
    if len(set(file_by_table.values())) < len(file_by_table):
        raise UsageError("every table needs a file of its own")
    return {file: table for table, file in file_by_table.items()}


def parse_selection(args: Namespace) -> SalesFilter:
    """Build a date and state filter from the ``SELECTION_OPTIONS`` arguments."""
    try:
        return SalesFilter(args.start, args.end, tuple(args.state))
    except ValueError as error:
        raise UsageError(error) from error


def output_result(df: DataFrame, args: Namespace) -> None:
    """Write a result to Parquet or print it, according to the ``OUTPUT_OPTIONS`` arguments."""
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
