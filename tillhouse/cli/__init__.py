"""Command-line interface. Commands exit with status 1 on data errors so schedulers can detect the failure."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from tillhouse import __version__
from tillhouse.cli import job_commands, warehouse_commands
from tillhouse.cli.options import Command, UsageError
from tillhouse.errors import DataError
from tillhouse.plans.refresh import RefreshFailed

log = logging.getLogger("tillhouse")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a Tillhouse command and return its exit status."""
    commands = (*warehouse_commands.COMMANDS, *job_commands.COMMANDS)
    return dispatch(
        "tillhouse", "An order-data warehouse on Apache Spark.", commands, arguments
    )


def dispatch(
    program: str,
    description: str,
    commands: Sequence[Command],
    arguments: Sequence[str] | None,
) -> int:
    """Parse the arguments, run the selected subcommand and return its exit status."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        command.configure(
            subparsers.add_parser(
                command.name, help=command.summary, description=command.summary
            )
        )
    parsed_args = parser.parse_args(arguments)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        parsed_args.action(parsed_args)
    except UsageError as error:
        parser.error(str(error))
    except (AnalysisException, DataError, RefreshFailed) as error:
        log.error("%s", error)
        return 1
    return 0
