"""Command-line interface: ``python -m taxaspark <command> --help``.

Each command is a function that takes a SparkSession and keyword arguments. Its name, docstring and annotated parameters
define the subcommand's name, help text and options. Its return value is printed as a single line of JSON.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from taxaspark.cli import batch, maintenance, streams
from taxaspark.session import build_session

COMMANDS = (*batch.COMMANDS, *maintenance.COMMANDS, *streams.COMMANDS)


def _add_command(subparsers, command: Callable) -> None:
    summary = inspect.getdoc(command)
    parser = subparsers.add_parser(
        command.__name__.replace("_", "-"), help=summary, description=summary
    )
    parser.set_defaults(command=command)
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        arg_type, help_text = get_args(parameter.annotation)
        flag = f"--{parameter.name.replace('_', '-')}"
        if arg_type is bool:
            parser.add_argument(flag, action="store_true", help=help_text)
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=arg_type, required=True, help=help_text)
        else:
            full_help = (
                help_text
                if parameter.default is None
                else f"{help_text} (default: %(default)s)"
            )
            parser.add_argument(
                flag, type=arg_type, default=parameter.default, help=full_help
            )


def build_parser(
    program: str = "taxaspark",
    description: str = "Spark jobs for species, specimen and genome data.",
    commands: Sequence[Callable] = COMMANDS,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands:
        _add_command(subparsers, command)
    return parser


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Parse the arguments, run the selected command in a SparkSession, and print its counts as JSON."""
    options = vars(parser.parse_args(argv))
    if (
        "run_id" in options
        and not options["run_id"]
        and (options.get("table") or options.get("gate"))
    ):
        parser.error(
            "--run-id is required when a table is written; repeat it to restart the run"
        )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("taxaspark").setLevel(logging.INFO)
    command = options.pop("command")
    spark = build_session(f"taxaspark {command.__name__}", options.pop("master"))
    print(json.dumps(command(spark, **options) or {}))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command specified by the command-line arguments."""
    run_command(build_parser(), argv)
