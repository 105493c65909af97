"""Command-line interface: ``python -m tallyworks COMMAND --option value ...``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyworks import plans
from tallyworks.session import build_session


def get_commands() -> dict[str, Callable]:
    """Import all plan modules and return the registered commands by name."""
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        importlib.import_module(module.name)
    return plans.COMMANDS


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    kwargs: dict = (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": arg_type}
    )
    if typing.get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "+"
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    elif parameter.default is not None:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command and one option per parameter after the SparkSession."""
    parser = argparse.ArgumentParser(
        prog="tallyworks", description="Run an analytics job on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in sorted(get_commands().items()):
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result",
            help="write the main result to this new Parquet folder instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. For a streaming query, block until it terminates."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    output_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = get_commands()[name](build_session(name), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(50, truncate=60)
