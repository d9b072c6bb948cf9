"""Command-line interface: ``python -m offblock <command> --help``.

Each command is a ``run_<command>`` function in one of the ``*_commands`` modules. Its parameters
after ``spark`` become CLI options, as defined in ``options.OPTIONS``, and are required unless they
have a default. Validation commands return whether their checks passed.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

import offblock
from offblock.cli import (
    analysis_commands,
    model_commands,
    staging_commands,
    stream_commands,
    warehouse_commands,
)
from offblock.cli.options import OPTIONS, STORE_OPTIONS
from offblock.errors import OffblockError
from offblock.session import build_session
from offblock.sources.tables import Store

_COMMAND_MODULES = (
    staging_commands,
    warehouse_commands,
    analysis_commands,
    model_commands,
    stream_commands,
)
COMMANDS = {
    name.removeprefix("run_").replace("_", "-"): handler
    for module in _COMMAND_MODULES
    for name, handler in vars(module).items()
    if name.startswith("run_")
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="offblock", description=offblock.__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for parameter in list(inspect.signature(handler).parameters.values())[1:]:
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=is_required,
                default=None if is_required else parameter.default,
                **OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 (success), 1 (failed check) or 2 (bad input)."""
    args = vars(build_parser().parse_args(argv))
    handler = COMMANDS[args.pop("command")]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(offblock.__name__).setLevel(logging.INFO)
    spark = spark or build_session()
    stores = {
        name: Store(spark, args[name]) for name in STORE_OPTIONS if args.get(name)
    }
    try:
        return 1 if handler(spark, **args | stores) is False else 0
    except OffblockError as error:
        print(f"offblock: {error}", file=sys.stderr)
        return 2
