"""Validated loads, audits and exports of delimited data on Apache Spark.

Exit status: 0 on success; 1 if the job was rejected or failed; 2 for invalid arguments;
3 if the job completed, but a file exceeded its error budget or an expected file is missing.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from loadwright.cli.commands import COMMANDS
from loadwright.cli.run import ARGUMENTS, COMMON_ARGUMENTS, Run
from loadwright.config import ConfigError
from loadwright.plans.loading.resends import BackOutError
from loadwright.storage.exports import IncompleteExportError
from loadwright.storage.results import UnknownStatementError
from loadwright.storage.warehouse import TableMismatchError

logger = logging.getLogger(__name__)

EXIT_REJECTED = 1
EXIT_NEEDS_ATTENTION = 3

_HANDLED_ERRORS = (
    BackOutError,
    FileExistsError,
    IncompleteExportError,
    TableMismatchError,
    UnknownStatementError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loadwright").setLevel(logging.INFO)
    try:
        context = Run(options)
        context.present(options.command(context))
        problems = context.problems()
    except ConfigError as error:
        parser.error(str(error))
    except _HANDLED_ERRORS as error:
        logger.error("%s: %s", type(error).__name__, error)
        return EXIT_REJECTED
    for problem in problems:
        logger.warning(problem)
    return EXIT_NEEDS_ATTENTION if problems else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadwright", description=__doc__)
    for flag, kwargs in COMMON_ARGUMENTS.items():
        parser.add_argument(flag, **kwargs)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in COMMANDS.items():
        name = handler.__name__.strip("_").replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser
