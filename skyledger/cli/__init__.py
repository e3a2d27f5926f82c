"""Collect weather readings, store them by position and time, and report on them.

A TABLE is a folder, or ``db:NAME`` for a table in the database configured by SKYLEDGER_JDBC_URL,
SKYLEDGER_JDBC_USER, SKYLEDGER_JDBC_PASSWORD and SKYLEDGER_JDBC_DRIVER. The weather API
access key is read from SKYLEDGER_ACCESS_KEY.
"""

import inspect
import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from skyledger.cli.commands import COMMANDS
from skyledger.cli.options import OPTIONS, Invocation
from skyledger.plans.catalog import QUERIES
from skyledger.session import build_session


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    formatter_kwargs = {"formatter_class": RawDescriptionHelpFormatter}
    parser = ArgumentParser(
        "skyledger", description=__doc__.replace("``", ""), **formatter_kwargs
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        help_kwargs = {
            "help": _docstring_summary(command.action),
            "description": inspect.getdoc(command.action),
        }
        subparser = subparsers.add_parser(name, **help_kwargs, **formatter_kwargs)
        subparser.set_defaults(action=command.action)
        for option in (*command.required, *command.optional):
            subparser.add_argument(
                f"--{option}", required=option in command.required, **OPTIONS[option]
            )
    subparsers.choices["query"].epilog = "\n".join(
        f"{name}\n    {_docstring_summary(query)}" for name, query in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    args.action(Invocation(build_session(), args))
