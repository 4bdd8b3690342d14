"""Command-line interface: `lendlake NAME --source FOLDER [options]`.

Each query is a subcommand, and its keyword arguments are that subcommand's options. The as-of date
for reports defaults to today.
"""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Mapping, Sequence
from datetime import date
from types import UnionType
from typing import get_args, get_origin

from lendlake.catalog import Query, all_queries
from lendlake.operators.statuses import RefusedError
from lendlake.policy import DEFAULT_AS_OF
from lendlake.session import build_session
from lendlake.sources.snapshot import MissingTableError
from lendlake.sources.tables import SchemaError
from lendlake.streaming.runner import TriggerSettings


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Query] | None = None
) -> None:
    """Run one of `queries` (default: the full catalog) and write or show its result."""
    options = vars(build_parser(queries).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lendlake").setLevel(logging.INFO)
    query, source, output = map(options.pop, ("query", "source", "output"))
    if "every" in options:
        options["pace"] = TriggerSettings(
            options.pop("files_per_batch"), options.pop("every")
        )
    try:
        result = query(build_session(), source, **options)
    except (MissingTableError, RefusedError, SchemaError) as error:
        raise SystemExit(f"lendlake: {error.args[0]}") from error
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def build_parser(queries: Mapping[str, Query] | None = None) -> ArgumentParser:
    """Build an argument parser with one subcommand per query."""
    parser = ArgumentParser(
        prog="lendlake", description="Run a report or job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in (queries or all_queries()).items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        _add_options(subparser, query)
    return parser


def _add_options(parser: ArgumentParser, query: Query) -> None:
    parser.set_defaults(query=query)
    parser.add_argument("--source", required=True, help="folder with the input tables")
    parser.add_argument(
        "--output", help="new folder for the result; without it, a sample is shown"
    )
    for parameter in list(inspect.signature(query).parameters.values())[2:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        arg_type = parameter.annotation
        if isinstance(arg_type, UnionType):
            arg_type = get_args(arg_type)[0]
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        if parameter.default == DEFAULT_AS_OF:
            kwargs["default"] = "today"
        if parameter.name == "target":
            parser.add_argument(
                flag, required=True, help="folder that the job publishes to"
            )
        elif arg_type is TriggerSettings:
            parser.add_argument(
                "--files-per-batch", type=int, help="largest micro-batch"
            )
            parser.add_argument(
                "--every", help="keep polling at this interval, like '1 minute'"
            )
        elif arg_type is bool:
            parser.add_argument(flag, action="store_true")
        elif get_origin(arg_type) is Sequence:
            parser.add_argument(flag, nargs="+", **kwargs)
        else:
            parser.add_argument(
                flag, type=_parse_date if arg_type is date else arg_type, **kwargs
            )


def _parse_date(text: str) -> date:
    try:
        return date.today() if text == "today" else date.fromisoformat(text)
    except ValueError:
        raise ArgumentTypeError(
            f"{text!r} is neither a date like 2024-01-15 nor 'today'"
        ) from None
