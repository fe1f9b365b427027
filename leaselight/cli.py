"""Command-line interface: ``python -m leaselight <command> --input <folder> ...``.

Every public function in the jobs, streaming, plans, audits, reports and models packages is exposed
as a command, with its parameters as options.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from types import NoneType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

import leaselight
from leaselight import audits, jobs, models, plans, reports, streaming
from leaselight.policy import BillingPolicy
from leaselight.session import build_session
from leaselight.sources import InputError, catalog_source

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (jobs, streaming, plans, audits, reports, models)
    for name in package.__all__
    if inspect.isfunction(getattr(package, name))
}

# Required for jobs that write output, so that a scheduled run cannot fall back to default dates.
_RUN_PARAMETERS = (
    "as_of",
    "run_date",
    "run_dates",
    "run_times",
    "first_day",
    "last_day",
    "load_ends",
)


def _load_policy_file(path: str) -> BillingPolicy:
    try:
        return BillingPolicy.from_settings(json.loads(Path(path).read_text("utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


# Maps each option type to its argparse converter and metavar.
_OPTION_TYPES: dict[type, tuple[Callable[[str], Any], str]] = {
    int: (int, "N"),
    str: (str, "TEXT"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM"),
    BillingPolicy: (_load_policy_file, "JSON_FILE"),
}


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: Any, required: bool
) -> None:
    flag = "--" + name.replace("_", "-")
    if type_hint is bool:
        parser.add_argument(flag, action="store_true")
        return
    value_type = next(
        (arg for arg in get_args(type_hint) if arg is not NoneType), type_hint
    )
    converter, metavar = _OPTION_TYPES[value_type]
    nargs = "+" if get_origin(type_hint) is Sequence else None
    parser.add_argument(
        flag, type=converter, metavar=metavar, nargs=nargs, required=required
    )


def _add_command(
    parser: argparse.ArgumentParser, command: Callable[..., DataFrame]
) -> None:
    type_hints = get_type_hints(command)
    writes_output = "output_dir" in type_hints
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--input", metavar="FOLDER", help="folder of <table>.parquet"
    )
    source_group.add_argument(
        "--database", metavar="NAME", help="catalog database with the tables"
    )
    parser.add_argument(
        "--result", metavar="FOLDER", help="new folder for the result, as Parquet"
    )
    if writes_output:
        parser.add_argument("--output-dir", metavar="FOLDER", required=True)
    if "pace" in type_hints:
        _add_option(parser, "files_per_batch", int, required=False)
        _add_option(parser, "poll_every", str, required=False)
    for name, type_hint in type_hints.items():
        if name not in ("spark", "source", "output_dir", "pace", "return"):
            _add_option(
                parser,
                name,
                type_hint,
                required=writes_output and name in _RUN_PARAMETERS,
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="leaselight", description=leaselight.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        _add_command(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The result is saved if ``--result`` is given, and previewed otherwise."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    result_dir = options.pop("result", None)
    trigger_options = {
        key: options.pop(key)
        for key in ("files_per_batch", "poll_every")
        if key in options
    }
    if trigger_options:
        options["pace"] = streaming.Pace(**trigger_options)
    spark = build_session(f"leaselight {name}")
    source = options.pop("input", None) or catalog_source(
        spark, options.pop("database")
    )
    try:
        result = COMMANDS[name](spark, source, **options)
    except InputError as error:
        print(f"leaselight {name}: {error}", file=sys.stderr)
        return 1
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show()
    return 0
