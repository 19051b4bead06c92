"""Command-line interface: ``python -m plantfeed JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import re
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from types import NoneType
from typing import Literal, get_args, get_origin

from plantfeed.jobs import all_jobs, job_options
from plantfeed.kinds import KIND_NAMES, KINDS, Kind
from plantfeed.operators.hours import HourRange
from plantfeed.session import build_session
from plantfeed.sources.curated_zone import BatchExistsError

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def _parse_kind(text: str) -> Kind:
    if text not in KIND_NAMES:
        raise argparse.ArgumentTypeError(f"{text!r} is none of {', '.join(KIND_NAMES)}")
    return KINDS[KIND_NAMES.index(text)]


def _parse_hour_range(text: str) -> HourRange:
    try:
        return HourRange.parse(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_duration(text: str) -> timedelta:
    if not (match := re.fullmatch(r"(\d+)([smhd])", text)):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration such as 30s, 90m, 6h or 2d"
        )
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def _parse_mapping(text: str) -> dict[str, str]:
    """Parse comma-separated ``KEY=VALUE`` pairs.

    Values may contain commas and equals signs, as HTTP headers do, but a comma followed by
    ``KEY=`` starts a new pair.
    """
    return dict(pair.split("=", 1) for pair in re.split(r",(?=[\w@-]+=)", text))


# argparse settings for each option type. Options of other types can only be set from Python.
_OPTION_TYPES = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    datetime: {"type": datetime.fromisoformat, "metavar": "yyyy-MM-ddTHH:mm"},
    timedelta: {"type": _parse_duration, "metavar": "DURATION"},
    HourRange: {"type": _parse_hour_range, "metavar": "yyyy-MM-dd_HH[..yyyy-MM-dd_HH]"},
    Kind: {"type": _parse_kind, "metavar": "|".join(KIND_NAMES)},
    Sequence[str]: {"nargs": "+"},
    Mapping[str, str]: {"type": _parse_mapping, "metavar": "KEY=VALUE,..."},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword arguments as options."""
    parser = argparse.ArgumentParser(
        prog="plantfeed", description="Run a telemetry job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, function in all_jobs().items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save", metavar="DIR", help="store the result as new Parquet"
        )
        for option in job_options(name):
            _add_option(subparser, option)
    return parser


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    annotation = option.annotation
    if NoneType in get_args(annotation):
        annotation = get_args(annotation)[0]
    is_choice = get_origin(annotation) is Literal
    kwargs = (
        {"choices": get_args(annotation)}
        if is_choice
        else _OPTION_TYPES.get(annotation)
    )
    if kwargs is not None:
        flag = f"--{option.name.replace('_', '-')}"
        required = option.default is option.empty
        parser.add_argument(
            flag, required=required, default=argparse.SUPPRESS, **kwargs
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv``, then save its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    name, data_dir, output_path = (
        options.pop(key) for key in ("job", "data_dir", "save")
    )
    try:
        result = all_jobs()[name](build_session(), data_dir, **options)
    except BatchExistsError as error:
        raise SystemExit(f"plantfeed: {error}") from error
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()
