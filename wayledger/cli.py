"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from types import UnionType
from typing import get_args

from pyspark.sql.functions import col

from wayledger.plans.catalog import JOBS
from wayledger.session import build_session

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as 90s, 15m, 36h or 3d."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_OPTION_TYPES = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    datetime: {"type": instant},
    timedelta: {"type": duration},
    Sequence[str]: {"nargs": "*"},
}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wayledger", description="Run a job over a folder of raw tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        summary = inspect.getdoc(job)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("data_dir", help="folder with the raw tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        _add_job_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run the selected job. Return exit code 1 if the result is a test report containing an error."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("save")
    logging.basicConfig()
    logging.getLogger("wayledger").setLevel(logging.INFO)

    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(50, truncate=False)
    is_test_report = {"test", "outcome"} <= set(result_df.columns)
    return int(
        is_test_report and not result_df.filter(col("outcome") == "error").isEmpty()
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, annotation, default in _job_options(job):
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help="default: %(default)s",
            **_OPTION_TYPES[
                (
                    get_args(annotation)[0]
                    if isinstance(annotation, UnionType)
                    else annotation
                )
            ],
        )


def _job_options(job: Callable) -> Iterator[tuple[str, type, object]]:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.kind is parameter.VAR_KEYWORD:
            (options_type,) = get_args(parameter.annotation)
            yield from (
                (name, annotation, None)
                for name, annotation in options_type.__annotations__.items()
            )
        else:
            yield parameter.name, parameter.annotation, parameter.default
