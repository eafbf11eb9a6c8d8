"""Command-line interface for running a job on a data directory."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import is_dataclass, replace
from datetime import date
from types import UnionType
from typing import Any, get_args, get_type_hints

from nextclose.jobs import Job, Output, all_jobs
from nextclose.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show the first rows of its result."""
    jobs = all_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        options = parse_job_options(job, args.set)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(message)s")
    logging.getLogger("nextclose").setLevel(logging.INFO)
    spark = build_session(args.master)
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, args.data, output_dir=args.output, **options)
    else:
        result = job(spark, args.data, **options)
        if args.output:
            result = Output(spark, args.output).table(args.job, result)
    result.show(args.show, truncate=False)


def parse_job_options(job: Job, overrides: Sequence[str]) -> dict[str, Any]:
    """Parse overrides like ``bins=10`` or ``study.start=2020-01-01`` into job keyword arguments."""
    option_types = _option_types(job)
    options: dict[str, Any] = {}
    field_overrides: dict[str, dict[str, Any]] = {}
    for override in overrides:
        key, _, raw_value = override.partition("=")
        if key not in option_types:
            valid_keys = ", ".join(option_types) or "none"
            raise ValueError(
                f"{job.__name__} has no option {key!r}; its options: {valid_keys}"
            )
        try:
            value = _parse_value(raw_value, option_types[key])
        except ValueError as error:
            raise ValueError(f"{key}: {error}") from None
        name, _, field = key.partition(".")
        if field:
            field_overrides.setdefault(name, {})[field] = value
        else:
            options[name] = value
    for name, values in field_overrides.items():
        options[name] = replace(
            inspect.signature(job).parameters[name].default, **values
        )
    return options


def _option_types(job: Job) -> dict[str, Any]:
    types = {}
    for name, hint in get_type_hints(job).items():
        if is_dataclass(hint):
            types |= {
                f"{name}.{field}": type_
                for field, type_ in get_type_hints(hint).items()
            }
        elif name not in ("spark", "data_dir", "output_dir", "return"):
            types[name] = hint
    return types


def _parse_value(text: str, type_: Any) -> Any:
    """Parse a number, string or date. Also supports optional types and comma-separated lists."""
    if isinstance(type_, UnionType):
        return _parse_value(text, get_args(type_)[0])
    if get_args(type_):
        return tuple(
            _parse_value(item, get_args(type_)[0]) for item in text.split(",") if item
        )
    return type_.fromisoformat(text) if issubclass(type_, date) else type_(text)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="nextclose",
        description="Run one job on the Parquet tables of a data folder.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", help="folder to publish to")
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit supplies it"
    )
    parser.add_argument("--show", type=int, default=20, help="number of rows to print")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="set an option of the job, such as study.start=2020-01-01 or settings.rounds=200",
    )
    return parser
