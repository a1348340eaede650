"""The command line: ``python -m starhouse <job> --source-dir ... [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from starhouse.session import build_session

JOB_PACKAGES = (
    "plans",
    "quality",
    "reports",
    "streaming",
    "upkeep",
    "models",
    "recipes",
)

_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def find_jobs(
    packages: Sequence[str] = JOB_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Discover all jobs, keyed by name. A job is a public function that takes a Spark session and a directory."""
    jobs = {}
    for package_name in packages:
        package = importlib.import_module(f"starhouse.{package_name}")
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for job in vars(importlib.import_module(module.name)).values():
                if _is_job_function(job) and job.__module__ == module.name:
                    jobs[job.__name__] = job
    return jobs


def _is_job_function(candidate: object) -> bool:
    if not inspect.isfunction(candidate) or candidate.__name__.startswith("_"):
        return False
    signature = inspect.signature(candidate)
    match list(signature.parameters):
        case ["spark", dir_param, *_]:
            return (
                dir_param.endswith("_dir")
                and signature.return_annotation == "DataFrame"
            )
    return False


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each job parameter whose type can be parsed from a string."""
    hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        value_type = (typing.get_args(hints[name]) or [hints[name]])[0]
        if value_type in _PARSERS:
            is_list = typing.get_origin(hints[name]) is Sequence
            default = (
                " ".join(map(str, parameter.default)) if is_list else parameter.default
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=_PARSERS[value_type],
                nargs="*" if is_list else None,
                required=default is parameter.empty,
                default=argparse.SUPPRESS,
                help=(
                    None
                    if default in (None, parameter.empty)
                    else f"default: {default}"
                ),
            )


def main(
    arguments: Sequence[str] | None = None, packages: Sequence[str] = JOB_PACKAGES
) -> None:
    """Run a job and either preview its result or write it to Parquet."""
    parser = argparse.ArgumentParser(prog="starhouse", description=main.__doc__)
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in find_jobs(packages).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--output", help="a new folder for the result, as Parquet"
        )
        subparser.add_argument(
            "--expect-empty",
            action="store_true",
            help="exit with an error if the result has rows",
        )
        _add_job_options(subparser, job)

    options = vars(parser.parse_args(arguments))
    job = options.pop("job")
    output = options.pop("output")
    expect_empty = options.pop("expect_empty")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starhouse").setLevel(logging.INFO)
    spark = build_session()
    result_df = job(spark, **options)
    if output:
        result_df.write.parquet(output)
        result_df = spark.read.parquet(output)
    else:
        result_df.show(50, truncate=60)
    if expect_empty and not result_df.isEmpty():
        parser.exit(1, f"{job.__name__} found rows.\n")
