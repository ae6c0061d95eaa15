"""Run a built-in job: ``python -m emberline JOB DATA_DIR [--output FOLDER] [--set NAME=VALUE ...]``."""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from emberline import plans
from emberline.session import get_session

Jobs = dict[str, Callable[[SparkSession, str], DataFrame]]

# Parsers for job keyword arguments given on the command line, keyed by type annotation.
_ARG_PARSERS = {
    "int": int,
    "float": float,
    "str": str,
    "dt.date": dt.date.fromisoformat,
    "dt.datetime": dt.datetime.fromisoformat,
}


def _is_job(name: str, func: Callable) -> bool:
    required_params = [
        p.name
        for p in inspect.signature(func).parameters.values()
        if p.default is p.empty
    ]
    return required_params == ["spark", "data_dir"] and not name.startswith(
        ("_", "read_")
    )


def get_module_jobs(module: ModuleType) -> Jobs:
    """Return a module's jobs by name: public functions requiring only ``(spark, data_dir)``, excluding ``read_*``."""
    return {
        name: job
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if _is_job(name, job)
    }


def discover_jobs() -> Jobs:
    """Collect the jobs from every module in ``emberline.plans``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        jobs.update(get_module_jobs(importlib.import_module(module_info.name)))
    return jobs


def _parse_job_kwargs(job: Callable, assignments: Sequence[str]) -> dict[str, Any]:
    optional_params = list(inspect.signature(job).parameters.values())[2:]
    parsers = {
        p.name: _ARG_PARSERS[p.annotation]
        for p in optional_params
        if p.annotation in _ARG_PARSERS
    }
    raw_values = dict(assignment.partition("=")[::2] for assignment in assignments)
    if unknown := sorted(raw_values.keys() - parsers.keys()):
        raise ValueError(
            f"{job.__name__} has no setting {', '.join(unknown)}; it has: {', '.join(parsers) or 'none'}"
        )
    return {name: parsers[name](raw_value) for name, raw_value in raw_values.items()}


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    jobs = jobs or discover_jobs()
    summaries = [
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}"
        for name, job in sorted(jobs.items())
    ]
    parser = argparse.ArgumentParser(
        prog="emberline",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=sorted(jobs), metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument(
        "data_dir", help="the folder that holds the input tables as <name>.parquet"
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless Spark's own settings name one"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting of the job",
    )
    args = parser.parse_args(argv)
    try:
        job_kwargs = _parse_job_kwargs(jobs[args.job], args.set)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("emberline").setLevel(logging.INFO)
    result_df = jobs[args.job](get_session(args.master), args.data_dir, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
