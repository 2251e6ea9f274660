"""Command-line interface: one subcommand per job, with the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace
from functools import partial
from types import ModuleType
from typing import Any

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame

from lagwood.models.errors import (
    MissingInputs,
    MissingModel,
    NoTrainingRows,
    TooManyFeatures,
)
from lagwood.plans import (
    archives,
    comparisons,
    exploration,
    features,
    feeds,
    releases,
    runs,
    samples,
    serving,
    streams,
    training,
    uploads,
)
from lagwood.session import create_session
from lagwood.sources.outputs import Outputs
from lagwood.sources.tables import SchemaError

_JOB_MODULES = (
    uploads,
    feeds,
    features,
    exploration,
    samples,
    training,
    comparisons,
    serving,
    releases,
    runs,
    archives,
    streams,
)
# Errors caused by invalid input. These exit with a message instead of a traceback.
_INPUT_ERRORS = (
    AnalysisException,
    FileNotFoundError,
    MissingInputs,
    MissingModel,
    NoTrainingRows,
    SchemaError,
    SparkRuntimeException,
    TooManyFeatures,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions with the signature ``(spark, data_dir, ...) -> DataFrame``."""

    def is_job(func: Callable) -> bool:
        signature = inspect.signature(func)
        has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
        return has_job_params and signature.return_annotation == "DataFrame"

    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func) and func.__module__ == module.__name__
        if not name.startswith("_") and is_job(func)
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run a job, show its first rows and save the full result if an output directory is set."""
    args = _build_parser(modules).parse_args(argv)
    job = discover_jobs(modules)[args.job]

    logging.basicConfig(format="%(message)s")
    logging.getLogger("lagwood").setLevel(logging.INFO)
    spark = create_session(args.master)
    spark.sparkContext.setLogLevel(args.log_level)
    try:
        result = job(spark, **_job_arguments(job, vars(args)))
    except _INPUT_ERRORS as error:
        raise SystemExit(f"{args.job}: {error}") from error
    if args.output_dir:
        result = (
            Outputs(spark, args.output_dir).subfolder("results").table(args.job, result)
        )
    result.show(args.show, truncate=False)


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lagwood", description="Run one job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output-dir", help="folder for everything that the job writes"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless the submit command sets it"
        )
        subparser.add_argument(
            "--log-level", default="ERROR", help="level of Spark's own log"
        )
        subparser.add_argument(
            "--show", type=int, default=10, help="number of result rows to print"
        )
        for parameter, default in _get_job_defaults(job).items():
            if parameter not in ("data_dir", "output_dir"):
                _build_job_arguments(subparser, parameter, default)
    return parser


def _get_job_defaults(job: Callable) -> dict[str, Any]:
    """Map each job parameter after ``spark`` to its default value."""
    _, *parameters = inspect.signature(job).parameters.values()
    return {parameter.name: parameter.default for parameter in parameters}


def _build_job_arguments(
    parser: argparse.ArgumentParser, name: str, default: Any
) -> None:
    """Add a CLI option for a parameter, or one option per field for a config dataclass."""
    add_argument = partial(parser.add_argument, "--" + name.replace("_", "-"))
    add_optional = partial(add_argument, default=default, help="default: %(default)s")
    if is_dataclass(default):
        for field, value in asdict(default).items():
            _build_job_arguments(parser, field, value)
    elif default is inspect.Parameter.empty:
        add_argument(required=True)
    elif isinstance(default, bool):
        add_optional(action=argparse.BooleanOptionalAction)
    elif isinstance(default, tuple):
        add_optional(type=lambda text: tuple(text.split(",")))
    else:
        add_optional(type=str if default is None else type(default))


def _job_arguments(job: Callable, options: dict[str, Any]) -> dict[str, Any]:
    def resolve_value(name: str, default: Any) -> Any:
        if is_dataclass(default):
            return replace(
                default, **{field: options[field] for field in asdict(default)}
            )
        return options[name]

    return {
        name: resolve_value(name, default)
        for name, default in _get_job_defaults(job).items()
    }
