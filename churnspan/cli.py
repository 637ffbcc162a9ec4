"""Command-line interface: ``python -m churnspan JOB --input DIR [--output DIR]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import is_dataclass
from datetime import date
from types import ModuleType, UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from churnspan.plans import (
    features,
    live,
    monitoring,
    preparation,
    regression,
    runs,
    scoring,
    survival,
    training,
)
from churnspan.sources.storage import work_scope

_MODULES = (
    features,
    preparation,
    survival,
    regression,
    training,
    scoring,
    monitoring,
    runs,
    live,
)

# Maps the type annotation of a job parameter to its argparse settings.
_PARSERS = {
    **{arg_type: {"type": arg_type} for arg_type in (int, float, str)},
    **{
        tuple[arg_type, ...]: {"type": arg_type, "nargs": "*"}
        for arg_type in (int, str)
    },
    date: {"type": date.fromisoformat},
    bool: {"action": argparse.BooleanOptionalAction},
}


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` that take ``spark`` and ``data_dir`` and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        if inspect.signature(function).return_annotation is DataFrame
    }


def main(
    arguments: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    parsed_args = vars(_build_parser(modules).parse_args(arguments))
    job = discover_jobs(modules)[parsed_args["job"]]
    output_dir = parsed_args["output_dir"]
    job_kwargs = _build_job_kwargs(job, parsed_args)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("churnspan").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"churnspan {job.__name__}").config(
        "spark.ui.enabled", "false"
    )
    with work_scope():
        result = job(builder.getOrCreate(), parsed_args["data_dir"], **job_kwargs)
        if output_dir:
            result.write.parquet(f"{output_dir}/{job.__name__}.parquet", "overwrite")
        else:
            result.show(truncate=40)


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="churnspan", description="Runs one job on Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        command = commands.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        command.add_argument(
            "--input",
            dest="data_dir",
            required=True,
            help="folder of the source tables",
        )
        command.add_argument(
            "--output",
            dest="output_dir",
            help="folder for the results; without it, rows are shown",
        )
        for option in _iter_cli_options(job):
            if is_dataclass(option.annotation):
                group = command.add_argument_group(
                    option.name, inspect.getdoc(option.annotation)
                )
                for field in _iter_cli_options(option.annotation):
                    _add_flag(group.add_argument, field)
            elif option.name != "output_dir":
                _add_flag(command.add_argument, option)
    return parser


def _iter_cli_options(function: Callable) -> Iterator[inspect.Parameter]:
    """Yield the optional parameters that the CLI can parse. Callers expand dataclass parameters into their fields."""
    for parameter in inspect.signature(function).parameters.values():
        arg_type = parameter.annotation
        arg_type = (
            get_args(arg_type)[0] if isinstance(arg_type, UnionType) else arg_type
        )
        if (
            arg_type in _PARSERS or is_dataclass(arg_type)
        ) and parameter.default is not parameter.empty:
            yield parameter.replace(annotation=arg_type)


def _add_flag(add_argument: Callable, option: inspect.Parameter) -> None:
    flag = f"--{option.name.replace('_', '-')}"
    add_argument(
        flag,
        default=argparse.SUPPRESS,
        help=f"default: {option.default}",
        **_PARSERS[option.annotation],
    )


def _build_job_kwargs(function: Callable, parsed_args: dict) -> dict:
    """Build kwargs from the parsed options. A partially specified dataclass uses its field defaults for the rest."""
    arguments = {}
    for option in _iter_cli_options(function):
        if is_dataclass(option.annotation) and (
            fields := _build_job_kwargs(option.annotation, parsed_args)
        ):
            arguments[option.name] = option.annotation(**fields)
        elif option.name in parsed_args:
            arguments[option.name] = parsed_args[option.name]
    return arguments
