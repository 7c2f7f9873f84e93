"""Command-line interface with one subcommand per job and one flag per job parameter."""

import argparse
import inspect
import json
from collections import abc
from dataclasses import is_dataclass
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from reviewdesk.catalog import discover_jobs
from reviewdesk.session import build_session
from reviewdesk.sources.scratch import scratch_scope
from reviewdesk.sources.sheets import write_sheet
from reviewdesk.sources.tables import Tables
from reviewdesk.sources.versions import VersionedFolder

_INJECTED_PARAMETERS = ("spark", "source", "data_dir")

# Parameters that set where a job writes its own tables. If left unset, they would default to
# scratch space, which is deleted when the command exits.
_OUTPUT_DIR_PARAMETERS = ("quarantine_dir", "sheet_dir", "store_dir", "table_dir")

# Lookups must specify a user on the command line, even though the Python API has a default.
_REQUIRED_PARAMETERS = ("user",)

_INPUT_READERS = {
    "parquet": Tables.from_parquet,
    "csv": Tables.from_csv,
    "catalog": Tables.from_catalog,
    "store": Tables.from_store,
}


def main(argv: abc.Sequence[str] | None = None) -> None:
    """Run one job and either publish its result or show the first rows."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        job_kwargs = _with_output_dirs(_build_kwargs(args.job, args), args.output)
    except ValueError as error:
        parser.error(str(error))
    spark = build_session()
    source = args.input
    if "input_kind" in args:
        source = _INPUT_READERS[args.input_kind](spark, args.input)
    with scratch_scope(spark):
        result_df = args.job(spark, source, **job_kwargs)
        if args.output:
            print(_write_output(result_df, args.output, args.format))
        else:
            result_df.show(truncate=40)


def _with_output_dirs(
    job_kwargs: dict[str, Any], output_dir: str | None
) -> dict[str, Any]:
    """Default each unset output directory parameter to a subdirectory of ``output_dir``."""
    missing = [
        name
        for name in _OUTPUT_DIR_PARAMETERS
        if name in job_kwargs and job_kwargs[name] is None
    ]
    if missing and not output_dir:
        flag = missing[0].replace("_", "-")
        raise ValueError(f"this job stores a table: give --{flag} or --output")
    return job_kwargs | {
        name: f"{output_dir}/{name.removesuffix('_dir')}" for name in missing
    }


def _write_output(df: DataFrame, output_dir: str, file_format: str) -> str:
    if file_format == "csv":
        return write_sheet(df, output_dir)
    return VersionedFolder(df.sparkSession, output_dir).write(
        df.write.format(file_format)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reviewdesk")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", required=True, help="where the raw tables are"
        )
        if "source" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--input-kind", choices=list(_INPUT_READERS), default="parquet"
            )
        subparser.add_argument(
            "--output", help="folder in which to publish a new version"
        )
        subparser.add_argument(
            "--format", choices=["parquet", "csv"], default="parquet"
        )
        _add_flags(subparser, job)
    return parser


def _get_cli_parameters(target: abc.Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(target).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name not in _INJECTED_PARAMETERS
    ]


def _add_flags(parser: argparse.ArgumentParser, target: abc.Callable) -> None:
    """Add one flag per parameter, expanding dataclass parameters into one flag per field."""
    for parameter in _get_cli_parameters(target):
        if is_dataclass(parameter.annotation):
            _add_flags(parser, parameter.annotation)
            continue
        default = parameter.default
        required = default is parameter.empty or parameter.name in _REQUIRED_PARAMETERS
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=(
                json.dumps(default) if _is_tuple_type(parameter.annotation) else default
            ),
            help=None if required else "default: %(default)s",
            **_get_type_options(parameter.annotation),
        )


def _build_kwargs(target: abc.Callable, args: argparse.Namespace) -> dict[str, Any]:
    """Build the keyword arguments for ``target`` from the flags added by :func:`_add_flags`."""
    kwargs = {}
    for parameter in _get_cli_parameters(target):
        param_type = parameter.annotation
        name = parameter.name
        kwargs[name] = (
            param_type(**_build_kwargs(param_type, args))
            if is_dataclass(param_type)
            else getattr(args, name)
        )
    return kwargs


def _get_type_options(param_type: Any) -> dict[str, Any]:
    if get_origin(param_type) is UnionType:
        return _get_type_options(get_args(param_type)[0])
    if get_origin(param_type) is abc.Sequence:
        return {"nargs": "+"}
    if _is_tuple_type(param_type):
        return {"type": _parse_json_pairs, "metavar": "JSON_PAIRS"}
    return {
        "type": (
            param_type.fromisoformat if param_type in (date, datetime) else param_type
        )
    }


def _is_tuple_type(param_type: Any) -> bool:
    return get_origin(param_type) is tuple


def _parse_json_pairs(text: str) -> tuple[tuple[Any, Any], ...]:
    return tuple((first, second) for first, second in json.loads(text))
