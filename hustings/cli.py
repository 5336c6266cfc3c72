"""Command-line interface. Run `hustings <job> --help` for a job's description and options."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from hustings.plans import (
    archive,
    classifiers,
    communities,
    estimates,
    labels,
    mentions,
    networks,
    raw_files,
    reports,
    sentiment,
    streams,
    syntax,
    words,
)
from hustings.session import build_session

Job = Callable[..., DataFrame]

JOB_MODULES = (
    mentions,
    communities,
    words,
    syntax,
    sentiment,
    labels,
    classifiers,
    archive,
    reports,
    streams,
    networks,
    estimates,
    raw_files,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: member
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


def _argparse_options(hint: Any) -> dict[str, Any]:
    """Map a type hint to keyword arguments for `add_argument`."""
    if get_origin(hint) is UnionType:
        (hint,) = (arg for arg in get_args(hint) if arg is not NoneType)
    if get_origin(hint) is Sequence:
        return {"nargs": "+", **_argparse_options(get_args(hint)[0])}
    if get_origin(hint) is Callable:
        return {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}
    if hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": hint.fromisoformat if hint in (date, datetime) else hint}


def _add_job_arguments(command: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    _session, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        kwargs = _argparse_options(hints[parameter.name])
        if parameter.default is parameter.empty:
            command.add_argument(parameter.name, **kwargs)
        else:
            option = "--" + parameter.name.replace("_", "-")
            command.add_argument(
                option, default=parameter.default, help="[%(default)s]", **kwargs
            )
    command.add_argument(
        "--save", metavar="PATH", help="write the result as a new Parquet table"
    )
    command.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="or print this many"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, derived from its signature and docstring."""
    parser = argparse.ArgumentParser(prog="hustings", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="<job>")
    for module in JOB_MODULES:
        for name, job in discover_jobs(module).items():
            doc = inspect.getdoc(job)
            command = subparsers.add_parser(
                name, help=doc.splitlines()[0], description=doc
            )
            command.set_defaults(job=job)
            _add_job_arguments(command, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save or print its result."""
    arguments = vars(build_parser().parse_args(argv))
    job, output_path, n_rows = (arguments.pop(name) for name in ("job", "save", "show"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hustings").setLevel(logging.INFO)

    result = job(build_session(), **arguments)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(n_rows, truncate=80)
