"""Run any job from the command line."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from curvewright.plans import (
    catch_up,
    cross_market,
    curve,
    daily,
    estimates,
    evaluation,
    feeds,
    fx,
    incremental,
    intraday,
    modelling,
    panels,
    quality,
    records,
    stored_panels,
    streams,
)
from curvewright.session import build_session

JOB_MODULES = (
    daily,
    feeds,
    records,
    incremental,
    catch_up,
    stored_panels,
    panels,
    quality,
    curve,
    fx,
    cross_market,
    evaluation,
    intraday,
    streams,
    estimates,
    modelling,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` that take ``data_dir``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(member).parameters
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(prog="curvewright", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        summary = docstring.partition("\n")[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=docstring)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "--save", metavar="PATH", help="write the result to new Parquet files"
        )
        command.add_argument(
            "--local-cores", type=int, metavar="N", help="run on this machine"
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                command.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    default=param.default,
                    help=f"default: {param.default}" if param.default else None,
                    **_argparse_options(param.annotation),
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the selected job and either save its result or show the first rows."""
    options = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    output_path = options.pop("save")
    spark = build_session(options.pop("local_cores"))
    result = job(spark, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)


def _argparse_options(annotation: object) -> dict:
    """Map a type annotation to ``add_argument`` kwargs. A sequence takes one or more values."""
    if isinstance(annotation, UnionType):
        return _argparse_options(get_args(annotation)[0])
    if get_origin(annotation) is Sequence:
        return _argparse_options(get_args(annotation)[0]) | {"nargs": "+"}
    return {"type": date.fromisoformat if annotation is date else annotation}
