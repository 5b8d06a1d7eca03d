"""Command-line interface: `python -m tillcast JOB SOURCE [--output FOLDER] [options]`.

Each job's options are generated from its function signature, so the two always stay in sync.
"""

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tillcast import plans, streaming
from tillcast.operators.folds import SeriesTooShort
from tillcast.session import build_session
from tillcast.sources.csv_files import HeaderMismatch
from tillcast.sources.files import join_path
from tillcast.sources.model_store import ModelUnreadable
from tillcast.sources.sinks import write_table
from tillcast.streaming.runner import Pace

Job = Callable[..., DataFrame]


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `module` that take `(spark, source, ...)` and return a DataFrame."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and _is_job(job)
    }


def all_jobs() -> dict[str, Job]:
    """Return every job in the `plans` and `streaming` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            if module_info.name != f"{plans.__name__}.inputs":
                jobs |= discover_jobs(importlib.import_module(module_info.name))
    return jobs


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Run one of the library's jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((jobs or all_jobs()).items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", help="a folder of input tables, or the files of one table"
        )
        subparser.add_argument(
            "--output",
            help="the folder to write to; without it, the first rows are shown",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            help="how many rows to show; default: %(default)s",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "source", "output"):
                _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    rows_to_show = options.pop("show")
    output = options["output"]
    parameters = inspect.signature(job).parameters
    if "pace" in parameters:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("every"))
    try:
        result_df = job(
            build_session(job.__name__),
            **{name: options[name] for name in options if name in parameters},
        )
    except (
        FileExistsError,
        FileNotFoundError,
        HeaderMismatch,
        ModelUnreadable,
        SeriesTooShort,
    ) as error:
        raise SystemExit(f"{job.__name__}: {error}") from error
    if not output:
        result_df.show(rows_to_show, truncate=40)
        return
    if "output" not in parameters:
        write_table(result_df, join_path(output, job.__name__))
    print(f"{job.__name__}: results are in {output}")


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "source"]
    return (
        has_job_params
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    annotation = parameter.annotation
    if annotation is Pace:
        parser.add_argument(
            "--files-per-batch", type=int, help="default: all new files"
        )
        parser.add_argument(
            "--every",
            help="keep running, with a batch at this interval, as in '30 seconds'",
        )
        return
    value_type, *_ = typing.get_args(annotation) or (annotation,)
    if annotation is bool:
        argument_kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(annotation) is Sequence:
        argument_kwargs = {"nargs": "+", "type": value_type}
    else:
        argument_kwargs = {"type": value_type}
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **argument_kwargs
    )
