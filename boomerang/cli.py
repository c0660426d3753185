"""Command-line interface with one subcommand per job."""

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json

from boomerang import plans
from boomerang.errors import BoomerangError
from boomerang.session import build_session
from boomerang.sources.workspace import Workspace

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def find_jobs() -> dict[str, Job]:
    """Discover the jobs in every `plans/<subpackage>/jobs.py` module."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.ispkg:
            jobs |= get_module_jobs(
                importlib.import_module(f"{plans.__name__}.{module_info.name}.jobs")
            )
    return jobs


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="boomerang", description="Run one job on PySpark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or find_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        command.add_argument(
            "--output",
            help="folder for the job's tables; its result goes to results/JOB",
        )
        for parameter in _extra_dir_params(job):
            command.add_argument(
                f"--{parameter.removesuffix('_dir')}",
                dest=parameter,
                help="an earlier job's output",
            )
        command.add_argument(
            "--format",
            default="parquet",
            choices=["parquet", "json", "csv"],
            help="of the result",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        command.add_argument(
            "--master", help="Spark master, if spark-submit does not set one"
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one job and return the exit status."""
    args = build_parser(jobs).parse_args(argv)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    output_kwargs = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(args.job).parameters
        else {}
    )
    try:
        result = args.job(
            spark,
            args.data,
            **output_kwargs,
            **{name: vars(args)[name] for name in _extra_dir_params(args.job)},
        )
        if args.output:
            result = _arrays_to_json(result) if args.format == "csv" else result
            result = Workspace(spark, args.output).write(
                f"results/{args.job.__name__}", result, args.format
            )
        result.show(args.show, truncate=60)
    except BoomerangError as error:
        print(f"boomerang: {error}", file=sys.stderr)
        return 1
    return 0


def _extra_dir_params(job: Job) -> list[str]:
    """Return the job's `*_dir` parameter names other than `data_dir` and `output_dir`."""
    names = inspect.signature(job).parameters
    return [
        name
        for name in names
        if name.endswith("_dir") and name not in ("data_dir", "output_dir")
    ]


def _arrays_to_json(df: DataFrame) -> DataFrame:
    """Serialize array columns as JSON strings, since CSV does not support arrays."""
    return df.withColumns(
        {
            name: to_json(name)
            for name, data_type in df.dtypes
            if data_type.startswith("array")
        }
    )
