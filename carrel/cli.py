"""Command-line interface: `carrel JOB FOLDER [--output FOLDER] [options]`.

Each job's options are derived from its function's keyword arguments.
"""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date
from types import NoneType, UnionType
from typing import get_args, get_origin

from carrel.plans import discover_jobs
from carrel.session import build_session
from carrel.sources.catalog import register_database
from carrel.sources.library import Library
from carrel.sources.tables import Replace

MAX_DISPLAY_ROWS = 20


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Reports are published under the job name if an output folder is given."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    folder = options.pop("folder")
    name = job.__name__
    parameters = inspect.signature(job).parameters
    report_output = None if "output" in parameters else options.pop("output")
    database = None if "database" in parameters else options.pop("database", None)

    spark = build_session(f"carrel {name}")
    result_df = job(spark, folder, **options)
    if report_output:
        writes = {name: Replace(result_df)}
        result_df = (
            Library.open(spark, folder)
            .publish(name, report_output, **writes)
            .table(name)
        )
    if database:
        register_database(Library.open(spark, options["output"]), database)
    result_df.show(MAX_DISPLAY_ROWS, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="carrel", description="Run a job on a lending library."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        job_doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        command.set_defaults(job=job)
        parameters = inspect.signature(job).parameters
        command.add_argument(
            "folder", help="the library to read: a plain folder or a job's output"
        )
        command.add_argument(
            "--output", required="output" in parameters, help="where to publish"
        )
        if "output" in parameters and "database" not in parameters:
            command.add_argument(
                "--database", help="a database to move on to the new state"
            )
        for parameter in parameters.values():
            if parameter.name not in ("spark", "folder", "output"):
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_get_argument_options(parameter),
                )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if param_type is bool:
        return {"action": "store_true"}
    if get_origin(param_type) is Sequence:
        return {"nargs": "+"}
    if parameter.name == "as_of":
        return {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "default: today",
        }
    converter = date.fromisoformat if param_type is date else param_type
    return {
        "type": converter,
        "default": parameter.default,
        "help": "default: %(default)s",
    }
