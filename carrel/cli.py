"""CLI: ``python -m carrel <job> --source <folder> [--output <folder>] [options]``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carrel.jobs import JOBS, Job
from carrel.plans.indexing import with_indexes
from carrel.session import build_session
from carrel.sources.library import Source, open_library
from carrel.sources.schemas import SchemaError
from carrel.storage.folders import Folder
from carrel.storage.tables import StoredTable


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    num_rows = options.pop("show")
    explain = options.pop("explain")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("carrel").setLevel(logging.INFO)
    try:
        result_df = run_job(
            build_session(f"carrel {job_name}"), JOBS[job_name], **options
        )
    except (SchemaError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if explain:
        result_df.explain("formatted")
    else:
        result_df.show(num_rows, truncate=60)


def run_job(
    spark: SparkSession,
    job: Job,
    source: Source,
    output: str | None,
    loans: str | None = None,
    indexes: str | None = None,
    **options,
) -> DataFrame:
    """Run a job. Reports write nothing themselves, so save their result if ``output`` is set."""
    if loans:
        source = open_library(spark, source).with_stored_loans(spark, loans)
    if indexes:
        source = with_indexes(spark, open_library(spark, source), indexes)
    if "output" in inspect.signature(job).parameters:
        return job(spark, source, output=output, **options)
    df = job(spark, source, **options)
    return (
        StoredTable(Folder(spark, output) / job.__name__).replace(df) if output else df
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        prog="carrel", description="Lending analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="<job>")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--source", required=True, help="folder of <table>.parquet inputs"
        )
        parameters = inspect.signature(job).parameters
        if parameters["source"].annotation == Source:
            group = subparser.add_mutually_exclusive_group()
            group.add_argument(
                "--loans", help="a stored layout to read in place of the loans"
            )
            group.add_argument(
                "--indexes", help="the output of loan_index_upkeep, likewise"
            )
        subparser.add_argument("--output", help="folder for the stored tables")
        subparser.add_argument(
            "--show", type=int, default=25, help="rows to print (default: 25)"
        )
        subparser.add_argument(
            "--explain", action="store_true", help="print the plan, not rows"
        )
        for parameter in parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY and parameter.name != "output":
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    # Unwrap the scalar type: ``int``, ``int | None`` and ``Sequence[int]`` all resolve to int.
    value_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    today = date.today()
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=date.fromisoformat if value_type is date else value_type,
        nargs="+" if typing.get_origin(parameter.annotation) is Sequence else None,
        default={"today": today, "year": today.year}.get(
            parameter.name, parameter.default
        ),
        help="(default: %(default)s)",
    )
