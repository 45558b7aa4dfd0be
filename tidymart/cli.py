"""Command-line interface: ``python -m tidymart`` lists jobs, runs a job, or prepares a set of tables."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tidymart import plans, streaming
from tidymart.functions.times import STANDARD_FORMATS
from tidymart.layouts import TABLE_SCHEMAS
from tidymart.plans.preparation.run import find_inputs, prepare_tables
from tidymart.session import build_session
from tidymart.sources.parquet import write_table
from tidymart.sources.tables import FORMATS


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Map names to jobs: public functions that require only ``spark`` and ``data_dir`` and return a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module_info.name
                    and not name.startswith("_")
                    and _is_job(function)
                ):
                    jobs[name] = function
    return jobs


def _named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not path:
        raise argparse.ArgumentTypeError(f"expected TABLE=PATH, not {text!r}")
    return name, path


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidymart", description="Profile and clean marketplace tables on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    run = subparsers.add_parser("run", help="run one job and show its first rows")
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument(
        "--data-dir",
        required=True,
        help="folder of TABLE.parquet, TABLE.csv or TABLE.tsv",
    )
    run.add_argument(
        "--output",
        help="folder for the job's own tables and reports, and for its rows as 'result'",
    )

    prepare = subparsers.add_parser(
        "prepare", help="audit or clean tables, and store them with their reports"
    )
    prepare.add_argument(
        "--data-dir", help="folder of TABLE.parquet, TABLE.csv or TABLE.tsv"
    )
    prepare.add_argument(
        "--tables",
        nargs="+",
        default=list(TABLE_SCHEMAS),
        metavar="TABLE",
        help="the tables to take",
    )
    prepare.add_argument(
        "--input", action="append", default=[], type=_named_path, metavar="TABLE=PATH"
    )
    prepare.add_argument(
        "--format",
        choices=FORMATS,
        help="by default the name and header of each input decide",
    )
    prepare.add_argument(
        "--time-format",
        action="append",
        metavar="PATTERN",
        help="replaces the standard formats",
    )
    prepare.add_argument(
        "--guess-times",
        action="store_true",
        help="work out each time column's formats from it",
    )
    prepare.add_argument("--output", required=True)
    prepare.add_argument(
        "--resume", action="store_true", help="leave finished tables untouched"
    )
    return parser


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = all_jobs()[options.job]
    accepts_output = "output" in inspect.signature(job).parameters
    result_df = (
        job(spark, options.data_dir, output=options.output)
        if accepts_output
        else job(spark, options.data_dir)
    )
    return (
        write_table(result_df, f"{options.output}/result")
        if options.output
        else result_df
    )


def _prepare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    inputs = dict(options.input)
    if options.data_dir:
        inputs |= find_inputs(
            spark,
            options.data_dir,
            [name for name in options.tables if name not in inputs],
        )
    return prepare_tables(
        spark,
        inputs,
        options.output,
        file_format=options.format,
        time_formats=options.time_format or STANDARD_FORMATS,
        guess_times=options.guess_times,
        resume=options.resume,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        for name, job in sorted(all_jobs().items()):
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    if options.command == "prepare" and not (options.data_dir or options.input):
        parser.error("prepare needs --data-dir or --input")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidymart").setLevel(logging.INFO)
    command = _run if options.command == "run" else _prepare
    command(build_session(), options).show(truncate=40)
