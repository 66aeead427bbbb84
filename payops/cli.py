"""Command-line interface with one subcommand per job and job parameters exposed as options."""

import argparse
import inspect
import logging
import time
import typing
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from payops.functions.periods import parse_date
from payops.jobs import Job, get_all_jobs
from payops.plans.marts.publish import publish
from payops.session import build_session
from payops.settings import DatabaseSettings
from payops.sources.catalog import replace_table
from payops.sources.csv_files import write_csv
from payops.sources.database import Database, DatabaseTables
from payops.sources.schemas import SCHEMAS
from payops.sources.tables import CatalogTables, ExtractedTables, ParquetTables, Tables

log = logging.getLogger(__name__)

# Help text for common parameters. Job-specific ones are documented in each job's docstring.
_OPTION_HELP = {
    "run_date": "the day to report on, as year-month-day or 'today'",
    "start": "the first day of the period",
    "end": "the last day of the period",
    "whole_days": "count a period's last day, and each tile's, up to midnight",
    "every_seconds": "keep running, with a batch at this interval",
    "warehouse": "the one of the --databases that receives the tables",
    "output": "the folder in which the job keeps its tables from run to run",
}


def _day(text: str) -> date:
    try:
        return date.today() if text == "today" else parse_date(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _settings(path: str) -> DatabaseSettings:
    try:
        return DatabaseSettings.load(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading session and source."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    group = parser.add_argument_group("parameters of the job")
    for parameter in _get_job_parameters(job):
        param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        if param_type is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        elif param_type is Database:
            kwargs = {"required": True, "metavar": "DATABASE"}
        else:
            kwargs = {
                "type": _day if param_type is date else param_type,
                "metavar": param_type.__name__.upper(),
            }
        option = "--" + parameter.name.replace("_", "-")
        help_text = _OPTION_HELP.get(parameter.name, "")
        if parameter.default not in (None, parameter.empty):
            help_text += " (default: %(default)s)"
        group.add_argument(option, default=parameter.default, help=help_text, **kwargs)


def _add_shared_options(parser: argparse.ArgumentParser) -> None:
    input_group = parser.add_argument_group("where the source tables are")
    source_group = input_group.add_mutually_exclusive_group()
    source_group.add_argument(
        "--source", metavar="FOLDER", help="a folder of <table>.parquet"
    )
    source_group.add_argument(
        "--extracts", metavar="FOLDER", help="the output folder of table_extract"
    )
    source_group.add_argument(
        "--catalog", metavar="SCHEMA", help="a schema of the Spark catalog"
    )
    input_group.add_argument(
        "--databases",
        type=_settings,
        metavar="FILE",
        help="database settings; these databases are the source unless another one is given",
    )
    input_group.add_argument(
        "--files-per-batch",
        type=int,
        metavar="INT",
        help="how many files a stream takes at a time",
    )
    output_group = parser.add_argument_group(
        "where the result goes; otherwise its first rows are shown"
    )
    output_group.add_argument(
        "--to-parquet", metavar="FOLDER", help="a new folder of Parquet files"
    )
    output_group.add_argument(
        "--to-csv", metavar="FOLDER", help="a new folder of CSV files"
    )
    output_group.add_argument(
        "--to-table", metavar="TABLE", help="a catalog table to fill or replace"
    )
    output_group.add_argument(
        "--to-database",
        nargs=2,
        metavar=("DATABASE", "TABLE"),
        help="replace the content of a table in one of the --databases",
    )


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse and validate command-line arguments."""
    parser = argparse.ArgumentParser(
        "payops", description="Payment operations analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in get_all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_job_options(subparser, job)
        _add_shared_options(subparser)

    options = parser.parse_args(argv)
    if not (options.source or options.extracts or options.catalog or options.databases):
        parser.error(
            "name the source tables with --source, --extracts, --catalog or --databases"
        )
    configured_databases = options.databases.databases if options.databases else {}
    database_names = [
        getattr(options, "warehouse", None),
        options.to_database and options.to_database[0],
    ]
    for name in filter(None, database_names):
        if name not in configured_databases:
            parser.error(f"--databases has no database called {name}")
    if "warehouse" in options:
        options.warehouse = configured_databases[options.warehouse]
    return options


def _create_table_source(spark: SparkSession, options: argparse.Namespace) -> Tables:
    if options.source:
        return ParquetTables(spark, options.source, options.files_per_batch)
    if options.extracts:
        return ExtractedTables(spark, options.extracts)
    if options.catalog:
        return CatalogTables(
            spark, {name: f"{options.catalog}.{name}" for name in SCHEMAS}
        )
    return DatabaseTables(spark, options.databases.locations)


def _write_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.to_parquet:
        result_df.write.parquet(options.to_parquet)
    if options.to_csv:
        write_csv(result_df, options.to_csv)
    if options.to_table:
        replace_table(result_df, options.to_table)
    if options.to_database:
        database, table = options.to_database
        publish(result_df, options.databases.databases[database], table)
    if not (
        options.to_parquet or options.to_csv or options.to_table or options.to_database
    ):
        result_df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("payops").setLevel(logging.INFO)
    job = options.job
    spark = build_session(f"payops {job.__name__}")
    start_time = time.monotonic()
    parameters = {p.name: getattr(options, p.name) for p in _get_job_parameters(job)}
    _write_result(
        job(spark, _create_table_source(spark, options), **parameters), options
    )
    log.info("%s finished in %.1f s", job.__name__, time.monotonic() - start_time)
