"""Command-line interface with one subcommand per job and options derived from the job's parameters."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from adtally.errors import JobError
from adtally.plans.ads import jobs as ads
from adtally.plans.adsets import jobs as adsets
from adtally.plans.budget import jobs as budget
from adtally.plans.loading import jobs as loading
from adtally.plans.products import jobs as products
from adtally.plans.refresh import jobs as refresh
from adtally.plans.refresh.staging import TableCopy
from adtally.session import build_session
from adtally.sources.database import Database
from adtally.sources.exports import export_csv, export_parquet
from adtally.sources.schemas import TABLES
from adtally.sources.tables import Renamed
from adtally.streaming import jobs as streams

JobRegistry = Mapping[str, Callable[..., DataFrame | DataStreamWriter]]


def discover_jobs(*modules: ModuleType) -> JobRegistry:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(refresh, loading, ads, budget, adsets, products, streams)

_JOB_OPTIONS = {
    "source": {"help": "folder of <table>.parquet, warehouse folder, or jdbc: URL"},
    "output": {
        "help": "warehouse or staging folder; if left out, a new one in spark.checkpoint.dir"
    },
    "inbox": {"help": "folder in which the stream's Parquet files appear"},
    "tables": {
        "nargs": "+",
        "choices": TABLES,
        "metavar": "TABLE",
        "help": "tables to copy",
    },
    "table": {"choices": TABLES, "metavar": "TABLE", "help": "table to fetch"},
    "copies": {
        "nargs": "+",
        "type": TableCopy.parse,
        "help": "tables to copy, as NAME[=STAGED][:COLUMN,...]",
    },
    "name": {"help": "table to fetch, as the source names it"},
    "limit": {"type": int, "help": "row limit; 0 means none"},
    "limits": {"nargs": "+", "type": int, "help": "row limits; 0 means none"},
    "runs": {"nargs": "+", "help": "run_ts values to redo"},
    "increment": {"help": "name under which the facts are recorded as merged"},
}


def main(argv: Sequence[str] | None = None, jobs: JobRegistry = JOBS) -> int:
    """Run one job and return its exit status. On `JobError`, print the error to stderr and return 1."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    args = _build_parser(jobs).parse_args(argv)
    kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in _JOB_OPTIONS and value is not None
    }
    if kwargs.get("source", "").startswith("jdbc:"):
        jdbc_options = (
            json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
        )
        kwargs["source"] = Database(kwargs["source"], jdbc_options)
    if "source" in kwargs and args.source_names:
        kwargs["source"] = Renamed(
            kwargs["source"], dict(pair.split("=", 1) for pair in args.source_names)
        )
    try:
        result = jobs[args.job](
            SparkSession.getActiveSession() or build_session(), **kwargs
        )
        if isinstance(result, DataStreamWriter):
            _run_stream(result, args.every)
        else:
            _output_result(result, args)
    except JobError as error:
        print(
            f"{args.job}: {error}",
            *filter(None, [error.__cause__]),
            sep="\n",
            file=sys.stderr,
        )
        return 1
    return 0


def _build_parser(jobs: JobRegistry) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="adtally", description="Advertising and sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        summary = inspect.getdoc(job).splitlines()[0]
        command = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        signature = inspect.signature(job)
        for parameter in signature.parameters.values():
            if parameter.name in _JOB_OPTIONS:
                required = parameter.default is parameter.empty
                command.add_argument(
                    f"--{parameter.name}",
                    required=required,
                    **_JOB_OPTIONS[parameter.name],
                )
        if "source" in signature.parameters:
            command.add_argument(
                "--jdbc-options",
                type=Path,
                help="JSON file with user, password and the like",
            )
            command.add_argument(
                "--source-names",
                nargs="+",
                metavar="TABLE=NAME",
                help="the source's own table names",
            )
        if signature.return_annotation is DataStreamWriter:
            command.add_argument(
                "--every", help="keep running at this interval, such as '5 minutes'"
            )
        else:
            output_group = command.add_mutually_exclusive_group()
            output_group.add_argument(
                "--show", type=int, default=20, help="rows of the result to print"
            )
            output_group.add_argument(
                "--to-csv", help="export the result to this folder instead"
            )
            output_group.add_argument(
                "--to-parquet", help="export the result to this folder instead"
            )
    return parser


def _run_stream(writer: DataStreamWriter, interval: str | None) -> None:
    """Run the streaming query. Without a trigger interval, process the available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.to_csv:
        export_csv(df, args.to_csv)
    elif args.to_parquet:
        export_parquet(df, args.to_parquet)
    else:
        df.show(args.show, truncate=40)
