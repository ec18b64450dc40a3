"""Parse command-line arguments and run the selected job."""

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

import tallyhaul
from tallyhaul.cli.commands import BATCH_JOBS, STREAMS
from tallyhaul.cli.options import add_options, resolve_settings, get_job_settings
from tallyhaul.session import build_session
from tallyhaul.sources.catalog import Tables, resolve_table_locations
from tallyhaul.sources.folders import Folder
from tallyhaul.sources.formats import Csv, Parquet
from tallyhaul.sources.stored import StoredTable, publish
from tallyhaul.streaming.runtime import Pace, await_all

_FORMATS = {"parquet": Parquet(), "csv": Csv()}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(tallyhaul.__name__).setLevel(logging.INFO)
    try:
        arguments.run(build_session(arguments.master), arguments)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"tallyhaul: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """Build the parser for all subcommands, using the job docstrings as help text."""
    parser = ArgumentParser(prog="tallyhaul", description=tallyhaul.__doc__)
    parser.add_argument("--version", action="version", version=tallyhaul.__version__)
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )

    def add_command(
        name: str, job: Callable[..., Any], run: Callable[..., None]
    ) -> ArgumentParser:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--master", help="where to run, if not started by spark-submit"
        )
        subparser.set_defaults(job=job, run=run)
        return subparser

    for job in BATCH_JOBS:
        batch_cmd = add_command(job.__name__, job, _run_batch)
        _add_job_arguments(batch_cmd, job)
        batch_cmd.add_argument(
            "--show", type=int, metavar="ROWS", help="print the result's first rows"
        )
    for name, stream_cls in STREAMS.items():
        stream_cmd = add_command(name, stream_cls, _run_stream)
        stream_cmd.add_argument(
            "--inbox", required=True, help="holds a folder of files per table"
        )
        _add_job_arguments(stream_cmd, stream_cls)
        add_options(stream_cmd, {"pace": Pace()})
        if hasattr(stream_cls, "finish"):
            stream_cmd.add_argument(
                "--finish", action="store_true", help=stream_cls.finish.__doc__
            )

    files_cmd = add_command("files", _print_folders, _print_folders)
    files_cmd.add_argument("table", help="the folder of a stored result")
    files_cmd.add_argument(
        "--superseded", action="store_true", help="list those no longer in use"
    )
    return parser


def _add_job_arguments(parser: ArgumentParser, job: Callable[..., Any]) -> None:
    parameters = inspect.signature(job).parameters
    if "source" in parameters:
        parser.add_argument(
            "--source", help="holds <table>.parquet for each input table"
        )
        parser.add_argument(
            "--table",
            action="append",
            default=[],
            type=_name_and_location,
            metavar="NAME=LOCATION",
            help="read one table from a Parquet path or from table:<catalog>.<schema>.<name>",
        )
    if "inbox" in parameters:
        parser.add_argument("--inbox", required=True, help="holds the files to load")
    parser.add_argument("--output", required=True, help="the folder for the results")
    if "output" not in parameters:
        parser.add_argument("--format", choices=_FORMATS, default="parquet")
    add_options(parser, get_job_settings(job))


def _name_and_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if not location:
        raise ArgumentTypeError(f"expected NAME=LOCATION, but got {text!r}")
    return name, location


def _call_job(spark: SparkSession, arguments: Namespace) -> Any:
    parameters = inspect.signature(arguments.job).parameters
    io_args = {
        name: getattr(arguments, name)
        for name in ("inbox", "output")
        if name in parameters
    }
    if "source" in parameters:
        table_locations = (
            resolve_table_locations(arguments.source) if arguments.source else {}
        )
        io_args["source"] = Tables(
            spark, table_locations | dict(arguments.table), checked=True
        )
    return arguments.job(
        spark, **io_args, **resolve_settings(arguments, get_job_settings(arguments.job))
    )


def _run_batch(spark: SparkSession, arguments: Namespace) -> None:
    result_df = _call_job(spark, arguments)
    # Only report jobs have a --format option, since they don't write their own output.
    if "format" in arguments:
        output_dir = Folder(spark, arguments.output) / arguments.job.__name__
        result_df = publish(result_df, output_dir, _FORMATS[arguments.format])
    if arguments.show:
        result_df.show(arguments.show, truncate=False)


def _run_stream(spark: SparkSession, arguments: Namespace) -> None:
    stream = _call_job(spark, arguments)
    await_all(
        stream.start(arguments.inbox, **resolve_settings(arguments, {"pace": Pace()}))
    )
    if "finish" in arguments and arguments.finish:
        stream.finish()


def _print_folders(spark: SparkSession, arguments: Namespace) -> None:
    """List the directories that contain a stored table's current data files."""
    table = StoredTable(Folder(spark, arguments.table))
    if not table.exists():
        raise FileNotFoundError(f"no table has been completed in {arguments.table}")
    for path in table.superseded_paths() if arguments.superseded else table.paths():
        print(path)
