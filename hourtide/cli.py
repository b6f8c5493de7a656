"""The command line: list and run queries, load and recover exports, and run streaming jobs."""

from __future__ import annotations

import argparse
import ast
import datetime as dt
import inspect
import logging
from collections.abc import Sequence
from contextlib import suppress
from typing import Any

from hourtide.columns import FACT_ROLES, ColumnRoles
from hourtide.functions.csv_text import USUAL_TIME_FORMATS
from hourtide.plans.loading import load_and_tier, replay_quarantine
from hourtide.queries import catalog
from hourtide.session import build_session
from hourtide.sources.exports import ExportFormat
from hourtide.sources.store import JobOutput
from hourtide.sources.tables import EXPORT_COLUMNS, stream_table
from hourtide.streaming.errors import ForecastErrors, union_actuals_and_forecasts
from hourtide.streaming.exports import ExportIngest, stream_exports
from hourtide.streaming.revisions import RevisionUpsert
from hourtide.streaming.silences import GapDetector
from hourtide.streaming.totals import HourlyRollup, RunningMean

# Maps each streaming job to its class and input tables, one per landing folder. "exports" is raw CSV, not a table.
STREAM_JOBS = {
    "export_ingest": (ExportIngest, ["exports"]),
    "hourly_rollup": (HourlyRollup, ["hourly_ridership"]),
    "running_mean": (RunningMean, ["hourly_ridership"]),
    "silent_spells": (GapDetector, ["hourly_ridership"]),
    "revision_upsert": (RevisionUpsert, ["ridership_revisions"]),
    "forecast_errors": (ForecastErrors, ["hourly_ridership", "issued_forecasts"]),
}
ROLES = ("time", "measure", "station", "fare")


def _parse_setting(text: str) -> tuple[str, Any]:
    """Parse ``name=value``, trying a Python literal, then an ISO timestamp, and falling back to a string."""
    name, value = text.split("=", 1)
    for parse in (ast.literal_eval, dt.datetime.fromisoformat):
        with suppress(ValueError, SyntaxError):
            return name, parse(value)
    return name, value


def _list_queries(arguments: argparse.Namespace) -> None:
    for name, query in catalog().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(arguments: argparse.Namespace) -> None:
    spark = build_session()
    query = catalog()[arguments.query]
    settings = dict(arguments.set)
    if "output" in inspect.signature(query).parameters:
        settings["output"] = arguments.output
    result = query(spark, arguments.data, **settings)
    if arguments.output:
        result = JobOutput(spark, arguments.output).publish(arguments.query, result)
    result.show(arguments.rows, truncate=False)


def _build_export_format(arguments: argparse.Namespace) -> ExportFormat:
    roles = ColumnRoles(
        **{role: getattr(arguments, f"{role}_column") for role in ROLES}
    )
    return ExportFormat(
        arguments.schema, (*arguments.time_format, *USUAL_TIME_FORMATS), roles
    )


def _load(arguments: argparse.Namespace) -> None:
    output = JobOutput(build_session(), arguments.output)
    export_format = _build_export_format(arguments)
    facts = load_and_tier(
        arguments.exports,
        output,
        export_format,
        strict=arguments.strict,
        infer=arguments.infer,
    )
    print(
        f"Loaded {facts.count()} rows and quarantined {output.read('quarantine').count()} lines in {output.path}"
    )


def _replay(arguments: argparse.Namespace) -> None:
    output = JobOutput(build_session(), arguments.output)
    header_aliases = dict(pair.split("=", 1) for pair in arguments.also)
    report = replay_quarantine(output, _build_export_format(arguments), header_aliases)
    print(
        f"Recovered {report.filter('reason IS NULL').count()} of {report.count()} quarantined lines in {output.path}"
    )


def _stream(arguments: argparse.Namespace) -> None:
    job_class, inputs = STREAM_JOBS[arguments.job]
    if len(arguments.landing) != len(inputs):
        raise SystemExit(
            f"{arguments.job} needs one landing folder each for: {', '.join(inputs)}"
        )
    spark = build_session()
    max_files = arguments.files_per_batch
    streams = [
        (
            stream_exports(spark, folder, max_files)
            if name == "exports"
            else stream_table(spark, folder, name, max_files)
        )
        for name, folder in zip(inputs, arguments.landing, strict=True)
    ]
    stream = union_actuals_and_forecasts(*streams) if len(streams) > 1 else streams[0]
    options = {"landing": arguments.landing[0]} if job_class is ExportIngest else {}
    job_class(JobOutput(spark, arguments.output), **options).start(
        stream, arguments.every
    ).awaitTermination()


def _add_format_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--schema",
        default=EXPORT_COLUMNS,
        help="header names and their types, in Spark's DDL",
    )
    parser.add_argument(
        "--time-format",
        action="append",
        default=[],
        help="a strftime pattern to try before 12-hour US and ISO times",
    )
    for role in ROLES:
        parser.add_argument(
            f"--{role}-column",
            default=getattr(FACT_ROLES, role),
            help=f"the name of the {role} column",
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hourtide", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="describe all queries").set_defaults(
        action=_list_queries
    )

    run = commands.add_parser("run", help="run a query over a data folder")
    run.add_argument("query", choices=catalog(), metavar="query")
    run.add_argument("data", help="the folder that holds the input tables")
    run.add_argument(
        "--output",
        help="keep the result, and any tables that the query writes, in this folder",
    )
    run.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a query argument",
    )
    run.add_argument("--rows", type=int, default=20, help="how many rows to print")
    run.set_defaults(action=_run_query)

    load = commands.add_parser(
        "load", help="load CSV exports, with calendar fields, daily totals and tiers"
    )
    load.add_argument("exports", help="a CSV file or a folder of them")
    load.add_argument("output")
    _add_format_options(load)
    load.add_argument(
        "--infer",
        action="store_true",
        help="take columns and types from the data, not from a schema",
    )
    load.add_argument(
        "--strict", action="store_true", help="fail if a file lacks a required column"
    )
    load.set_defaults(action=_load)

    replay = commands.add_parser("replay", help="retry the quarantined lines of a load")
    replay.add_argument("output")
    _add_format_options(replay)
    replay.add_argument(
        "--also",
        action="append",
        default=[],
        metavar="COLUMN=NAME",
        help="another header name",
    )
    replay.set_defaults(action=_replay)

    stream = commands.add_parser(
        "stream", help="keep tables current from files that land in a folder"
    )
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("landing", nargs="+")
    stream.add_argument("output")
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute', instead of stopping",
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.set_defaults(action=_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, which defaults to the command-line arguments."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hourtide").setLevel(logging.INFO)
    arguments.action(arguments)
