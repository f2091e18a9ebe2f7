"""Command-line interface to list jobs, run a batch or streaming job, or execute a SQL query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from shelfline.jobs import JOBS, STREAMS
from shelfline.session import build_session, temporary_tables
from shelfline.sinks.tables import replace_table
from shelfline.sql_functions import run_sql

_JOB_OPTIONS = (
    "sources",
    "shop",
    "name",
    "byte_order_mark",
    "batches",
    "buckets",
    "grown_on",
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show all jobs")

    run = subparsers.add_parser("run", help="run a job once")
    follow = subparsers.add_parser(
        "follow", help="keep a streaming job running on a landing folder"
    )
    for subparser, job_names in ((run, JOBS), (follow, STREAMS)):
        subparser.add_argument("job", choices=job_names, metavar="JOB")
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for this job's tables and reports"
        )
        subparser.add_argument(
            "--buckets",
            type=int,
            help="of a new load's or stream's tables; aim at 1 GB each",
        )

    run.add_argument(
        "--sources",
        nargs="+",
        help="shop keys or 'all', instead of each run's own list",
    )
    run.add_argument("--shop", help="the shop that shop_export exports")
    run.add_argument(
        "--name", help="of the one export to write, instead of one per date"
    )
    run.add_argument(
        "--byte-order-mark",
        action=argparse.BooleanOptionalAction,
        help="in shop_export's CSV",
    )
    run.add_argument(
        "--batches", type=int, help="into how many batches a load cuts the new cards"
    )
    run.add_argument(
        "--grown-on", type=date.fromisoformat, help="first day of the new brand rules"
    )
    follow.add_argument(
        "--landing",
        required=True,
        help="folder with a subfolder of arriving files per table",
    )
    follow.add_argument("--every", default="1 minute", help="time between batches")

    sql = subparsers.add_parser(
        "sql", help="answer a query that may call the parsing rules"
    )
    sql.add_argument("query", help="Spark SQL over the input tables")
    sql.add_argument("--data", required=True, help="folder of the input tables")
    sql.add_argument(
        "--output", help="new folder for the answer; without it, its start is shown"
    )
    return parser


def _run_job(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    """Run a job. If it doesn't write its own output, save the result as a table named after it."""
    job = JOBS[args.job]
    signature = inspect.signature(job)
    options = {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    writes_own_output = "output_dir" in signature.parameters
    if writes_own_output:
        options["output_dir"] = args.output
    try:
        signature.bind(None, args.data, **options)
    except TypeError as exc:
        parser.error(f"{args.job}: {exc}")
    spark = build_session(args.job)
    with temporary_tables(spark):
        result = job(spark, args.data, **options)
        if not writes_own_output:
            replace_table(result, f"{args.output}/{args.job}")


def _run_query(args: argparse.Namespace) -> None:
    result = run_sql(build_session(), args.data, args.query)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfline").setLevel(logging.INFO)
    if args.command == "list":
        summaries = {
            name: inspect.getdoc(job).splitlines()[0] for name, job in JOBS.items()
        }
        print("\n".join(f"{name:28}{summary}" for name, summary in summaries.items()))
    elif args.command == "run":
        _run_job(parser, args)
    elif args.command == "sql":
        _run_query(args)
    else:
        stream = STREAMS[args.job](
            build_session(args.job), args.data, args.output, args.buckets
        )
        stream.start(args.landing, args.every).awaitTermination()
