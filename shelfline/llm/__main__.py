"""Run a corpus job and write its result to a Parquet table named after the job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from shelfline.llm.jobs import JOBS
from shelfline.session import build_session, temporary_tables
from shelfline.sinks.tables import replace_table

_JOB_OPTIONS = {
    "blocklist": "Parquet table with a column of blocked domains, named domain",
    "tokenizer_dir": "folder of the rank file, instead of TOKENIZER_DIR",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfline.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary.replace("%", "%%"))
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument("--output", required=True, help="folder for the result")
        for option in _JOB_OPTIONS.keys() & inspect.signature(job).parameters:
            subparser.add_argument(
                f"--{option.replace('_', '-')}", help=_JOB_OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and clean up its temporary tables."""
    args = _build_parser().parse_args(argv)
    job = JOBS[args.job]
    spark = build_session(args.job)
    options = {
        name: value for name, value in vars(args).items() if name in _JOB_OPTIONS
    }
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = args.output
    with temporary_tables(spark):
        replace_table(job(spark, args.data, **options), f"{args.output}/{args.job}")


if __name__ == "__main__":
    main()
