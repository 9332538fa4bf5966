"""Command-line interface for running warehouse jobs and predefined dataset queries."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from fuelmart.jobs import GRAINS, JOBS, Job, withdraw
from fuelmart.operators.validation import ValidationError
from fuelmart.registry import discover_queries
from fuelmart.session import build_session

log = logging.getLogger(__name__)

# Python exits with 1 on a crash and 2 on invalid arguments, so validation failures use 3.
EXIT_OK, EXIT_REFUSED = 0, 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. An empty load succeeds; a rejected delivery fails."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fuelmart").setLevel(logging.INFO)
    try:
        options.command(options)
    except ValidationError as error:
        log.error("%s", error)
        return EXIT_REFUSED
    return EXIT_OK


def _run_job(options: argparse.Namespace) -> None:
    settings = (
        json.loads(options.settings.read_text(encoding="utf-8"))
        if options.settings
        else {}
    )
    for name in ("source", "source_kind", "warehouse"):
        if value := getattr(options, name):
            settings[name] = value
    options.job(
        Job.from_settings(build_session(options.cores), settings), *options.operands
    )


def _run_query(options: argparse.Namespace) -> None:
    result_df = discover_queries()[options.name](
        build_session(options.cores), options.dataset
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=40)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:28} {query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fuelmart", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many threads"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--settings", type=Path, help="JSON file; other options override it"
        )
        job_parser.add_argument("--source", help="folder in which deliveries arrive")
        job_parser.add_argument("--source-kind", choices=GRAINS, help="default: issues")
        job_parser.add_argument("--warehouse", help="folder that holds the tables")
        job_parser.set_defaults(command=_run_job, job=job, operands=[])
        if job is withdraw:
            job_parser.add_argument(
                "operands", nargs=1, type=date.fromisoformat, metavar="ISSUE_DATE"
            )

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a dataset folder."
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument("dataset", help="folder of <table>.parquet inputs")
    query_parser.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show (default: 20)"
    )
    query_parser.set_defaults(command=_run_query)

    list_parser = subparsers.add_parser("list", help="Describe the ready-made queries.")
    list_parser.set_defaults(command=_list_queries)
    return parser
