"""Run a job from the command line: ``python -m joblens JOB --input DIR [--output DIR]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

from joblens.catalog import JOBS
from joblens.plans.dashboard import Selection
from joblens.session import build_session
from joblens.sources.tables import write_table

log = logging.getLogger(__name__)


def _load_selections(path: str) -> dict[str, Selection]:
    return {
        name: Selection(**filters)
        for name, filters in json.loads(Path(path).read_text("utf-8")).items()
    }


# CLI options keyed by job parameter. Each job exposes only the options in its signature.
_OPTIONS = {
    "table": dict(
        help="the postings table to read, such as 'postings' (default: posting_archive)"
    ),
    "selections": dict(
        type=_load_selections,
        metavar="FILE",
        help="JSON: {name: {specialties, salary_from, salary_to}}",
    ),
    "files_per_batch": dict(
        type=int, metavar="N", help="most input files in one micro-batch"
    ),
    "collected_at": dict(
        type=datetime.fromisoformat,
        metavar="TIME",
        help="ISO time with offset (default: now)",
    ),
    "csv_dir": dict(
        metavar="DIR",
        help="folder of the scrapers' CSV files (default: the input folder)",
    ),
    "rates": dict(
        type=json.loads, metavar="JSON", help='roubles per unit, such as {"USD": 85}'
    ),
    "hours_per_month": dict(
        type=float,
        metavar="N",
        help="working hours that turn hourly pay into monthly pay",
    ),
    "absent_days": dict(
        type=float,
        metavar="N",
        help="days off all list pages after which a vacancy is closed",
    ),
    "top": dict(type=int, metavar="N", help="length of the top list"),
    "byte_order_mark": dict(
        action="store_true",
        default=None,
        help="mark the files as UTF-8 for spreadsheets",
    ),
}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="joblens", description="Job-posting analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("`", "")
        parameters = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "--input",
            required=True,
            metavar="DIR",
            help="folder that holds the input tables",
        )
        subparser.add_argument(
            "--output",
            metavar="DIR",
            help="folder to write to; without it, show the first rows",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        for parameter in sorted(parameters.keys() & _OPTIONS.keys()):
            subparser.add_argument(
                "--" + parameter.replace("_", "-"), **_OPTIONS[parameter]
            )
        if "selection" in parameters:
            subparser.add_argument(
                "--specialty",
                action="append",
                default=[],
                help="keep it; may be repeated",
            )
            subparser.add_argument(
                "--salary-from", type=float, help="least salary to keep"
            )
            subparser.add_argument(
                "--salary-to", type=float, help="greatest salary to keep"
            )
    return parser


def run(job: Callable, args: argparse.Namespace) -> None:
    """Run the selected job. If it does not write its own output, save the result to a table named after the job."""
    parameters = inspect.signature(job).parameters
    options = {
        name: value
        for name, value in vars(args).items()
        if name in _OPTIONS and value is not None
    }
    if "selection" in parameters:
        selection = Selection(tuple(args.specialty), args.salary_from, args.salary_to)
        if selection != Selection():
            options["selection"] = selection
    if "out_dir" in parameters:
        options["out_dir"] = args.output

    result_df = job(build_session(args.master), args.input, **options)
    if args.output is None:
        result_df.show(truncate=40)
    elif "out_dir" not in parameters:
        write_table(result_df, args.output, args.job)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("joblens").setLevel(logging.INFO)
    try:
        run(jobs[args.job], args)
    except FileNotFoundError as exc:
        log.error("%s", exc)
        return 1
    return 0
