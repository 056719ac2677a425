"""Command-line interface for listing and running jobs."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from millrace.ml import BoostSettings
from millrace.operators.flights import FlightFilter
from millrace.operators.telemetry import BoundingBox
from millrace.plans.jobs import Job, get_all_jobs
from millrace.session import build_session
from millrace.sources.tables import WAREHOUSE_TABLE_NAMES, LoadedTables
from millrace.sources.warehouse import Warehouse


def _parse_datetime(text: str) -> dt.datetime:
    timestamp = dt.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.timezone.utc)


def _parse_year_month(text: str) -> tuple[int, int]:
    year, month = map(int, text.split("-"))
    return year, month


def _parse_bounding_box(text: str) -> BoundingBox:
    return BoundingBox(*map(float, text.split(",")))


def _parse_comma_separated(text: str) -> list[str]:
    return text.split(",")


def _parse_boost_trials(text: str) -> list[BoostSettings]:
    parts = (trial.split(":") for trial in _parse_comma_separated(text))
    return [
        BoostSettings(int(depth), int(trees), float(rate))
        for depth, trees, rate in parts
    ]


# Maps a job parameter's type annotation to its argparse converter and metavar.
_OPTION_TYPES: dict[str, tuple[Callable[[str], Any], str]] = {
    "str": (str, "TEXT"),
    "int": (int, "N"),
    "float": (float, "X"),
    "dt.date": (dt.date.fromisoformat, "YYYY-MM-DD"),
    "dt.datetime": (_parse_datetime, "YYYY-MM-DDTHH:MM"),
    "YearMonth": (_parse_year_month, "YYYY-MM"),
    "BoundingBox": (_parse_bounding_box, "SOUTH,NORTH,WEST,EAST"),
    "Sequence[str]": (_parse_comma_separated, "A,B,..."),
    "Sequence[BoostSettings]": (_parse_boost_trials, "DEPTH:TREES:RATE,..."),
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    converter, metavar = _OPTION_TYPES[parameter.annotation.removesuffix(" | None")]
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=converter,
        metavar=metavar,
        default=parameter.default,
        help="default: %(default)s",
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    warehouse_param = parameters.get("warehouse")
    parser.add_argument("--data", help="the folder with the input tables")
    parser.add_argument(
        "--loaded",
        type=_parse_comma_separated,
        default=[],
        metavar="A,B,...",
        help=f"input tables to read as loaded into the warehouse: {', '.join(WAREHOUSE_TABLE_NAMES)}",
    )
    parser.add_argument(
        "--output", help="a new folder for the result; without it, show some rows"
    )
    parser.add_argument(
        "--warehouse",
        required=warehouse_param is not None
        and warehouse_param.default is warehouse_param.empty,
        help="where tables are published; without it, make a trial run",
    )
    parser.add_argument("--database", default="millrace", help="default: %(default)s")
    for parameter in parameters.values():
        if parameter.annotation == "FlightFilter":
            for field in inspect.signature(FlightFilter).parameters.values():
                _add_option(parser, field)
        elif parameter.kind is parameter.KEYWORD_ONLY:
            _add_option(parser, parameter)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(
        prog="millrace", description="Run one of the library's jobs."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in get_all_jobs().items():
        job_doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        job_parser.set_defaults(job=job)
        _add_job_options(job_parser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job, input_dir, loaded_tables, output_dir, warehouse_dir, database = map(
        options.pop, ("job", "data", "loaded", "output", "warehouse", "database")
    )
    if not (warehouse_dir if loaded_tables else input_dir):
        parser.error("give --data, or --loaded together with --warehouse")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)

    spark = build_session()
    parameters = inspect.signature(job).parameters
    warehouse = Warehouse(spark, warehouse_dir, database) if warehouse_dir else None
    if "warehouse" in parameters:
        options["warehouse"] = warehouse
    if "only" in parameters:
        options["only"] = FlightFilter(
            *map(options.pop, inspect.signature(FlightFilter).parameters)
        )
    result = job(
        spark,
        (
            LoadedTables(warehouse, loaded_tables, input_dir)
            if loaded_tables
            else input_dir
        ),
        **options,
    )
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(truncate=40)
