"""The command line: one command per job, for a scheduler or a person to call.

The exit code is 0 on success, 1 if a load or a check failed, and 2 if the requested files are
not published yet or the arguments are wrong.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from typing import Any, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from monthloom import commands
from monthloom.errors import JobError
from monthloom.months import ALL_MONTHS, MonthRange, parse_month
from monthloom.operators.calendar import DaySpan
from monthloom.plans.demand.labels import TRAIN_END
from monthloom.plans.incidents.coverage import CoverageLimits
from monthloom.plans.incidents.ingest import DEFAULT_MONTHS as INCIDENT_MONTHS
from monthloom.plans.incidents.star import CALENDAR as INCIDENT_CALENDAR
from monthloom.plans.incidents.star import MAX_SERVICES
from monthloom.plans.population.sheets import POPULATION_YEARS
from monthloom.plans.trips.cleaning import TripLimits
from monthloom.plans.trips.ingest import DEFAULT_MONTHS as TRIP_MONTHS
from monthloom.plans.trips.star import CALENDAR as TRIP_CALENDAR
from monthloom.session import build_session
from monthloom.streaming.incidents import SpikeRule

logger = logging.getLogger("monthloom")

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, show or save its result, and return the exit code."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        result = args.run(spark or build_session(), args)
    except JobError as error:
        logger.error("%s", error)
        return error.exit_code
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=40)
    return 0


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    """Parse and validate the arguments before any Spark session is started."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "start" in args:
        if args.start > args.end:
            parser.error("--start must not be after --end")
        args.months = MonthRange(args.start, args.end)
    if "first_day" in args:
        args.calendar = DaySpan(args.first_day, args.last_day)
        if not args.calendar:
            parser.error("--first-day must not be after --last-day")
    if "first_year" in args:
        args.years = range(args.first_year, args.last_year + 1)
        if not args.years:
            parser.error("--first-year must not be after --last-year")
    if "batches" in args and args.batches < 1:
        parser.error("--batches must be at least 1")
    if "limits" in args:
        args.limits = args.limits(
            **{f.name: getattr(args, f.name) for f in fields(args.limits)}
        )
    return args


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="monthloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Command, folders: Sequence[str] = ("inputs", "warehouse")
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for folder in folders:
            command.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        command.add_argument(
            "--output", metavar="FOLDER", help="save the result as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=50, metavar="N", help="rows to print"
        )
        return command

    trips_run = add(commands.trips_run)
    trips_ingest = add(commands.trips_ingest)
    incidents_run = add(commands.incidents_run)
    demand_month = add(commands.demand_month)
    for command in (trips_run, trips_ingest):
        _add_month_options(command, TRIP_MONTHS.up_to_now())
        command.add_argument(
            "--batches", type=int, default=1, help="store in this many steps"
        )
    for command in (incidents_run, add(commands.incidents_backfill)):
        _add_month_options(command, INCIDENT_MONTHS.up_to_now())
    for command in (trips_run, trips_ingest, incidents_run):
        command.add_argument(
            "--force", action="store_true", help="reload unchanged files too"
        )
    for command in (trips_run, incidents_run):
        command.add_argument(
            "--full-refresh", action="store_true", help="rebuild every period"
        )
    _add_build_options(trips_run, TRIP_CALENDAR, TripLimits)
    for command in (incidents_run, demand_month):
        _add_build_options(command, INCIDENT_CALENDAR, CoverageLimits)
        _add_year_options(command)
        command.add_argument(
            "--max-services", type=int, default=MAX_SERVICES, help="in the panel"
        )
    incidents_run.add_argument(
        "--transform-only", action="store_true", help="load nothing"
    )

    for command in (add(commands.incidents_month), demand_month):
        command.add_argument("--period", type=parse_month, metavar="YYYY-MM")
    add(commands.incidents_panel, ["warehouse"]).add_argument(
        "--build-checks",
        action=BooleanOptionalAction,
        default=True,
        help="check the star first",
    )
    add(commands.panel_history, ["warehouse"])
    _add_year_options(add(commands.population_build))
    for command in (add(commands.demand_train), add(commands.demand_forecast)):
        command.add_argument("--train-end", type=date.fromisoformat, default=TRAIN_END)
    add(commands.demand_score)
    add(commands.demand_report)

    stream = add(commands.stream)
    stream.add_argument("job", choices=commands.STREAM_INPUTS)
    stream.add_argument(
        "--arrivals", required=True, metavar="FOLDER", help="where files arrive"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--follow", action="store_true", help="keep waiting for more files"
    )
    _add_month_options(stream, ALL_MONTHS)
    _add_limit_options(stream, SpikeRule)

    add(commands.query, ["inputs"]).add_argument(
        "name", choices=commands.QUERIES, metavar="name"
    )
    add(commands.sql, ["warehouse"]).add_argument("statement")
    violations = add(commands.violations, ["warehouse"])
    violations.add_argument("subject", choices=["trips", "incidents"])
    violations.add_argument(
        "check", help="as logged, such as silver.fare_amount.not_null"
    )
    _add_limit_options(violations, TripLimits)
    add(commands.unused_folders, ["warehouse"])
    return parser


def _add_month_options(command: ArgumentParser, default: MonthRange) -> None:
    command.add_argument(
        "--start", type=parse_month, default=default.first, metavar="YYYY-MM"
    )
    command.add_argument(
        "--end", type=parse_month, default=default.last, metavar="YYYY-MM"
    )


def _add_build_options(command: ArgumentParser, calendar: DaySpan, limits: Any) -> None:
    command.add_argument(
        "--stop-on-failure", action=BooleanOptionalAction, default=True
    )
    command.add_argument(
        "--warn-only",
        nargs="+",
        default=(),
        metavar="PATTERN",
        help="checks, such as 'raw.*'",
    )
    for option, day in (("--first-day", calendar.first), ("--last-day", calendar.last)):
        command.add_argument(
            option,
            type=date.fromisoformat,
            default=day,
            help="of the calendar: %(default)s",
        )
    _add_limit_options(command, limits)


def _add_year_options(command: ArgumentParser) -> None:
    first, *_, last = POPULATION_YEARS
    for option, year in (("--first-year", first), ("--last-year", last)):
        command.add_argument(
            option, type=int, default=year, help="of population: %(default)s"
        )


def _add_limit_options(command: ArgumentParser, limits: Any) -> None:
    """Offer each field of a dataclass of limits as an option."""
    command.set_defaults(limits=limits)
    for field in fields(limits):
        option = f"--{field.name.replace('_', '-')}"
        kind = get_type_hints(limits)[field.name]
        command.add_argument(
            option, type=kind, default=field.default, help="default: %(default)s"
        )
