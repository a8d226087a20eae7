"""Command-line interface with one subcommand per job, plus ``stream`` and ``sql``."""

from __future__ import annotations

import inspect
import logging
from argparse import SUPPRESS, Action, ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from dockmart.domain import Site, Yard
from dockmart.functions.periods import NO_WINDOW, ChangeWindow, DayRange
from dockmart.jobs import JOBS, STREAMS
from dockmart.session import get_session
from dockmart.views import create_live_views, create_mart_views


def change_window(text: str) -> ChangeWindow:
    """Parse 'START..END' or 'off' into a change window."""
    return (
        NO_WINDOW
        if text == "off"
        else ChangeWindow(*map(datetime.fromisoformat, text.split("..", 1)))
    )


def day_range(text: str) -> DayRange:
    """Parse 'FIRST..LAST' into an inclusive date range."""
    return DayRange(*map(date.fromisoformat, text.split("..")))


def names(text: str) -> list[str]:
    """Parse a comma-separated list, which may be empty."""
    return text.split(",") if text else []


def times(text: str) -> list[datetime]:
    """Parse a comma-separated list of ISO timestamps."""
    return [datetime.fromisoformat(timestamp) for timestamp in names(text)]


def widths(text: str) -> dict[str, int]:
    """Parse a comma-separated list of 'COLUMN=WIDTH' pairs."""
    return {
        name: int(width) for name, width in (entry.split("=") for entry in names(text))
    }


def switch(text: str) -> bool:
    """Parse 'yes' or 'no' into a boolean."""
    return ("no", "yes").index(text) == 1


def site(text: str) -> Site:
    """Parse 'DEPOT/ACTIVITY[/BUILDING]' into a site."""
    return Site(*text.split("/"))


def yard(text: str) -> Yard:
    """Parse 'SITE/DEPOT' into a yard."""
    return Yard(*text.split("/"))


# Maps each job keyword argument to its value parser and help text.
OPTIONS = {
    "target": (str, "the table to publish to"),
    "mart": (str, "the folder that holds the facts and the control table"),
    "model": (str, "a new folder for the trained model"),
    "site": (site, "DEPOT/ACTIVITY[/BUILDING]"),
    "yard": (yard, "SITE/DEPOT, as the yard system numbers it"),
    "window": (change_window, "START..END with the end left out, or off"),
    "days": (day_range, "FIRST..LAST with both included"),
    "run_date": (date.fromisoformat, "the day on which the report is made"),
    "first_day": (date.fromisoformat, "the first day to report"),
    "loads": (names, "the loads to run, separated by commas"),
    "load": (str, "the load whose fact to change"),
    "brands": (names, "the brands to reload, separated by commas"),
    "orders": (names, "the ERP orders to reload"),
    "preps": (names, "the printed numbers of the preps to reload"),
    "services": (names, "the service codes to reload"),
    "rejected": (switch, "yes to reload the preps in the quarantine"),
    "widths": (
        widths,
        "COLUMN=WIDTH for each column that has been widened, separated by commas",
    ),
    "run": (int, "the run's number, under which it can be repeated safely"),
    "safety_hours": (int, "how far behind its mark a load starts reading"),
    "cutoff": (
        datetime.fromisoformat,
        "the time that parts earlier rows from later ones",
    ),
    "cutoffs": (times, "landing times at which a replay stops, separated by commas"),
    "first_run": (datetime.fromisoformat, "the first hourly run"),
    "last_run": (datetime.fromisoformat, "the last hourly run"),
    "grace_minutes": (int, "how far off its slot a truck still counts as on time"),
    "break_minutes": (int, "the longest pause that does not end a spell of work"),
    "accuracy": (int, "the inverse of a percentile's greatest error in rank"),
    "table": (str, "the source table"),
    "columns": (names, "its text columns, separated by commas"),
    "records": (int, "the number of records that the sender counted"),
    "line_breaks": (
        switch,
        "yes if quoted values may span lines; each file is then read by one task",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse and run the command in ``argv``, which defaults to the process arguments."""
    run_command(_build_parser().parse_args(argv))


def run_command(given: Namespace) -> None:
    """Configure logging and run a parsed command in its own Spark session."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dockmart").setLevel(logging.INFO)
    try:
        given.command(get_session(given.master), given)
    except AnalysisException as exc:
        # Spark's message already explains an invalid path, column or query, so exit without a traceback.
        raise SystemExit(f"dockmart: {exc}") from exc


def build_job_parser(
    program: str,
    purpose: str,
    jobs: Mapping[str, Callable[..., DataFrame]],
    options: Mapping[str, tuple],
) -> tuple[ArgumentParser, Action]:
    """Return a parser with one subcommand per job, and its subparsers action. ``options`` defines the job flags."""
    parser = ArgumentParser(prog=program, description=purpose)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument(
            "source",
            help="where to read from; for most jobs, the folder of the source tables",
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                parse_value, help_text = options[param.name]
                flag = "--" + param.name.replace("_", "-")
                required = param.default is param.empty
                subparser.add_argument(
                    flag,
                    type=parse_value,
                    help=help_text,
                    required=required,
                    default=SUPPRESS,
                )
        _configure_output(subparser, partial(_run_job, job, options))
    return parser, subparsers


def _build_parser() -> ArgumentParser:
    description = "Facts, loads, streams and audits of a warehouse data mart."
    parser, subparsers = build_job_parser("dockmart", description, JOBS, OPTIONS)

    subparser = subparsers.add_parser(
        "sql", help="Query the facts, computed from the sources or as stored in a mart."
    )
    subparser.add_argument("query")
    subparser.add_argument("--source", help="the folder of the source tables")
    subparser.add_argument("--mart", help=OPTIONS["mart"][1])
    _configure_output(subparser, _run_query)

    subparser = subparsers.add_parser(
        "stream", help="Keep a table current from the files that arrive in a feed."
    )
    subparser.add_argument("name", choices=STREAMS)
    subparser.add_argument(
        "source",
        help="the folder of the source tables that do not come through the feed",
    )
    subparser.add_argument(
        "--feed",
        required=True,
        help="the folder with one subfolder of Parquet files per table",
    )
    subparser.add_argument("--target", required=True, help="the table to maintain")
    subparser.add_argument(
        "--every",
        help="an interval like '1 minute'; without it, stop once the feed is worked off",
    )
    subparser.set_defaults(command=_run_stream)
    return parser


def _configure_output(
    subparser: ArgumentParser, handler: Callable[[SparkSession, Namespace], DataFrame]
) -> None:
    """Configure ``subparser`` to write the result of ``handler`` to ``--output``, or show its first rows if unset."""

    def run(spark: SparkSession, given: Namespace) -> None:
        result_df = handler(spark, given)
        if given.output:
            result_df.write.format(given.format).option("header", True).save(
                given.output
            )
        else:
            result_df.show(truncate=False)

    subparser.add_argument("--output", help="a new folder for all rows of the result")
    subparser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "csv", "json"]
    )
    subparser.set_defaults(command=run)


def _run_job(
    job: Callable[..., DataFrame],
    options: Mapping,
    spark: SparkSession,
    given: Namespace,
) -> DataFrame:
    return job(
        spark,
        given.source,
        **{name: value for name, value in vars(given).items() if name in options},
    )


def _run_query(spark: SparkSession, given: Namespace) -> DataFrame:
    if given.source:
        create_live_views(spark, given.source)
    if given.mart:
        create_mart_views(spark, given.mart)
    return spark.sql(given.query)


def _run_stream(spark: SparkSession, given: Namespace) -> None:
    STREAMS[given.name].run(
        spark, given.source, given.feed, given.target, every=given.every
    )
