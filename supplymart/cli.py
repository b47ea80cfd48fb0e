"""Command-line interface. See ``python -m supplymart --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from supplymart import catalogue
from supplymart.periods import AS_OF
from supplymart.plans import builds, dashboard, questions, transfers, views
from supplymart.plans.question_words import RECENT_PERIODS, UnsupportedQuestionError
from supplymart.session import build_session
from supplymart.sources.mart import Mart
from supplymart.sources.schemas import SourceError
from supplymart.streaming.runner import Pace


class UsageError(Exception):
    """Raised when the options are invalid for the command."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 0 if it succeeded, otherwise 1."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in sorted(catalogue.discover_jobs().items()):
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("supplymart").setLevel(logging.INFO)
    try:
        results = options.action(build_session(), options)
        for title, df in results.items():
            if getattr(options, "output", None):
                df.write.parquet(options.output)
            else:
                print(title)
                df.show(options.rows, truncate=False)
    except (
        SourceError,
        builds.RefreshError,
        UnsupportedQuestionError,
        UsageError,
    ) as error:
        print(
            f"error: {error}" + (f": {error.__cause__}" if error.__cause__ else ""),
            file=sys.stderr,
        )
        return 1
    return 0


def _refresh(spark: SparkSession, options: argparse.Namespace) -> dict[str, DataFrame]:
    kwargs = {"as_of": options.as_of} if options.as_of else {}
    tables_df = builds.full_refresh_run(
        spark, options.source, options.mart, options.core_only, options.run_id, **kwargs
    )
    return {"Stored tables": tables_df}


def _run(spark: SparkSession, options: argparse.Namespace) -> dict[str, DataFrame]:
    job = catalogue.discover_jobs().get(options.name)
    if job is None:
        raise UsageError(
            f"There is no job named {options.name}; the list command shows them all"
        )
    flags = {
        "--mart": ("mart_dir", options.mart),
        "--export": ("export_dir", options.export),
        "--as-of": ("as_of", options.as_of),
        "--every": ("pace", options.every and Pace(interval=options.every)),
    }
    provided = {flag: argument for flag, argument in flags.items() if argument[1]}
    unsupported = [
        flag
        for flag, (param, _) in provided.items()
        if param not in inspect.signature(job).parameters
    ]
    if unsupported:
        raise UsageError(f"{options.name} does not take {', '.join(unsupported)}")
    return {options.name: job(spark, options.source, **dict(provided.values()))}


def _dashboard(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, DataFrame]:
    period = (
        RECENT_PERIODS[options.period](options.as_of or AS_OF)
        if options.period != "all"
        else None
    )
    return dashboard.build_panels(
        Mart(spark, options.mart), options.region, period, options.outlets
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> dict[str, DataFrame]:
    parameters = dict(pair.partition("=")[::2] for pair in options.param)
    return {
        "Result": views.query_mart(
            Mart(spark, options.mart), options.statement, parameters
        )
    }


def _ask(spark: SparkSession, options: argparse.Namespace) -> dict[str, DataFrame]:
    answers_df = questions.answer(
        Mart(spark, options.mart), [options.question], options.as_of or AS_OF
    )
    return {
        options.question: answers_df.select("scope", "rank", "answer").orderBy("rank")
    }


def _load(spark: SparkSession, options: argparse.Namespace) -> dict[str, DataFrame]:
    return {"Loaded": _LOADERS[options.kind](spark, options.folder, options.mart)}


_LOADERS = {
    "csv": transfers.load_csv_sources,
    "pages": transfers.load_page_folder,
    "invoices": transfers.load_invoice_files,
}
_SHARED_OPTIONS = {
    "--source": {"required": True, "help": "folder of source tables"},
    "--mart": {"required": True, "help": "folder of stored tables"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "last reported day, like 2026-06-30",
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of printing it"
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="supplymart", description="Supply-chain analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list every report and job")

    def add_command(
        name: str, action, summary: str, *shared_flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--rows", type=int, default=40, help="how many rows to print"
        )
        for flag in shared_flags:
            subparser.add_argument(flag, **_SHARED_OPTIONS[flag])
        return subparser

    refresh_parser = add_command(
        "refresh", _refresh, "build the whole mart", "--source", "--mart", "--as-of"
    )
    refresh_parser.add_argument(
        "--core-only",
        action="store_true",
        help="skip the carrier feed and the price trackers",
    )
    refresh_parser.add_argument(
        "--run-id",
        help="name the run, so that a restart skips the tables it has finished",
    )

    run_parser = add_command(
        "run", _run, "run one report or job", "--source", "--as-of", "--output"
    )
    run_parser.add_argument("name")
    run_parser.add_argument("--mart", help="where a job that stores tables keeps them")
    run_parser.add_argument("--export", help="where an export is written")
    run_parser.add_argument(
        "--every", help="keep a stream running at this interval, like '5 minutes'"
    )

    dashboard_parser = add_command(
        "dashboard",
        _dashboard,
        "print the headline figures of a mart",
        "--mart",
        "--as-of",
    )
    dashboard_parser.add_argument(
        "--period",
        choices=[*RECENT_PERIODS, "all"],
        default="month",
        help="the front page's period",
    )
    dashboard_parser.add_argument(
        "--outlets",
        type=int,
        default=dashboard.WORST_OUTLETS,
        help="how many worst outlets to list",
    )
    dashboard_parser.add_argument(
        "--region",
        type=int,
        help="narrow the panels that have a region to this region id",
    )

    sql_parser = add_command(
        "sql", _sql, "query a mart's tables and metric views", "--mart", "--output"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--param",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="value for a :NAME marker",
    )

    add_command(
        "ask", _ask, "answer a plain-English question", "--mart", "--as-of"
    ).add_argument("question")

    load_parser = add_command(
        "load", _load, "store landed files as typed tables", "--mart"
    )
    load_parser.add_argument("kind", choices=_LOADERS)
    load_parser.add_argument("folder")
    return parser
