"""Command-line interface to list jobs and queries, or run a job, a built-in query, or SQL."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from equitide.catalog import get_all_queries
from equitide.governance import catalog_functions
from equitide.jobs import JOBS, Call, MissingArgument
from equitide.market import Market
from equitide.plans import serving
from equitide.research import analyst_functions
from equitide.session import build_session
from equitide.sources.store import Store
from equitide.sources.tables import SCHEMAS
from equitide.warehouse.stored_market import StoredMarket

DATA_HELP = "folder that holds the input tables as <name>.parquet"
STORE_HELP = "folder of the warehouse's own tables"


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("equitide").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except MissingArgument as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="equitide", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="describe all jobs and queries").set_defaults(
        command=_list_jobs_and_queries
    )

    job = subparsers.add_parser("job", help="run a job against a store")
    job.set_defaults(command=_run_job)
    job.add_argument("name", choices=JOBS, metavar="name")
    job.add_argument("--store", required=True, help=STORE_HELP)
    job.add_argument("--data", help=DATA_HELP)
    job.add_argument(
        "--landing", help="folder of uploads, or a .parquet table of arrival notices"
    )
    job.add_argument(
        "--job-name", help="name under which the run is logged and its rows stamped"
    )
    job.add_argument(
        "--as-of", type=date.fromisoformat, help="the day to take for today"
    )
    job.add_argument(
        "--start", type=date.fromisoformat, help="first date to load or take in"
    )
    job.add_argument(
        "--end", type=date.fromisoformat, help="last date to load or take in"
    )
    job.add_argument("--stages", nargs="+", default=(), help="run only these stages")
    job.add_argument(
        "--every", help="keep a stream running, with a batch every e.g. '5 minutes'"
    )
    job.add_argument(
        "--files-per-batch", type=int, help="the most new files a stream takes at once"
    )
    date_list_kwargs = {
        "nargs": "+",
        "default": (),
        "type": date.fromisoformat,
        "metavar": "DAY",
    }
    job.add_argument(
        "--closed", **date_list_kwargs, help="holidays to enter in the calendar"
    )
    job.add_argument(
        "--opened", **date_list_kwargs, help="special sessions to enter in the calendar"
    )

    query = subparsers.add_parser("query", help="run a ready-made query")
    query.set_defaults(command=_run_query)
    query.add_argument("name", choices=get_all_queries(), metavar="name")
    query.add_argument("--data", required=True, help=DATA_HELP)

    sql = subparsers.add_parser(
        "sql", help="run SQL on input tables, stored tables and functions"
    )
    sql.set_defaults(command=_run_sql)
    sql.add_argument("statement")
    sql.add_argument("--data", help=DATA_HELP)
    sql.add_argument("--store", help=STORE_HELP)

    for subparser in (query, sql):
        subparser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
    return parser


def _list_jobs_and_queries(_: argparse.Namespace) -> None:
    for heading, functions in (("Jobs", JOBS), ("Queries", get_all_queries())):
        print(heading)
        for name, function in functions.items():
            print(f"  {name:32}{function.__doc__.splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job_name = arguments.job_name or arguments.name
    options = (
        "data",
        "landing",
        "as_of",
        "start",
        "end",
        "stages",
        "every",
        "files_per_batch",
    )
    options += ("closed", "opened")
    store = Store(build_session(job_name), arguments.store)
    context = Call(
        job_name, store, **{name: getattr(arguments, name) for name in options}
    )
    if stream := JOBS[arguments.name](context):
        stream.awaitTermination()


def _run_query(arguments: argparse.Namespace) -> None:
    query = get_all_queries()[arguments.name]
    _write_or_show(
        query(build_session(arguments.name), arguments.data), arguments.output
    )


def _run_sql(arguments: argparse.Namespace) -> None:
    spark = build_session()
    snapshot = Store(spark, arguments.store).snapshot() if arguments.store else None
    if arguments.data:
        market = Market(spark, arguments.data)
        for name in SCHEMAS:
            market[name].createOrReplaceTempView(name)
        analyst_functions.register_all(
            StoredMarket(snapshot, arguments.data) if snapshot else market
        )
        catalog_functions.register_all(market)
    if snapshot:
        snapshot.register_views()
        serving.register_all(snapshot)
    _write_or_show(spark.sql(arguments.statement), arguments.output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=60)
