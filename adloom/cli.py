"""Ingest, load and analyse advertising metrics on Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from adloom.ingest.deliveries import load_latest_deliveries
from adloom.ingest.sync import sync
from adloom.plans import (
    corrections,
    entities,
    extraction,
    landing,
    loading,
    modelling,
    periods,
    quality,
    reporting,
    streams,
)
from adloom.scratch import scratch_scope
from adloom.session import build_session
from adloom.sources.api import ApiClient
from adloom.sources.landing import stream_lines
from adloom.sources.roster import read_roster_sheet, get_roster_sources
from adloom.sources.warehouse import Warehouse
from adloom.streaming.deliveries import refresh_fact
from adloom.streaming.running import run_available, run_on_schedule

_JOB_MODULES = (
    extraction,
    landing,
    loading,
    corrections,
    entities,
    periods,
    quality,
    reporting,
    streams,
    modelling,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the runnable jobs, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("adloom").setLevel(logging.INFO)
    options.pop("command")(**options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="adloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable[..., None]) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(command=handler)
        return command_parser

    sync_parser = add_command("sync", _sync)
    sync_parser.add_argument(
        "--api", required=True, help="the API's base URL, with its version"
    )
    sync_parser.add_argument(
        "--roster", required=True, help="a CSV file of manager id and token name"
    )
    sync_parser.add_argument(
        "--parallel-requests", type=int, default=ApiClient.parallel_requests
    )
    sync_parser.add_argument("--conf", help="the run's settings as JSON")
    load_parser = add_command("load", _load)
    follow_parser = add_command("follow", _follow)
    for subparser in (sync_parser, load_parser):
        subparser.add_argument("--landing", required=True, nargs="+", dest="prefixes")
    follow_parser.add_argument("--landing", required=True, dest="prefix")
    follow_parser.add_argument("--checkpoint", required=True)
    follow_parser.add_argument(
        "--every", help="such as '30 minutes'; without it, catch up and stop"
    )
    for subparser in (sync_parser, load_parser, follow_parser):
        subparser.add_argument("--database", required=True)
        subparser.add_argument(
            "--table-format", default=Warehouse.format, help="for new tables"
        )
    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--database", required=True)

    job_subparsers = add_command("run", _run).add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in get_jobs().items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        _add_job_options(
            job_subparsers.add_parser(name, help=summary, description=job.__doc__), job
        )
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.set_defaults(job=job)
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument(
        "--output", help="a new place for the result; without it, show some rows"
    )
    parser.add_argument(
        "--output-format", default="parquet", help="any Spark data source"
    )
    converters = {int: int, date: date.fromisoformat, datetime: _instant}
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is not parameter.empty:
            converter = converters.get(parameter.annotation, str)
            parser.add_argument(
                "--" + name.replace("_", "-"), type=converter, default=parameter.default
            )


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _sync(
    api: str,
    roster: str,
    parallel_requests: int,
    conf: str | None,
    prefixes: list[str],
    database: str,
    table_format: str,
) -> None:
    """Extract from the API into the first landing prefix, then load the newest deliveries."""
    spark, now = build_session(), datetime.now(UTC)
    client = ApiClient(api.rstrip("/"), parallel_requests=parallel_requests)
    sources = get_roster_sources(read_roster_sheet(spark, roster))
    run_id = int(f"{now:%Y%m%d%H%M%S}")
    warehouse = Warehouse.open(spark, database, format=table_format)
    print(sync(warehouse, client, sources, prefixes, run_id, now, conf))


def _load(prefixes: list[str], database: str, table_format: str) -> None:
    """Merge each manager's newest landed delivery into the fact table."""
    warehouse = Warehouse.open(build_session(), database, format=table_format)
    print(load_latest_deliveries(warehouse, prefixes, datetime.now(UTC)))


def _follow(
    prefix: str, checkpoint: str, every: str | None, database: str, table_format: str
) -> None:
    """Stream files from the landing prefix and merge them into the fact table."""
    spark = build_session()
    warehouse = Warehouse.open(spark, database, format=table_format)
    job = refresh_fact(stream_lines(spark, prefix), warehouse)
    if every:
        run_on_schedule(job, checkpoint, every).awaitTermination()
    else:
        run_available(job, checkpoint)


def _sql(statement: str, database: str) -> None:
    """Run a SQL statement against the warehouse tables and show the first rows."""
    Warehouse(build_session(), database).sql(statement).show()


def _run(
    job: Callable[..., DataFrame],
    data_dir: str,
    output: str | None,
    output_format: str,
    **options: object,
) -> None:
    """Run one job over a folder of input tables."""
    with scratch_scope():
        result = job(build_session(), data_dir, **options)
        if output:
            result.write.save(output, output_format)
        else:
            result.show()
