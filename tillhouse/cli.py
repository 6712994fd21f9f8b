"""Run and look after a warehouse from the command line."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.config import Config, ConfigError
from tillhouse.entities import ENTITIES
from tillhouse.functions.times import utc_now
from tillhouse.plans import reports
from tillhouse.plans.elt import run_elt
from tillhouse.plans.extract import extract
from tillhouse.session import start_session
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.rest import RecordedSource, RestSource, Source
from tillhouse.streaming.ingest import ingest_snapshots
from tillhouse.warehouse.database import Warehouse
from tillhouse.warehouse.run_log import Outcome, Status, summarize_successful_runs

type Command = Callable[[Warehouse, Config, argparse.Namespace], int]


def setup(warehouse: Warehouse, config: Config, arguments: argparse.Namespace) -> int:
    """Create the database and any missing table."""
    warehouse.create_tables()
    warehouse.describe().groupBy("table_name").agg(
        F.max("row_count").alias("rows")
    ).orderBy("table_name").show(100)
    return 0


def run(warehouse: Warehouse, config: Config, arguments: argparse.Namespace) -> int:
    """Extract, transform and load, then refresh the reports. Exits with 1 if an entity failed."""
    source = _build_source(warehouse.spark, config, arguments)
    return _report_outcomes(
        run_elt(
            source, config.landing_folder, warehouse, arguments.run_time, config.options
        )
    )


def land(warehouse: Warehouse, config: Config, arguments: argparse.Namespace) -> int:
    """Only extract: land the snapshots for a later run or stream to load. Exits with 1 if an entity failed."""
    responses = _build_source(warehouse.spark, config, arguments).responses(
        arguments.run_time
    )
    extractions = extract(
        responses,
        LandingZone(warehouse.spark, config.landing_folder),
        warehouse.run_log,
    )
    return _report_outcomes([each.outcome for each in extractions])


def stream(warehouse: Warehouse, config: Config, arguments: argparse.Namespace) -> int:
    """Load the snapshots that no earlier stream has seen, each new id once and in any order, then stop."""
    landing = LandingZone(warehouse.spark, config.landing_folder)
    for entity in ENTITIES:
        ingest_snapshots(landing, warehouse, entity)
    return 0


def refresh(warehouse: Warehouse, config: Config, arguments: argparse.Namespace) -> int:
    """Rebuild the three reports and show their control totals."""
    warehouse.create_tables()
    reports.refresh_all(warehouse, config.options.revenue)
    reports.compute_control_totals(warehouse).show(truncate=False)
    return 0


def status(warehouse: Warehouse, config: Config, arguments: argparse.Namespace) -> int:
    """Show each entity's id watermark and last successful run."""
    warehouse.watermarks().join(
        summarize_successful_runs(warehouse.run_log.read()), "data_type"
    ).show(truncate=False)
    return 0


def sql(warehouse: Warehouse, config: Config, arguments: argparse.Namespace) -> int:
    """Run a SQL query over the warehouse's tables and show its first rows."""
    warehouse.spark.catalog.setCurrentDatabase(warehouse.database)
    warehouse.spark.sql(arguments.query).show(arguments.rows, truncate=False)
    return 0


def compact(warehouse: Warehouse, config: Config, arguments: argparse.Namespace) -> int:
    """Rewrite the stored tables in key order, joining the small files of many loads."""
    warehouse.create_tables()
    for entity in ENTITIES:
        warehouse.target(entity).compact(entity.key)
    return 0


def superseded(
    warehouse: Warehouse, config: Config, arguments: argparse.Namespace
) -> int:
    """List the folders that no table uses any more, for your retention policy to expire."""
    for folder in warehouse.superseded_folders():
        print(folder)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        config = Config.read(arguments.config)
        spark = start_session(arguments.master, config.spark)
        return arguments.command(
            Warehouse(spark, config.warehouse_folder, config.database),
            config,
            arguments,
        )
    except ConfigError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--config", required=True, help="the TOML file with folders and endpoints"
    )
    parser.add_argument(
        "--master", help="a Spark master URL; by default the one that spark-submit sets"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add(setup)
    for options in (add(run), add(land)):
        options.add_argument(
            "--run-time",
            type=_utc_time,
            default=utc_now(),
            help="ISO time; UTC without an offset",
        )
        options.add_argument(
            "--recording",
            help="Parquet table of recorded responses to use instead of fetching",
        )
    add(stream)
    add(refresh)
    add(status)
    sql_options = add(sql)
    sql_options.add_argument("query")
    sql_options.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    add(compact)
    add(superseded)
    return parser


def _build_source(
    spark: SparkSession, config: Config, arguments: argparse.Namespace
) -> Source:
    if arguments.recording:
        return RecordedSource(
            spark.read.schema(schemas.API_RESPONSE).parquet(arguments.recording)
        )
    if not config.endpoints:
        raise ConfigError(
            "name at least one endpoint in the settings, or pass --recording"
        )
    return RestSource(
        spark, config.endpoints, config.timeout_seconds, config.fetch_tasks
    )


def _report_outcomes(outcomes: Sequence[Outcome]) -> int:
    for entity, run_time, result, records, error in outcomes:
        print(
            f"{run_time}  {entity.name:<8}  {result:<9}  {records:>9}  {error or ''}".rstrip()
        )
    return int(any(each.status is Status.FAILED for each in outcomes))


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment
